"""Boosted-tree grid search over the labelled events.

Presets come from the ``tuning_grids`` table: ``full`` (3 folds on a 30 %
sample) and ``light`` (2 folds on a 10 % sample, checkpointed fits run one
at a time).  Training rows are the keyed split of the keyed sample; each
training row's fold is ``floor(k * u('fold'))``.  The best point (highest
mean validation ROC area, ties to the earlier grid point) is refitted on
all training rows, scored on the held-out rows and saved.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarkflow.functions.draws import FOLD, SAMPLE, keyed_uniform
from quarkflow.operators import layout
from quarkflow.operators import metrics as M
from quarkflow.operators import tuning as T
from quarkflow.operators.models import model_pipeline, score
from quarkflow.operators.sampling import kfold_assign, train_test
from quarkflow.plans.events import TRAIN_FRACTION, clean
from quarkflow.plans.training import split_rows
from quarkflow.schema import EVENT_KEY, FEATURES, LABEL
from quarkflow.session import new_run_id, persist_result, scratch_dir
from quarkflow.sources.csv import csv_report_write
from quarkflow.sources.models import save_model
from quarkflow.tables import read_table


@dataclass(frozen=True)
class Preset:
    """How one grid search is run."""

    name: str
    sample_fraction: float
    folds: int
    parallelism: int
    checkpointed: bool
    model_name: str
    params: tuple[str, ...]


FULL = Preset("full", 0.3, 3, 4, False, "gbt_cv", ("maxDepth", "maxIter", "stepSize"))
LIGHT = Preset("light", 0.1, 2, 1, True, "gbt_cv_light", ("maxDepth", "maxIter"))

# Fixed settings of every boosted-tree fit in the search.
GBT_FIXED = {"maxBins": 32, "seed": 42, "stepSize": 0.1}


def param_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every preset's grid points, numbered in order with the last parameter fastest."""
    return T.param_grid(read_table(spark, tables_dir, "tuning_grids"))


def _pipeline(point: dict, checkpointed: bool):
    params = dict(GBT_FIXED)
    params.update({k: v for k, v in point.items() if k in T.GRID_PARAMS})
    if checkpointed:
        params["checkpointInterval"] = 10
    return model_pipeline("gbt", FEATURES, LABEL, **params)


def _require_checkpoint_folder(spark: SparkSession) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        raise ValueError("checkpointed tuning needs the session's checkpoint folder "
                         "(spark.checkpoint.dir) to be set")


def _search(spark: SparkSession, tables_dir: str, preset: Preset, train: DataFrame
            ) -> tuple[DataFrame, DataFrame, list[dict]]:
    """(per-fold metrics, grid points of the preset, points as parameter maps)."""
    grid = param_grid(spark, tables_dir).where(F.col("preset") == preset.name)
    grid = persist_result(grid)
    points = T.grid_points(grid, preset.name)
    folded = kfold_assign(train, preset.folds, EVENT_KEY)
    fold_metrics = T.cross_validate(
        folded, points, preset.folds, lambda p: _pipeline(p, preset.checkpointed),
        [LABEL], LABEL, "fold", preset.parallelism)
    return fold_metrics, grid, points


def _ranked(fold_metrics: DataFrame, grid: DataFrame, preset: Preset, run_id: str) -> DataFrame:
    means = T.mean_metric(fold_metrics, grid)
    order = [F.col("metric_auc_roc_mean").desc()] + [F.col(p).asc() for p in preset.params]
    cols = [F.lit(run_id).alias("run_id"),
            F.lit(float(preset.sample_fraction)).alias("sample_fraction"),
            F.lit(preset.folds).cast("long").alias("num_folds"),
            "metric_auc_roc_mean"]
    cols += [F.col(p).cast("double" if p == "stepSize" else "long").alias(p)
             for p in preset.params]
    return means.orderBy(*order).select(*cols)


def cross_validate(spark: SparkSession, tables_dir: str, preset: Preset = LIGHT) -> DataFrame:
    """Validation ROC area of every (grid point, fold) of a preset."""
    if preset.checkpointed:
        _require_checkpoint_folder(spark)
    train, _test = split_rows(spark, tables_dir, preset.sample_fraction)
    with layout.balanced_cache(train) as (tr,):
        fold_metrics, grid, _ = _search(spark, tables_dir, preset, tr)
    return (fold_metrics.join(grid, "point")
            .select("point", F.col("maxDepth").cast("int"), F.col("maxIter").cast("int"),
                    F.col("fold").cast("int"), F.col("n_validation").cast("long"),
                    "auc_roc"))


def cv_results(spark: SparkSession, tables_dir: str, preset: Preset = LIGHT,
               run_id: str | None = None) -> DataFrame:
    """One row per grid point with its mean validation ROC area, best first."""
    if preset.checkpointed:
        _require_checkpoint_folder(spark)
    train, _test = split_rows(spark, tables_dir, preset.sample_fraction)
    with layout.balanced_cache(train) as (tr,):
        fold_metrics, grid, _ = _search(spark, tables_dir, preset, tr)
    return _ranked(fold_metrics, grid, preset, run_id or new_run_id())


def _judge(train: DataFrame, held_out: DataFrame, points: list[dict], parallelism: int = 4) -> tuple[int, dict[int, float | None], dict]:
    """Number of training rows, and each point's ROC area on ``held_out`` and fitted model; none if a class is missing."""
    with layout.balanced_cache(train) as (rows,):
        counts = dict(rows.groupBy(LABEL).count().collect())
        if len(counts) < 2:
            return sum(counts.values()), {}, {}
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            fitted = dict(zip((p["point"] for p in points), pool.map(lambda p: _pipeline(p, False).fit(rows), points)))
    scored = reduce(DataFrame.unionByName, (
        score(model, held_out, [LABEL]).select(F.lit(point).alias("point"), LABEL, "raw_margin") for point, model in fitted.items()))
    areas = M.rank_areas(scored, ["point"], LABEL, "raw_margin").select("point", "auc_roc")
    return sum(counts.values()), dict(areas.collect()), fitted


def race_settings(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Find good boosted-tree settings on all clean events with few fits.

    Every point of the full grid is fitted on an eighth of the rows.  The better half goes on to
    twice as many rows, and so on; the winner of the third round is fitted on all training
    rows, saved and scored on the test rows.  Returns the last round of each point.
    """
    points = T.grid_points(param_grid(spark, tables_dir), FULL.name)
    rows = clean(spark, tables_dir).select(EVENT_KEY, LABEL, *FEATURES)
    last: dict[int, tuple[int, int, float | None]] = {}
    racing = points
    with layout.balanced_cache(*train_test(rows, EVENT_KEY, TRAIN_FRACTION)) as (train, test):
        learns = keyed_uniform(EVENT_KEY, FOLD) < 2 / 3
        for number, share in enumerate((1 / 8, 1 / 4, 1 / 2, None), 1):
            if not racing:
                break
            part = train if share is None else train.where(learns & (keyed_uniform(EVENT_KEY, SAMPLE) < share))
            n, areas, models = _judge(part, test if share is None else train.where(~learns), racing)
            last |= {p["point"]: (number, n, areas.get(p["point"])) for p in racing}
            racing = sorted(racing, key=lambda p: (-(areas.get(p["point"]) or 0.0), p["point"]))
            racing = racing[:1 if number >= 3 else (len(racing) + 1) // 2]
        for model in models.values() if points else ():
            save_model(model, model_dir or scratch_dir(spark, "models"), "gbt_raced", new_run_id())
    return spark.createDataFrame(
        [(p["point"], *(p.get(name) for name in FULL.params), *last[p["point"]]) for p in points],
        "point int, maxDepth int, maxIter int, stepSize double, rounds int, n_train bigint, auc_roc double")


def tune(spark: SparkSession, tables_dir: str, preset: Preset, out_dir: str | None = None,
         run_id: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Run a grid search end to end.

    Returns (ranked grid points, best-point record).  Side effects under
    ``out_dir``: the refitted best model as ``<model_name>_<run_id>``, the
    ranked results as one CSV report and the best-point record as another.
    """
    if preset.checkpointed:
        _require_checkpoint_folder(spark)
    out = out_dir or scratch_dir(spark, f"tune-{preset.name}")
    rid = run_id or new_run_id()
    train, test = split_rows(spark, tables_dir, preset.sample_fraction)
    with layout.balanced_cache(train, test) as (tr, te):
        fold_metrics, grid, points = _search(spark, tables_dir, preset, tr)
        ranked = persist_result(_ranked(fold_metrics, grid, preset, rid))
        top = ranked.first()
        best = {p: top[p] for p in preset.params}
        model = _pipeline(best, preset.checkpointed).fit(tr)
        save_model(model, f"{out}/models", preset.model_name, rid)
        scored = score(model, te, [LABEL]).withColumn("_g", F.lit(1))
        holdout = M.rank_areas(scored, ["_g"], LABEL, "raw_margin")
        record = holdout.select(
            *[F.lit(best[p]).cast("double" if p == "stepSize" else "long").alias(p)
              for p in preset.params],
            F.lit(top["metric_auc_roc_mean"]).alias("cv_auc_roc"),
            (F.col("positives") + F.col("negatives")).alias("n_test"),
            F.col("auc_roc").alias("test_auc_roc"))
        record = persist_result(record)
    csv_report_write(ranked, f"{out}/cv_results_{rid}")
    csv_report_write(record.withColumn("run_id", F.lit(rid)), f"{out}/best_{rid}")
    return ranked, record


def tune_gbt_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full preset: 3 folds on a 30 % sample; every grid point ranked, best first."""
    ranked, _best = tune(spark, tables_dir, FULL)
    return ranked


def tune_gbt_light(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Light preset: 2 folds on a 10 % sample with checkpointed fits; points ranked."""
    ranked, _best = tune(spark, tables_dir, LIGHT)
    return ranked


def best_model_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The light preset's best point, refitted on all training rows, and its held-out ROC area."""
    _ranked_points, best = tune(spark, tables_dir, LIGHT)
    return best.select(F.col("maxDepth").cast("long"), F.col("maxIter").cast("long"),
                       "cv_auc_roc", F.col("n_test").cast("long"), "test_auc_roc")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over ``tuning_grids``.

PARAM_GRID_SQL = """
WITH defs AS (SELECT DISTINCT ON (preset, position) preset, position, param, param_values,
                     len(param_values) AS n FROM tuning_grids),
strides AS (
  SELECT *, coalesce(product(n) OVER (PARTITION BY preset ORDER BY position DESC
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1)::BIGINT AS stride
  FROM defs),
totals AS (SELECT preset, product(n)::BIGINT AS total FROM defs GROUP BY preset),
points AS (SELECT preset, unnest(range(total)) AS i FROM totals),
picked AS (
  SELECT p.preset, p.i, s.param,
         s.param_values[((p.i // s.stride) % s.n) + 1] AS v
  FROM points p JOIN strides s USING (preset))
SELECT preset, (i + 1)::INTEGER AS point,
       max(v) FILTER (WHERE param = 'maxDepth')::INTEGER AS maxDepth,
       max(v) FILTER (WHERE param = 'maxIter')::INTEGER AS maxIter,
       max(v) FILTER (WHERE param = 'stepSize')::DOUBLE AS stepSize
FROM picked GROUP BY preset, i"""
