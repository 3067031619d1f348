"""Grid search: parameter grids, k-fold cross-validation and ranking of grid points.

Grids are expanded with DataFrame operations from a table of (preset,
position, param, values): point ``i`` of a preset picks value index
``floor(i / stride_p) mod n_p`` for the parameter at position p, where the
stride is the product of the sizes of all later positions, so the last
parameter varies fastest.

Cross-validation fits one model per (grid point, fold).  Each fit is a
distributed Spark job; fits are submitted from a thread pool so independent
ones share the cluster.  Validation rows of every fit are scored and all
(point, fold) ROC areas are computed in one grouped job.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarkflow.operators import metrics as M
from quarkflow.operators.models import score
from quarkflow.session import persist_result

GRID_PARAMS = {"maxDepth": "int", "maxIter": "int", "stepSize": "double"}


def param_grid(grids: DataFrame, params: dict[str, str] = GRID_PARAMS) -> DataFrame:
    """Cartesian product of each preset's parameter values, last parameter fastest.

    ``grids`` holds (preset, position, param, param_values).  Returns preset,
    1-based ``point`` and one column per name in ``params`` (null when the
    preset does not set it).  A preset with an empty value list has no points.
    """
    defs = grids.select("preset", "position", "param", "param_values").dropDuplicates(
        ["preset", "position"]).withColumn("_n", F.size("param_values").cast("long"))
    later = Window.partitionBy("preset").orderBy(F.col("position").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    defs = defs.withColumn("_stride", F.coalesce(F.product("_n").over(later), F.lit(1.0))
                           .cast("long"))
    totals = defs.groupBy("preset").agg(F.product("_n").cast("long").alias("_total"))
    points = totals.select(
        "preset",
        F.explode(F.when(F.col("_total") > 0, F.sequence(F.lit(0).cast("long"),
                                                       F.col("_total") - 1))
                  .otherwise(F.array().cast("array<long>"))).alias("_i"))
    picked = points.join(defs, "preset").withColumn(
        "_value", F.element_at("param_values",
                               (F.floor(F.col("_i") / F.col("_stride")) % F.col("_n") + 1)
                               .cast("int")))
    wide = (picked.groupBy("preset", "_i").pivot("param", list(params))
            .agg(F.first("_value")))
    return wide.select("preset", (F.col("_i") + 1).cast("int").alias("point"),
                       *[F.col(p).cast(t).alias(p) for p, t in params.items()])


def grid_points(grid: DataFrame, preset: str) -> list[dict]:
    """The points of one preset as parameter maps, in point order (a small, fixed list)."""
    rows = grid.where(F.col("preset") == preset).orderBy("point").collect()
    out = []
    for r in rows:
        point = {"point": r["point"]}
        point.update({k: r[k] for k in GRID_PARAMS if r[k] is not None})
        out.append(point)
    return out


def cross_validate(train: DataFrame, points: list[dict], folds: int,
                   make_pipeline: Callable[[dict], Pipeline], keep: list[str],
                   label: str = "label", fold_col: str = "fold",
                   parallelism: int = 1) -> DataFrame:
    """Validation ROC area of every (grid point, fold).

    ``train`` carries an integer ``fold_col`` in 0..folds-1.  For fold f the
    model is fitted on rows outside f and scored on rows in f.  Returns
    point, fold, n_validation and auc_roc, one row per (point, fold).
    """
    fits = [(p, f) for f in range(folds) for p in points]
    cached: dict[int, DataFrame] = {}
    try:
        for f in range(folds):
            part = train.where(F.col(fold_col) != f).persist(StorageLevel.MEMORY_AND_DISK)
            part.count()
            cached[f] = part

        def fit(task: tuple[dict, int]) -> tuple[dict, int, PipelineModel]:
            point, f = task
            return point, f, make_pipeline(point).fit(cached[f])

        if parallelism <= 1:
            fitted = [fit(t) for t in fits]
        else:
            with ThreadPoolExecutor(max_workers=parallelism) as pool:
                fitted = list(pool.map(fit, fits))
        scored = None
        for point, f, model in fitted:
            valid = train.where(F.col(fold_col) == f)
            part = score(model, valid, keep).select(
                F.lit(point["point"]).alias("point"), F.lit(f).alias("fold"),
                label, "raw_margin")
            scored = part if scored is None else scored.unionByName(part)
        scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
        areas = M.rank_areas(scored, ["point", "fold"], label, "raw_margin")
        result = areas.select("point", "fold",
                              (F.col("positives") + F.col("negatives")).alias("n_validation"),
                              "auc_roc")
        result = persist_result(result)
        scored.unpersist()
        return result
    finally:
        for part in cached.values():
            part.unpersist()


def mean_metric(fold_metrics: DataFrame, points: DataFrame, metric: str = "auc_roc",
                out: str = "metric_auc_roc_mean") -> DataFrame:
    """Mean of ``metric`` over folds per grid point, joined to the point's parameters."""
    means = fold_metrics.groupBy("point").agg(F.avg(metric).alias(out))
    return points.join(means, "point")
