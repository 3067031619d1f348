"""Training, scoring and saving the four classifiers on the labelled events.

Training and test rows are the keyed 80/20 split of a keyed 30 % sample of
clean rows.  Both sides are rebalanced and cached once, then shared by every
fit; held-out rows are scored row-wise inside the JVM.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarkflow.operators import layout
from quarkflow.operators import metrics as M
from quarkflow.operators.models import model_pipeline, score
from quarkflow.operators.sampling import train_test
from quarkflow.plans.events import SAMPLE_FRACTION, TRAIN_FRACTION, clean, sampled
from quarkflow.schema import EVENT_KEY, FEATURES, LABEL
from quarkflow.session import checkpoint_root, new_run_id, persist_result, scratch_dir
from quarkflow.sources.models import load_model, save_model

MODELS = ("logreg", "random_forest", "gbt", "linear_svm")
KEEP = [EVENT_KEY, LABEL]


def split_rows(spark: SparkSession, tables_dir: str,
               fraction: float = SAMPLE_FRACTION) -> tuple[DataFrame, DataFrame]:
    """(train, test): keyed split of the keyed sample, projected to key, label and features."""
    rows = sampled(spark, tables_dir, fraction).select(EVENT_KEY, LABEL, *FEATURES)
    return train_test(rows, EVENT_KEY, TRAIN_FRACTION)


def fit_models(train: DataFrame, models: dict[str, dict], parallelism: int = 1
               ) -> dict[str, PipelineModel]:
    """Fit one pipeline per model name with the given parameter overrides.

    Fits are independent Spark jobs; with ``parallelism > 1`` they are
    submitted from a thread pool and share the cluster.
    """
    def fit(name: str) -> tuple[str, PipelineModel]:
        return name, model_pipeline(name, FEATURES, LABEL, **models[name]).fit(train)

    if parallelism <= 1:
        return dict(fit(n) for n in models)
    with ThreadPoolExecutor(max_workers=min(parallelism, len(models))) as pool:
        return dict(pool.map(fit, list(models)))


def fit_and_score(spark: SparkSession, tables_dir: str, model: str,
                  **params) -> DataFrame:
    """Fit one model on the training rows and score the held-out rows.

    The scored rows are checkpointed before the cached inputs are released.
    """
    train, test = split_rows(spark, tables_dir)
    with layout.balanced_cache(train, test) as (tr, te):
        fitted = fit_models(tr, {model: params})[model]
        return persist_result(score(fitted, te, KEEP))


def logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L2 logistic regression on scaled features; held-out margin, probability, prediction."""
    return fit_and_score(spark, tables_dir, "logreg")


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest (80 trees, depth 8) on raw features; held-out votes and prediction."""
    return fit_and_score(spark, tables_dir, "random_forest")


def gradient_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees (50 rounds, depth 5) on raw features; held-out margin and prediction."""
    return fit_and_score(spark, tables_dir, "gbt")


def linear_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hinge-loss linear classifier on scaled features; held-out margin and prediction."""
    return fit_and_score(spark, tables_dir, "linear_svm")


def gbt_checkpointed(spark: SparkSession, tables_dir: str,
                     checkpoint_dir: str | None = None,
                     checkpoint_interval: int = 10) -> DataFrame:
    """Boosted trees that cut their lineage into a checkpoint folder every few rounds.

    The folder is required: the session's own checkpoint folder is used, or
    ``checkpoint_dir`` when the session has none.  Checkpointing does not
    change the fitted trees.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        if checkpoint_dir is None:
            raise ValueError("a checkpoint folder is required for checkpointed boosting")
        sc.setCheckpointDir(checkpoint_dir)
    return fit_and_score(spark, tables_dir, "gbt", checkpointInterval=checkpoint_interval)


def fit_stages_on_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model: the fitted stages, the rows they were fitted on and held-out ROC area.

    Linear models carry assembly and scaling stages, trees assembly alone;
    every stage is fitted on training rows only.
    """
    train, test = split_rows(spark, tables_dir)
    with layout.balanced_cache(train, test) as (tr, te):
        fitted = fit_models(tr, {m: {} for m in MODELS}, parallelism=4)
        n_train = tr.count()
        scored = None
        for name, model in fitted.items():
            part = score(model, te, [LABEL]).select(
                F.lit(name).alias("model"), LABEL, "raw_margin")
            scored = part if scored is None else scored.unionByName(part)
        areas = M.rank_areas(scored, ["model"], LABEL, "raw_margin")
        stages = spark.createDataFrame(
            [(name, ",".join(type(s).__name__ for s in model.stages), n_train)
             for name, model in fitted.items()],
            "model string, stages string, train_rows bigint")
        return persist_result(stages.join(areas.select("model", "auc_roc"), "model"))


def train_and_save(spark: SparkSession, tables_dir: str, model: str, folder: str,
                   run_id: str | None = None, **params) -> str:
    """Fit ``model`` on the training rows, save it as ``<model>_<run_id>`` and return its path."""
    train, _test = split_rows(spark, tables_dir)
    with layout.balanced_cache(train) as (tr,):
        fitted = fit_models(tr, {model: params})[model]
        return save_model(fitted, folder, model, run_id or new_run_id())


def batch_score(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every clean event with a saved boosted-tree model.

    The model is fitted as in ``gradient_boosted_trees``, saved, loaded back
    and applied row-wise to all clean rows, train and test alike.
    """
    path = train_and_save(spark, tables_dir, "gbt", model_dir or scratch_dir(spark, "models"))
    model = load_model(path)
    rows = clean(spark, tables_dir).select(EVENT_KEY, LABEL, *FEATURES)
    return score(model, rows, KEEP)


def model_save_load(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                    run_id: str | None = None) -> DataFrame:
    """Margins of the fitted and of the saved-then-reloaded logistic model, per test row."""
    folder = model_dir or scratch_dir(spark, "models")
    rid = run_id or new_run_id()
    train, test = split_rows(spark, tables_dir)
    with layout.balanced_cache(train, test) as (tr, te):
        fitted = fit_models(tr, {"logreg": {}})["logreg"]
        path = save_model(fitted, folder, "logreg", rid)
        reloaded = load_model(path)
        a = score(fitted, te, [EVENT_KEY]).select(EVENT_KEY, "raw_margin")
        b = score(reloaded, te, [EVENT_KEY]).select(
            EVENT_KEY, F.col("raw_margin").alias("reloaded_raw_margin"))
        return persist_result(a.join(b, EVENT_KEY))


def logistic_regression_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One metrics record for logistic regression on the held-out rows."""
    checkpoint_root(spark)
    scored = logistic_regression(spark, tables_dir).withColumn("model", F.lit("logreg"))
    return M.evaluate(scored, ["model"], LABEL, "raw_margin", "prediction")
