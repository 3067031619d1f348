"""End-to-end workflows: the four-model comparison, the training-time sweep and
the exact-size baseline.

Each workflow writes its artefacts (models, JSON metric records, CSV reports)
under an output folder and returns its small result table read back from
storage or checkpointed, so it stays valid after cached inputs are released.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quarkflow.functions.draws import SAMPLE, keyed_uniform
from quarkflow.operators import layout
from quarkflow.operators import metrics as M
from quarkflow.operators.cleaning import clean_events
from quarkflow.operators.features import (
    RAW_VECTOR,
    SCALED_VECTOR,
    assemble_features,
    scale_features,
)
from quarkflow.operators.models import TREE_MEMORY_MB, model_pipeline, score
from quarkflow.operators.sampling import sample_exact_n, stratified_split, train_test
from quarkflow.plans.events import SAMPLE_FRACTION, TRAIN_FRACTION, clean, events, sampled
from quarkflow.plans.records import summary_rows
from quarkflow.plans.training import MODELS, fit_models, split_rows
from quarkflow.schema import EVENT_KEY, FEATURES, LABEL
from quarkflow.session import new_run_id, persist_result, scratch_dir
from quarkflow.sources.csv import csv_report_write
from quarkflow.sources.models import save_model
from quarkflow.sources.records import json_records_write, json_store_scan, records_frame
from quarkflow.tables import read_table


def compare_models(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   run_id: str | None = None, fraction: float = SAMPLE_FRACTION,
                   models: tuple[str, ...] = MODELS, parallelism: int = 4) -> DataFrame:
    """Train every model on one shared split and report held-out metrics per model.

    Saves each fitted model as ``<model>_<run_id>``, writes one JSON metrics
    record per (run, model) and one summary CSV report, then releases the
    cached rows.  Returns the run's records as read back from the JSON store.
    """
    out = out_dir or scratch_dir(spark, "compare")
    rid = run_id or new_run_id()
    train, test = split_rows(spark, tables_dir, fraction)
    with layout.balanced_cache(train, test) as (tr, te):
        fitted = fit_models(tr, {m: {} for m in models}, parallelism)
        scored = None
        for name in models:
            save_model(fitted[name], f"{out}/models", name, rid)
            part = score(fitted[name], te, [LABEL]).select(
                F.lit(name).alias("model"), LABEL, "raw_margin", "prediction")
            scored = part if scored is None else scored.unionByName(part)
        scored = scored.persist()
        try:
            metrics = M.evaluate(scored, ["model"], LABEL, "raw_margin", "prediction")
            records = metrics.select(
                F.lit(rid).alias("run_id"), "model",
                F.lit(float(fraction)).alias("sample_fraction"),
                "auc_roc", "auc_pr", "f1", "confusion_matrix_counts")
            json_records_write(records, f"{out}/metrics")
        finally:
            scored.unpersist()
    stored = json_store_scan(spark, f"{out}/metrics").where(F.col("run_id") == rid)
    csv_report_write(summary_rows(stored).orderBy("run_id", "model"),
                     f"{out}/summary_{rid}")
    return stored


def side_by_side(settings: list[Row], slots: int) -> list[list[Row]]:
    """Groups of settings whose ``cores`` fit into ``slots`` together; one that needs more runs alone."""
    groups: list[list[Row]] = []
    free = 0
    for setting in sorted(settings, key=lambda s: s["cores"]):
        if not groups or setting["cores"] > free:
            groups.append([])
            free = slots
        groups[-1].append(setting)
        free -= setting["cores"]
    return groups


def training_sweep(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   run_id: str | None = None) -> DataFrame:
    """Refit boosted trees for each sweep setting; fit and evaluation wall times and ROC area.

    For each setting the keyed sample of its fraction is split, both sides
    are spread over the setting's partition count and cached, and only then
    is the clock started.  The timed jobs read the cached partitions in
    ``cores`` tasks, so they take up that many task slots whatever the cluster
    offers; settings run side by side while there are slots for all of them.
    Runs share the caller's session, so ``master`` is the session's.
    """
    out = out_dir or scratch_dir(spark, "sweep")
    rid = run_id or new_run_id()
    settings = read_table(spark, tables_dir, "sweep_settings").orderBy("setting_id").collect()
    master, slots = spark.sparkContext.master, spark.sparkContext.defaultParallelism
    # Clean rows of the largest sample, built once; a smaller keyed sample is
    # a subset of a larger one, so each setting only filters it.
    largest = max(float(s["sample_fraction"]) for s in settings)
    pool = persist_result(sampled(spark, tables_dir, largest)
                          .select(EVENT_KEY, LABEL, *FEATURES)
                          .withColumn("_u", keyed_uniform(EVENT_KEY, SAMPLE)))

    def run(s: Row) -> tuple:
        rows = pool.where(F.col("_u") < float(s["sample_fraction"])).drop("_u")
        train, test = train_test(rows, EVENT_KEY, TRAIN_FRACTION)
        cores = int(s["cores"])
        with layout.balanced_cache(train, test,
                                   num_partitions=int(s["shuffle_partitions"])) as (tr, te):
            pipeline = fit_pipeline_gbt()
            start = time.perf_counter()
            model = pipeline.fit(tr.coalesce(cores))
            fit_seconds = time.perf_counter() - start
            start = time.perf_counter()
            area = BinaryClassificationEvaluator(labelCol=LABEL, numBins=0)
            auc = area.evaluate(model.transform(te.coalesce(cores)))
            eval_seconds = time.perf_counter() - start
        return (s["setting_id"], s["experiment"], s["cores"], s["shuffle_partitions"],
                float(s["sample_fraction"]), master, fit_seconds, eval_seconds, auc)

    results = []
    for group in side_by_side(settings, slots):
        with ThreadPoolExecutor(max_workers=len(group)) as threads:
            results += threads.map(run, group)
    report = records_frame(
        spark, sorted(results), "setting_id int, experiment string, cores int, shuffle_partitions int, "
                 "sample_fraction double, master string, fit_seconds double, "
                 "eval_seconds double, auc_roc double")
    csv_report_write(report.withColumn("run_id", F.lit(rid)), f"{out}/sweep_{rid}")
    return report


def fit_pipeline_gbt() -> Pipeline:
    """The timed boosted-tree pipeline: 30 rounds, depth 5, 32 bins, seed 42."""
    return model_pipeline("gbt", FEATURES, LABEL, maxIter=30, maxDepth=5, maxBins=32, seed=42)


def _baseline_pipelines(spark: SparkSession, n_train: int) -> dict[str, Pipeline]:
    logreg = Pipeline(stages=[
        assemble_features(FEATURES, RAW_VECTOR),
        scale_features(RAW_VECTOR, SCALED_VECTOR),
        LogisticRegression(featuresCol=SCALED_VECTOR, labelCol=LABEL, maxIter=200,
                           regParam=1.0 / max(n_train, 1), elasticNetParam=0.0,
                           standardization=False)])
    forest = Pipeline(stages=[
        assemble_features(FEATURES, RAW_VECTOR),
        RandomForestClassifier(featuresCol=RAW_VECTOR, labelCol=LABEL, numTrees=200,
                               maxDepth=10, seed=42,
                               maxMemoryInMB=TREE_MEMORY_MB)])
    return {"baseline_logreg": logreg, "baseline_random_forest": forest}


def chosen_rows(records: DataFrame, chosen: DataFrame) -> DataFrame:
    """Clean rows of the events in ``chosen`` with its other columns.

    Records of other events are dropped before the latest versions are looked
    for, so only the chosen ones' features are moved.
    """
    kept = records.join(chosen.select(EVENT_KEY), EVENT_KEY, "left_semi")
    return clean_events(kept).select(EVENT_KEY, LABEL, *FEATURES).join(chosen, EVENT_KEY)


def baseline_models(spark: SparkSession, tables_dir: str, n: int = 300000,
                    test_size: float = 0.2, threshold: float = 0.5,
                    out_dir: str | None = None, run_id: str | None = None) -> DataFrame:
    """Timed logistic and forest baselines on an exact-size sample with a stratified split.

    Reports, per model, the actual sample size, fit wall time, ROC area and
    average precision of the class-1 probability, class-1 F1 at probability
    >= ``threshold`` and the dense confusion matrix as text.  Rows stay in
    the cluster throughout.
    """
    out = out_dir or scratch_dir(spark, "baseline")
    rid = run_id or new_run_id()
    # Rank and split only the narrow (key, label) rows, then cut the lineage
    # so the feature join starts from a stored assignment.
    picked = sample_exact_n(clean(spark, tables_dir).select(EVENT_KEY, LABEL), n, EVENT_KEY)
    assignment = persist_result(
        stratified_split(picked.select(EVENT_KEY, LABEL), LABEL, EVENT_KEY, test_size)
        .select(EVENT_KEY, "split"))
    split = chosen_rows(events(spark, tables_dir), assignment)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    results = []
    with layout.balanced_cache(train, test) as (tr, te):
        n_train = tr.count()
        n_rows = n_train + te.count()
        for name, pipeline in _baseline_pipelines(spark, n_train).items():
            start = time.perf_counter()
            model = pipeline.fit(tr)
            seconds = time.perf_counter() - start
            scored = score(model, te, [LABEL]).withColumn(
                "predicted", (F.col("probability") >= threshold).cast("int"))
            scored = scored.withColumn("model", F.lit(name))
            areas = M.rank_areas(scored, ["model"], LABEL, "probability")
            cells = M.with_f1(M.confusion_cells(scored, ["model"], LABEL, "predicted"), 0.0)
            row = areas.join(cells, "model").select(
                "auc_roc", F.col("average_precision").alias("auc_pr"),
                F.col("f1_class1").alias("f1"),
                M.matrix_text().alias("confusion_matrix")).first()
            results.append((rid, name, n_rows, seconds, row["auc_roc"], row["auc_pr"],
                            row["f1"], row["confusion_matrix"]))
    report = records_frame(
        spark, results, "run_id string, model string, n_rows bigint, train_seconds double, "
                 "auc_roc double, auc_pr double, f1 double, confusion_matrix string")
    csv_report_write(report, f"{out}/baseline_{rid}")
    return report
