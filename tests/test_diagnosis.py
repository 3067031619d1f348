"""Error regions: what is kept in memory for every scored event and feature."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarkflow.operators import metrics
from quarkflow.plans.diagnosis import errors_by_feature_region
from quarkflow.schema import FEATURES


def test_error_regions_count_rows_without_names(spark, scratch, monkeypatch):
    ids = spark.range(10).withColumnRenamed("id", "event_id")
    ids.select("event_id", F.lit(1).alias("reco_version"), *(F.col("event_id").cast("double").alias(c) for c in FEATURES)) \
        .write.parquet(f"{scratch}/collision_events.parquet")
    ids.select(F.lit("r1").alias("score_run"), F.explode(F.array(F.lit("gbt"), F.lit("logreg"))).alias("model"), "event_id",
               F.lit(1.0).alias("label"), (F.col("event_id") % 2).cast("double").alias("prediction")) \
        .write.parquet(f"{scratch}/event_scores.parquet")
    counted = []
    running_counts = metrics.running_counts
    monkeypatch.setattr(metrics, "running_counts", lambda df, *args: counted.append(df) or running_counts(df, *args))
    found = errors_by_feature_region(spark, scratch).collect()
    assert len(found) == 2 * len(FEATURES) * 5
    assert {(r.model, r.feature, r.region, r.n, r.low, r.high, r.errors) for r in found if r.region == 5} == {
        (model, feature, 5, 2, 8.0, 9.0, 1) for model in ("gbt", "logreg") for feature in FEATURES}
    assert "string" not in dict(counted[0].dtypes).values()
