"""Row placement: hot keys are spread, caches are balanced, native samplers stay in bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from quarkflow.operators import layout
from quarkflow.plans import events
from tests.conftest import tables
from quarkflow.operators.layout import balance


def test_hot_key_is_spread_over_partitions(spark):
    # One key holds a third of the rows; the rest are spread over 50 small keys.
    n = 6000
    rows = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 50 + 100)
        .alias("run_number"), F.col("id").alias("event_id"))
    spread = layout.repartition_by_key(rows, "run_number", 16)
    sizes = [r["n"] for r in layout.partition_sizes(spread).collect()]
    assert sum(sizes) == n
    assert max(sizes) <= 2 * n / 16
    hot = spread.where(F.col("run_number") == 7).select(F.spark_partition_id().alias("p"))
    assert hot.distinct().count() > 1


def test_repartition_query_lists_every_partition(spark):
    rows = events.repartition_by_key(spark, tables("sf0.01")).collect()
    sizes = {r["partition_id"]: r["n"] for r in rows}
    assert sorted(sizes) == list(range(64))
    total = sum(sizes.values())
    assert total == spark.read.parquet(f"{tables('sf0.01')}/collision_events.parquet").count()
    assert max(sizes.values()) <= 2 * total / 64


def test_balanced_cache_spreads_and_releases(spark):
    df = spark.range(5000).select(F.col("id"), (F.col("id") % 2).alias("label"))
    with layout.balanced_cache(df, num_partitions=10) as (cached,):
        assert cached.is_cached
        sizes = [r["n"] for r in layout.partition_sizes(cached).collect()]
        assert len(sizes) == 10 and max(sizes) <= 2 * 500
        mixed = cached.groupBy(F.spark_partition_id()).agg(F.countDistinct("label").alias("k"))
        assert all(r["k"] == 2 for r in mixed.collect())
    assert not cached.is_cached


def test_native_sample_and_split_stay_within_tolerance(spark):
    folder = tables("sf0.01")
    clean = events.clean(spark, folder).select("event_id", "label").collect()
    n = len(clean)
    share = sum(1 for r in clean if r["label"] == 1) / n
    kept = events.sample_fraction_native(spark, folder).collect()
    k = len(kept)
    assert abs(k - 0.3 * n) <= 4 * math.sqrt(0.21 * n) + 1
    assert abs(sum(1 for r in kept if r["label"] == 1) / k - share) <= 4 * math.sqrt(0.25 / k) + 0.01
    assert len({r["event_id"] for r in kept}) == k
    split = events.random_split_native(spark, folder).collect()
    assert len(split) == n and len({r["event_id"] for r in split}) == n
    t = sum(1 for r in split if r["split"] == "test")
    assert abs(t - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 1


def test_balanced_rows_do_not_depend_on_how_they_arrive(spark):
    rows = spark.range(5000).selectExpr("id", "sin(id) x")
    placed = [[p for p in balance(rows.repartition(n), 6).rdd.glom().collect()] for n in (3, 7)]
    assert placed[0] == placed[1]
    assert max(map(len, placed[0])) < 1.3 * min(map(len, placed[0]))
