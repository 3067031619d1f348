"""Keyed draws, samples, splits, folds and distributed ranks."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarkflow.functions.draws import keyed_uniform
from quarkflow.operators import sampling as S
from quarkflow.operators.cleaning import clean_events
from quarkflow.schema import FEATURES
from tests.conftest import tables


def ids(spark, n, parts=4):
    return spark.range(n, numPartitions=parts).select(
        F.col("id").alias("event_id"), (F.col("id") % 3 == 0).cast("double").alias("label"))


def test_keyed_draw_known_value(spark):
    df = spark.createDataFrame([("1",)], "id string")
    u = df.select(keyed_uniform("id", "split").alias("u")).first()["u"]
    assert u == pytest.approx(0.0878330182749778, abs=1e-15)


def test_draws_ignore_partitioning_and_order(spark):
    a = ids(spark, 2000, 1)
    b = ids(spark, 2000, 7).orderBy(F.rand(3))
    one = {r[0] for r in S.sample_fraction(a, 0.3, "event_id").select("event_id").collect()}
    two = {r[0] for r in S.sample_fraction(b, 0.3, "event_id").select("event_id").collect()}
    assert one == two


def test_smaller_fraction_is_a_subset(spark):
    df = ids(spark, 3000)
    small = {r[0] for r in S.sample_fraction(df, 0.1, "event_id").collect()}
    large = {r[0] for r in S.sample_fraction(df, 0.3, "event_id").collect()}
    assert small <= large and len(small) < len(large)


def test_split_is_disjoint_and_exhaustive(spark):
    df = ids(spark, 3000)
    tagged = S.random_split(df, (0.8, 0.2), "event_id").collect()
    assert len(tagged) == 3000
    assert {r["split"] for r in tagged} == {"train", "test"}
    train, test = S.train_test(df, "event_id", 0.8)
    a = {r[0] for r in train.select("event_id").collect()}
    b = {r[0] for r in test.select("event_id").collect()}
    assert not (a & b) and len(a | b) == 3000


def test_folds_cover_every_row_once(spark):
    folds = S.kfold_assign(ids(spark, 999), 3, "event_id").collect()
    assert len(folds) == 999
    assert set(Counter(r["fold"] for r in folds)) == {0, 1, 2}


def test_exact_n_sample(spark):
    df = ids(spark, 1000)
    got = S.sample_exact_n(df, 137, "event_id").collect()
    assert sorted(r["rank"] for r in got) == list(range(1, 138))
    everyone = S.sample_exact_n(df, 5000, "event_id").count()
    assert everyone == 1000


def test_stratified_quotas_by_largest_remainder(spark):
    # 7 + 3 rows, test share 0.25: T = ceil(2.5) = 3; shares 2.1 and 0.9 give 2 and 1.
    df = spark.createDataFrame([(i, 0.0 if i < 7 else 1.0) for i in range(10)],
                               "event_id long, label double")
    split = S.stratified_split(df, "label", "event_id", 0.25).collect()
    test = Counter(r["label"] for r in split if r["split"] == "test")
    assert test == {0.0: 2, 1.0: 1}


def test_stratified_tie_goes_to_lower_label(spark):
    # 5 + 5 rows, test share 0.3: T = 3; shares 1.5 and 1.5 tie, the spare goes to label 0.
    df = spark.createDataFrame([(i, float(i % 2)) for i in range(10)],
                               "event_id long, label double")
    split = S.stratified_split(df, "label", "event_id", 0.3).collect()
    test = Counter(r["label"] for r in split if r["split"] == "test")
    assert test == {0.0: 2, 1.0: 1}


def test_stratified_size_is_exact_at_scale(spark):
    n = 1237
    df = ids(spark, n)
    split = S.stratified_split(df, "label", "event_id", 0.2)
    assert split.where(F.col("split") == "test").count() == math.ceil(0.2 * n - 1e-9)


def test_native_split_is_exhaustive(spark):
    df = ids(spark, 2000)
    train, test = S.random_split_native(df, (0.8, 0.2), 42)
    assert train.count() + test.count() == 2000
    assert train.join(test, "event_id").count() == 0


def test_features_stay_out_of_the_version_shuffle(spark):
    events = spark.read.parquet(os.path.join(tables("sf0.001"), "collision_events.parquet"))
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = clean_events(events).select("event_id", "label")._jdf.queryExecution().explainString(mode)
    moved = re.findall(r"Exchange\nInput \[\d+\]: \[(.*?)\]", plan)
    assert moved and not any(feature in columns for columns in moved for feature in FEATURES if len(feature) > 1)
