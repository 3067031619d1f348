"""Physical plans: work stays in the JVM, scans read only what they need, and no
row-level window runs in a single partition."""

from __future__ import annotations

import re

import pytest

from quarkflow.plans import events, scores
from tests.conftest import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas",
                "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def static_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


QUERIES = [(scores, "evaluate_stored_scores"), (scores, "threshold_metrics"),
           (events, "sample_exact_n"), (events, "stratified_split"),
           (events, "random_split"), (events, "feature_null_audit")]


@pytest.mark.parametrize("module,name", QUERIES, ids=[q[1] for q in QUERIES])
def test_no_python_in_the_plan(spark, static_plans, module, name):
    text = plan_text(getattr(module, name)(spark, tables("sf0.001")))
    assert not [n for n in PYTHON_NODES if n in text]


def windows(text: str) -> list[str]:
    return [line for line in text.splitlines() if re.search(r"\bWindow\b", line)]


def test_rank_areas_window_is_partitioned_by_bucket(spark, static_plans):
    text = plan_text(scores.evaluate_stored_scores(spark, tables("sf0.001")))
    row_windows = [w for w in windows(text) if "_s#" in w]
    assert row_windows, text
    assert all("_k#" in w for w in row_windows)


def test_exact_sample_ranks_within_draw_buckets(spark, static_plans):
    text = plan_text(events.sample_exact_n(spark, tables("sf0.001")))
    ranked = [w for w in windows(text) if "row_number()" in w and "u_sample_n" in w]
    assert ranked and all("_bucket#" in w for w in ranked)


def test_scan_reads_only_needed_columns(spark, static_plans):
    text = plan_text(events.label_distribution(spark, tables("sf0.001")))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert schema == "label:double"


def test_sample_filter_is_applied_before_the_shuffle(spark, static_plans):
    text = plan_text(events.sample_fraction(spark, tables("sf0.001")))
    before_exchange = text.split("Exchange hashpartitioning")[-1]
    assert "md5" in before_exchange
