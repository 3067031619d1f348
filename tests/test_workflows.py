"""The timed workflows on small tables: what they fit, on which rows, and how many tasks that takes."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from quarkflow.operators import metrics as M
from quarkflow.plans import events, training, workflow
from tests.conftest import tables


def test_training_sweep_reports_every_setting(spark, scratch):
    shutil.copy(os.path.join(tables("sf0.01"), "collision_events.parquet"), scratch)
    settings = [(1, "strong", 2, 8, 0.2), (2, "strong", 2, 8, 0.2), (3, "weak", 4, 6, 0.3)]
    spark.createDataFrame(
        settings, "setting_id int, experiment string, cores int, shuffle_partitions int, sample_fraction double",
    ).write.parquet(f"{scratch}/sweep_settings.parquet")
    rows = workflow.training_sweep(spark, scratch, f"{scratch}/out", "run").collect()
    assert [tuple(r)[:5] for r in rows] == settings
    assert all(r.fit_seconds > 0 and r.eval_seconds > 0 and r.master == spark.sparkContext.master for r in rows)
    assert rows[0].auc_roc == pytest.approx(rows[1].auc_roc, abs=1e-9)  # sums may run in another order
    assert all(0.7 < r.auc_roc < 1 for r in rows)
    assert spark.read.csv(f"{scratch}/out/sweep_run", header=True).count() == 3


def test_settings_share_the_slots_that_they_need():
    settings = [Row(setting_id=i, cores=c) for i, c in enumerate([6, 2, 4, 2, 9])]
    groups = [[s.cores for s in group] for group in workflow.side_by_side(settings, 8)]
    assert groups == [[2, 2, 4], [6], [9]]


def test_baseline_models_use_an_exact_stratified_sample(spark, scratch):
    rows = workflow.baseline_models(spark, tables("sf0.01"), n=500, out_dir=scratch).collect()
    assert {r.model for r in rows} == {"baseline_logreg", "baseline_random_forest"}
    for row in rows:
        assert row.n_rows == 500 and row.train_seconds > 0 and row.auc_roc > 0.7
        assert sum(map(int, row.confusion_matrix.replace("[", "").replace("]", "").split(","))) == 100


def test_only_chosen_events_have_their_features_moved(spark):
    folder = tables("sf0.01")
    clean = events.clean(spark, folder)
    chosen = clean.select("event_id").where("event_id % 7 = 0").withColumn("split", F.lit("train")).checkpoint()
    found = workflow.chosen_rows(events.events(spark, folder), chosen)
    assert found.count() == chosen.count() > 0
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("LeftSemi")  # the plan's last steps come first


def test_stages_are_fitted_on_training_rows(spark):
    rows = {r.model: r for r in training.fit_stages_on_train(spark, tables("sf0.01")).collect()}
    train, _ = training.split_rows(spark, tables("sf0.01"))
    assert {r.train_rows for r in rows.values()} == {train.count()}
    assert rows["gbt"].stages == "VectorAssembler,GBTClassificationModel"
    assert rows["logreg"].stages == "VectorAssembler,StandardScalerModel,LogisticRegressionModel"
    assert all(r.auc_roc > 0.7 for r in rows.values())


def test_balanced_splits_hold_every_row_and_leave_no_cache(spark):
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    rows = events.balance_and_cache(spark, tables("sf0.1")).collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached
    wanted = {r.split: r["count"] for r in events.random_split(spark, tables("sf0.1")).groupBy("split").count().collect()}
    for split, n in wanted.items():
        sizes = [r.n for r in rows if r.split == split]
        assert len(sizes) == 64 and sum(sizes) == n and max(sizes) <= 2 * n / 64


@pytest.mark.parametrize("distinct, ranges", [(50, 1), (40_000, 2)])
def test_more_scores_take_more_ranges(spark, distinct, ranges):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "32k")
    try:
        scored = spark.range(distinct).select((F.col("id") % 2).alias("label"), F.rand(1).alias("score"), F.lit(1).alias("g"))
        found = M.score_ranges(scored, ["g"], "label", "score").select("_k").distinct().count()
        assert found == 1 if ranges == 1 else found >= ranges
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")
