"""Feature stages, classifier pipelines, saving and grid expansion on small built rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from quarkflow.operators import metrics as M
from quarkflow.operators import tuning as T
from quarkflow.operators.features import assemble_features, scale_features, scale_stats
from quarkflow.operators.models import has_probability, model_pipeline, score

COLS = ["x1", "x2", "x3"]


@pytest.fixture(scope="module")
def planted(spark):
    """Rows with a noisy planted label: x1 + x2*x3 separates the classes."""
    rng = random.Random(5)
    rows = []
    for i in range(600):
        x1, x2, x3 = rng.gauss(0, 1), rng.gauss(0, 1), rng.gauss(0, 1)
        y = 1.0 if x1 + 0.8 * x2 * x3 + rng.gauss(0, 0.7) > 0 else 0.0
        rows.append((i, y, x1, x2, x3))
    df = spark.createDataFrame(rows, "event_id long, label double, x1 double, x2 double, "
                                     "x3 double").repartition(2).cache()
    train = df.where(F.col("event_id") % 4 != 0).cache()
    test = df.where(F.col("event_id") % 4 == 0).cache()
    return train, test


def test_scaler_uses_sample_stddev_without_centring(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (6.0, 5.0)], "a double, c double")
    packed = assemble_features(["a", "c"], "v").transform(df)
    model = scale_features("v", "s").fit(packed)
    got = [r["s"] for r in model.transform(packed).select(vector_to_array("s").alias("s"))
           .collect()]
    assert [round(r[0], 4) for r in got] == [0.4629, 0.9258, 1.3887, 2.7775]
    assert all(r[1] == 0.0 for r in got)
    stats = {r["feature"]: r for r in scale_stats(df, ["a", "c"]).collect()}
    assert stats["a"]["stddev"] == pytest.approx(2.160246899469287, abs=1e-12)
    assert stats["c"]["factor"] == 0.0 and stats["a"]["position"] == 1


def test_assembler_fails_or_skips_invalid_rows(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 1.0), (float("nan"), 1.0)], "a double, b double")
    assert assemble_features(["a", "b"], "v", "skip").transform(df).count() == 1
    with pytest.raises(Exception):
        assemble_features(["a", "b"], "v").transform(df).collect()


@pytest.mark.parametrize("name,params", [
    ("logreg", {}), ("linear_svm", {}),
    ("random_forest", {"numTrees": 20, "maxDepth": 4}),
    ("gbt", {"maxIter": 10, "maxDepth": 3}),
])
def test_models_separate_a_planted_signal(spark, planted, name, params):
    train, test = planted
    model = model_pipeline(name, COLS, "label", **params).fit(train)
    scored = score(model, test, ["event_id", "label"])
    assert ("probability" in scored.columns) == has_probability(name)
    areas = M.rank_areas(scored.withColumn("g", F.lit(1)), ["g"], "label", "raw_margin").first()
    assert areas["auc_roc"] > 0.75
    stages = [type(s).__name__ for s in model.stages]
    assert ("StandardScalerModel" in stages) == (name in ("logreg", "linear_svm"))


def test_logistic_margin_is_linear_and_probability_is_its_sigmoid(spark, planted):
    train, test = planted
    model = model_pipeline("logreg", COLS, "label").fit(train)
    scaler, lr = model.stages[1], model.stages[2]
    w = [c * s for c, s in zip(lr.coefficients.toArray(), [1 / v if v else 0.0
                                                             for v in scaler.std.toArray()])]
    for r in score(model, test, ["x1", "x2", "x3"]).limit(20).collect():
        margin = sum(wi * r[c] for wi, c in zip(w, COLS)) + lr.intercept
        assert r["raw_margin"] == pytest.approx(margin, abs=1e-9)
        assert r["probability"] == pytest.approx(1 / (1 + math.exp(-margin)), abs=1e-12)
        assert r["prediction"] == (1.0 if margin > 0 else 0.0)


def test_checkpointed_boosting_gives_the_same_trees(spark, planted):
    train, test = planted
    plain = model_pipeline("gbt", COLS, "label", maxIter=12, maxDepth=3,
                           checkpointInterval=-1).fit(train)
    cut = model_pipeline("gbt", COLS, "label", maxIter=12, maxDepth=3,
                         checkpointInterval=5).fit(train)
    a = score(plain, test, ["event_id"]).select("event_id", "raw_margin")
    b = score(cut, test, ["event_id"]).select("event_id", F.col("raw_margin").alias("r2"))
    assert a.join(b, "event_id").where(F.abs(F.col("raw_margin") - F.col("r2")) > 1e-12) \
        .count() == 0


def test_param_grid_last_parameter_fastest(spark):
    grids = spark.createDataFrame(
        [("p", 1, "maxDepth", [4.0, 5.0]), ("p", 2, "maxIter", [30.0, 50.0]),
         ("p", 3, "stepSize", [0.05, 0.1]), ("p", 3, "stepSize", [0.05, 0.1]),
         ("q", 1, "maxDepth", [2.0]), ("q", 2, "maxIter", []), ],
        "preset string, position int, param string, param_values array<double>")
    rows = T.param_grid(grids).orderBy("preset", "point").collect()
    p = [(r["maxDepth"], r["maxIter"], r["stepSize"]) for r in rows if r["preset"] == "p"]
    assert p == [(4, 30, 0.05), (4, 30, 0.1), (4, 50, 0.05), (4, 50, 0.1),
                 (5, 30, 0.05), (5, 30, 0.1), (5, 50, 0.05), (5, 50, 0.1)]
    assert [r["point"] for r in rows if r["preset"] == "p"] == list(range(1, 9))
    assert not [r for r in rows if r["preset"] == "q"]


def test_cross_validation_scores_each_fold_once(spark, planted):
    train, _ = planted
    folded = train.withColumn("fold", (F.col("event_id") % 3).cast("int"))
    points = [{"point": 1, "maxDepth": 2, "maxIter": 3}, {"point": 2, "maxDepth": 3, "maxIter": 3}]
    result = T.cross_validate(
        folded, points, 3, lambda p: model_pipeline("gbt", COLS, "label", maxDepth=p["maxDepth"],
                                                    maxIter=p["maxIter"]),
        ["label"], parallelism=2).collect()
    assert len(result) == 6
    sizes = {r["fold"]: r["n_validation"] for r in result}
    assert sum(sizes.values()) == train.count()
    assert all(r["auc_roc"] > 0.6 for r in result)


def test_trees_beat_linear_models_on_an_interaction(spark, planted):
    train, test = planted

    def area(name, **params):
        model = model_pipeline(name, COLS, "label", **params).fit(train)
        scored = score(model, test, ["label"]).withColumn("g", F.lit(1))
        return M.rank_areas(scored, ["g"], "label", "raw_margin").first()["auc_roc"]

    linear = area("logreg")
    assert area("random_forest", numTrees=30, maxDepth=5) > linear
    assert area("gbt", maxIter=15, maxDepth=3) > linear
