"""Confidence intervals against a plain bootstrap that draws whole rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarkflow.operators import intervals
from quarkflow.plans import scores
from tests.conftest import tables

METRICS = ["auc_roc", "average_precision", "f1_class1"]


def plain_metrics(label: np.ndarray, score: np.ndarray, prediction: np.ndarray) -> tuple[float, float, float]:
    _, place = np.unique(-score, return_inverse=True)
    p, q = np.bincount(place, label), np.bincount(place, 1 - label)
    cp, cq = p.cumsum(), q.cumsum()
    tp, wrong = (label * prediction).sum(), (label != prediction).sum()
    return (q * (cp - p / 2)).sum() / (p.sum() * q.sum()), (p * cp / np.maximum(cp + cq, 1)).sum() / p.sum(), 2 * tp / (2 * tp + wrong)


def plain_bounds(rows: pd.DataFrame, draws: int = 2000) -> np.ndarray:
    random = np.random.default_rng(11)
    label, score, prediction = (rows[c].to_numpy() for c in ("label", "raw_margin", "prediction"))
    drawn = [plain_metrics(label[i], score[i], prediction[i]) for i in (random.integers(0, len(rows), len(rows)) for _ in range(draws))]
    return np.quantile(drawn, [0.025, 0.975], axis=0).T


def made_rows(n: int, seed: int) -> pd.DataFrame:
    random = np.random.default_rng(seed)
    label = (random.random(n) < 0.4).astype(float)
    margin = np.round(random.normal(label * 1.5, 1), 2)
    return pd.DataFrame({"label": label, "raw_margin": margin, "prediction": (margin > 0.7).astype(float)})


def resampled(spark, rows: pd.DataFrame, draws: int = 500):
    counted = spark.createDataFrame(rows).groupBy("g", "label", "raw_margin", "prediction").agg(F.count("*").alias("w"))
    return intervals.resampled_metrics(counted, ["g"], "label", "raw_margin", "prediction", "w", draws)


def test_intervals_match_a_plain_bootstrap_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(intervals, "BLOCK", 64)
    rows = {g: made_rows(n, n) for g, n in (("a", 600), ("b", 1500))}
    found = intervals.metric_bounds(resampled(spark, pd.concat(r.assign(g=g) for g, r in rows.items())), ["g"], METRICS).collect()
    assert len(found) == 6
    for g, part in rows.items():
        for metric, (low, high) in zip(METRICS, plain_bounds(part)):
            r = next(r for r in found if (r.g, r.metric) == (g, metric))
            assert abs(r.low - low) < 0.15 * (high - low) and abs(r.high - high) < 0.15 * (high - low), (r, low, high)


def test_same_draws_whatever_the_partitions_and_scale(spark, monkeypatch):
    monkeypatch.setattr(intervals, "BLOCK", 100)
    rows = made_rows(700, 5).assign(g="a")
    first = resampled(spark, rows, 60).toPandas().sort_values("_draw").reset_index(drop=True)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = resampled(spark, rows.sample(frac=1, random_state=1).assign(raw_margin=lambda r: np.exp(r.raw_margin)), 60)
        again = again.toPandas().sort_values("_draw").reset_index(drop=True)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    pd.testing.assert_frame_equal(first, again, rtol=1e-12)


def test_one_class_has_no_areas(spark):
    rows = made_rows(50, 1).assign(g="a", label=0.0, prediction=0.0)
    found = intervals.metric_bounds(resampled(spark, rows, 20), ["g"], METRICS).collect()
    assert len(found) == 3 and all(r.low is None and r.high is None for r in found)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_intervals_of_stored_models(spark, scale):
    found = scores.metric_intervals(spark, tables(scale)).collect()
    exact = {(r.score_run, r.model): r for r in scores.evaluate_stored_scores(spark, tables(scale)).collect()}
    assert len(found) == 3 * len(exact)
    for r in found:
        want = exact[r.score_run, r.model][r.metric]
        assert r.value == (want if want is None else pytest.approx(want, abs=1e-12))
        assert (r.low is None) == (want is None) and (want is None or r.low <= r.value <= r.high)
