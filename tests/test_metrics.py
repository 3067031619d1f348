"""Metric operators: published goldens, a hand-checked tie fixture and brute force."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from quarkflow.operators import metrics as M

# (label, score) rows with ties across classes; expected values worked by hand.
TIES = [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.6), (0, 0.5), (1, 0.5),
        (0, 0.3), (0, 0.2), (1, 0.2), (0, 0.1), (0, 0.1)]


def frame(spark, rows, group="g"):
    return spark.createDataFrame([(group, float(y), float(s)) for y, s in rows],
                                 "g string, label double, score double")


def brute_force(rows):
    """Pairwise ROC area and the step/trapezoid PR areas straight from the definitions."""
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    roc = wins / (len(pos) * len(neg))
    P = len(pos)
    cp = cq = 0
    ap = trap = 0.0
    prev = None
    for s in sorted({s for _, s in rows}, reverse=True):
        p = sum(1 for y, t in rows if t == s and y == 1)
        q = sum(1 for y, t in rows if t == s and y == 0)
        cp += p
        cq += q
        prec = cp / (cp + cq)
        ap += p / P * prec
        trap += p / P * (prec + (prec if prev is None else prev)) / 2
        prev = prec
    return roc, trap, ap


def test_tie_fixture(spark):
    row = M.rank_areas(frame(spark, TIES), ["g"], "label", "score").first()
    assert row["auc_roc"] == pytest.approx(0.7833333333333334, abs=1e-12)
    assert row["auc_pr"] == pytest.approx(0.7626984126984127, abs=1e-12)
    assert row["average_precision"] == pytest.approx(0.7277777777777779, abs=1e-12)
    assert (row["positives"], row["negatives"]) == (5, 6)


@pytest.mark.parametrize("buckets", [2, 4, 128])
def test_bucketed_running_sums_match_brute_force(spark, buckets):
    rng = random.Random(11)
    groups = {}
    for g in ("a", "b", "c"):
        groups[g] = [(rng.randint(0, 1), round(rng.gauss(0, 1), 1)) for _ in range(150)]
    df = spark.createDataFrame(
        [(g, float(y), float(s)) for g, rows in groups.items() for y, s in rows],
        "g string, label double, score double")
    got = {r["g"]: r for r in M.rank_areas(df, ["g"], "label", "score", buckets=buckets)
           .collect()}
    for g, rows in groups.items():
        roc, trap, ap = brute_force(rows)
        assert got[g]["auc_roc"] == pytest.approx(roc, abs=1e-12)
        assert got[g]["auc_pr"] == pytest.approx(trap, abs=1e-12)
        assert got[g]["average_precision"] == pytest.approx(ap, abs=1e-12)


def test_areas_ignore_strictly_increasing_rescaling(spark):
    base = M.rank_areas(frame(spark, TIES), ["g"], "label", "score").first()
    rescaled = frame(spark, TIES).withColumn("score", F.exp(F.col("score") * 3) + 7)
    other = M.rank_areas(rescaled, ["g"], "label", "score").first()
    for c in ("auc_roc", "auc_pr", "average_precision"):
        assert other[c] == pytest.approx(base[c], abs=1e-12)


def test_one_class_has_no_roc_area(spark):
    only_pos = frame(spark, [(1, 0.3), (1, 0.7)])
    row = M.rank_areas(only_pos, ["g"], "label", "score").first()
    assert row["auc_roc"] is None
    only_neg = frame(spark, [(0, 0.3), (0, 0.7)])
    row = M.rank_areas(only_neg, ["g"], "label", "score").first()
    assert row["auc_roc"] is None and row["auc_pr"] is None


def test_null_labels_and_scores_are_left_out(spark):
    rows = spark.createDataFrame(
        [("g", 1.0, 0.9), ("g", None, 0.5), ("g", 0.0, None), ("g", 0.0, 0.1)],
        "g string, label double, score double")
    row = M.rank_areas(rows, ["g"], "label", "score").first()
    assert (row["positives"], row["negatives"], row["auc_roc"]) == (1, 1, 1.0)


# Published confusion matrices (tn, fp, fn, tp) with their weighted and class-1 F1.
GOLDENS = [
    ((145039, 17929, 47468, 89780), 0.7780834214448236, 0.7330266128340892),
    ((142375, 20593, 43163, 94085), 0.7849966169838852, 0.7469256845264085),
    ((141537, 21431, 39680, 97568), 0.7945913149413474, 0.7615152567639816),
    ((149615, 13353, 57475, 79773), 0.7555486778549014, 0.6925521109152942),
    ((28722, 3828, 8996, 18454), 0.7830211256178966, 0.7421378589238318),
    ((28626, 3924, 8373, 19077), 0.7925685384347443, 0.7562585478979604),
]


@pytest.mark.parametrize("cells,weighted,class1", GOLDENS)
def test_f1_goldens(spark, cells, weighted, class1):
    df = spark.createDataFrame([cells], "tn long, fp long, fn long, tp long")
    row = M.with_f1(df).first()
    assert row["f1_weighted"] == pytest.approx(weighted, abs=1e-12)
    assert row["f1_class1"] == pytest.approx(class1, abs=1e-12)


def test_confusion_from_rows_matches_cells(spark):
    tn, fp, fn, tp = 4, 2, 1, 4
    rows = ([(0.0, 0.0)] * tn + [(0.0, 1.0)] * fp + [(1.0, 0.0)] * fn + [(1.0, 1.0)] * tp
            + [(None, 1.0)])
    df = spark.createDataFrame([("m", y, p) for y, p in rows],
                               "model string, label double, prediction double")
    cells = M.confusion_cells(df, ["model"]).first()
    assert (cells["tn"], cells["fp"], cells["fn"], cells["tp"]) == (tn, fp, fn, tp)
    long_form = {(r["y"], r["yhat"]): r["count"]
                 for r in M.confusion_counts(df, ["model"]).collect()}
    assert long_form == {(0, 0): tn, (0, 1): fp, (1, 0): fn, (1, 1): tp}
    f1 = M.with_f1(M.confusion_cells(df, ["model"])).first()
    assert f1["f1_weighted"] == pytest.approx(0.727273, abs=1e-6)
    assert f1["f1_class1"] == pytest.approx(0.727273, abs=1e-6)


def test_threshold_at_the_boundary_predicts_one(spark):
    from quarkflow.functions.columns import threshold_predict
    df = spark.createDataFrame([(0.5,), (0.4999,), (None,)], "p double")
    got = [r["predicted"] for r in threshold_predict(df, "p", 0.5).collect()]
    assert got == [1, 0, None]


def test_evaluate_nests_sorted_cells(spark):
    rows = [(y, s) for y, s in TIES]
    df = spark.createDataFrame(
        [("m", float(y), float(s), 1.0 if s >= 0.5 else 0.0) for y, s in rows],
        "model string, label double, raw_margin double, prediction double")
    row = M.evaluate(df, ["model"]).first()
    cells = [(c["y"], c["yhat"], c["count"]) for c in row["confusion_matrix_counts"]]
    assert cells == sorted(cells)
    assert sum(c[2] for c in cells) == len(rows)
    assert list(itertools.chain(*[[c[0], c[1]] for c in cells]))[:2] == [0, 0]


@pytest.mark.parametrize("buckets", [3, 16])
def test_roc_curve_points_are_exact_at_their_thresholds(spark, buckets):
    rng = random.Random(3)
    rows = [(rng.randint(0, 1), round(rng.gauss(0, 1), 1)) for _ in range(300)]
    points = M.roc_curve_points(frame(spark, rows), ["g"], "label", "score", buckets).collect()
    P = sum(1 for y, _ in rows if y == 1)
    N = len(rows) - P
    assert len(points) <= buckets + 1
    origin = [p for p in points if p["threshold"] is None]
    assert len(origin) == 1 and origin[0]["tpr"] == 0.0 and origin[0]["fpr"] == 0.0
    for p in points:
        if p["threshold"] is None:
            continue
        tpr = sum(1 for y, s in rows if y == 1 and s >= p["threshold"]) / P
        fpr = sum(1 for y, s in rows if y == 0 and s >= p["threshold"]) / N
        assert p["tpr"] == pytest.approx(tpr, abs=1e-12)
        assert p["fpr"] == pytest.approx(fpr, abs=1e-12)
    lowest = min(p["threshold"] for p in points if p["threshold"] is not None)
    assert lowest == min(s for _, s in rows)


def test_one_class_group_gives_curve_without_failing(spark):
    only_pos = frame(spark, [(1, 0.3), (1, 0.7), (1, 0.7)])
    points = M.roc_curve_points(only_pos, ["g"], "label", "score", 4).collect()
    assert [p for p in points if p["threshold"] is None]
    assert all(p["fpr"] in (None, 0.0) for p in points)


def test_tie_fixture_with_a_strict_threshold(spark):
    df = spark.createDataFrame(
        [("m", float(y), 1.0 if s > 0.5 else 0.0) for y, s in TIES],
        "model string, label double, prediction double")
    row = M.with_f1(M.confusion_cells(df, ["model"])).first()
    assert (row["tn"], row["fp"], row["fn"], row["tp"]) == (5, 1, 2, 3)
    assert row["f1_weighted"] == pytest.approx(0.722611, abs=1e-6)
    assert row["f1_class1"] == pytest.approx(0.666667, abs=1e-6)
