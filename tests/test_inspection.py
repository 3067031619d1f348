"""Calibration, contributions, near copies and metrics in force against plain versions."""

from __future__ import annotations

import itertools
import json
import math
from hashlib import md5

import numpy as np
import pytest

from quarkflow.operators import contributions as C
from quarkflow.operators.asof import carry_forward
from quarkflow.operators.calibration import calibrate, isotonic_blocks
from quarkflow.plans import events
from quarkflow.schema import FEATURES


def draw(purpose: str, key: object) -> float:
    return int(md5(f"42:{purpose}:{key}".encode()).hexdigest()[:8], 16) / 2**32


def plain_curve(points: list[tuple[float, float]]) -> dict[float, float]:
    """At each score, the greatest over lower ends of the least over upper ends of the mean label between them."""
    scores = sorted({s for s, _ in points})
    ones = np.cumsum([0, *(sum(y for t, y in points if t == s) for s in scores)])
    rows = np.cumsum([0, *(sum(t == s for t, _ in points) for s in scores)])
    return {s: max(min((ones[b + 1] - ones[a]) / (rows[b + 1] - rows[a]) for b in range(k, len(scores))) for a in range(k + 1))
            for k, s in enumerate(scores)}


def test_calibration_equals_the_definition(spark):
    rng = np.random.default_rng(6)
    rows = [(g, float(np.round(s, 1)), float(rng.random() < 1 / (1 + math.exp(-s)))) for g in ("a", "b") for s in rng.normal(0, 2, 250)]
    table = spark.createDataFrame(rows, "g string, s double, y double").repartition(5)
    asked = spark.createDataFrame([(g, x / 7) for g in "abc" for x in range(-60, 60)], "g string, s double")
    curves = {g: plain_curve([(s, y) for h, s, y in rows if h == g]) for g in "ab"}
    found = calibrate(asked, isotonic_blocks(table, ["g"], "y", "s"), ["g"], "s").collect()
    assert len(found) == 360
    for r in found:
        want = None if r.g == "c" else np.interp(r.s, *zip(*curves[r.g].items()))
        assert r.calibrated == (want if want is None else pytest.approx(want, abs=1e-12))


def test_carry_forward_over_many_ranges(spark):
    rng = np.random.default_rng(3)
    rows = [(int(g), int(t), i, None if rng.random() < 0.9 else i) for i, (g, t) in enumerate(zip(rng.integers(0, 3, 500), rng.integers(0, 90, 500)))]
    found = carry_forward(spark.createDataFrame(rows, "g int, t int, i int, v int"), ["g"], ["t", "i"], "v", "latest").collect()
    last: dict[int, int | None] = {}
    for g, _, i, v in sorted(rows):
        last[g] = v if v is not None else last.get(g)
        assert next(r.latest for r in found if r.i == i) == last[g]
    assert len(found) == 500


def test_contributions_equal_all_orders_of_features():
    shares, value = [0.3, 0.8, 0.5, 0.25], 1.7
    table = C.shapley_table(value, shares)
    for pattern in range(16):
        met = [pattern >> j & 1 for j in range(4)]
        wanted = np.zeros(4)
        for order in itertools.permutations(range(4)):
            known: set[int] = set()
            for i in order:
                before = value * math.prod(met[j] if j in known else shares[j] for j in range(4))
                known.add(i)
                wanted[i] += value * math.prod(met[j] if j in known else shares[j] for j in range(4)) - before
        assert np.allclose(table[pattern], wanted / 24)
