"""Bootstrap confidence intervals of ranking metrics, drawn block by block over ordered scores.

A resample gives each row a Poisson(1) number of copies, so ``n`` equal rows get a
Poisson(n) number.  Rows are cut by their place in the order of scores into blocks of
bounded size, each with random numbers of its own.  They depend on nothing else, so results are the same
under any partitioning and any increasing rescaling of the scores.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarkflow.operators.distributions import running_totals
from quarkflow.session import persist_result

#: Rows in a block; equal scores are one entry of it, however many they are.
BLOCK = 4096
#: Resamples held in memory at a time.
AT_ONCE = 50
CELLS = ["tn", "fp", "fn", "tp"]


def _copies(key: tuple, cells: pd.DataFrame, draws: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Resample numbers, and the copies of positives and of all four cells: (resample, score[, cell]), highest score first."""
    counts = cells.sort_values("_order")[CELLS].to_numpy()
    random = np.random.Generator(np.random.PCG64(zlib.crc32("\x1f".join(map(str, key)).encode())))
    for start in range(0, draws, AT_ONCE):
        numbers = np.arange(start, min(start + AT_ONCE, draws))
        copies = random.poisson(counts, (len(numbers), *counts.shape))
        yield numbers, copies[:, :, 2] + copies[:, :, 3], copies


def resampled_metrics(counted: DataFrame, group_cols: list[str], label: str, score: str, prediction: str, weight: str,
                      draws: int = 500) -> DataFrame:
    """``auc_roc``, ``average_precision`` and ``f1_class1`` of each group in each of ``draws`` resamples, null where undefined.

    ``counted`` has ``weight`` rows per group, score, label (0 or 1) and prediction (0 or 1).
    """
    g, w = list(group_cols), F.col(weight)
    block = [*g, "_block"]
    cells = counted.groupBy(*g, (-F.col(score)).alias("_order")).agg(
        *(F.sum(F.when((F.col(label) == y) & (F.col(prediction) == p), w).otherwise(0)).alias(c)
          for c, (y, p) in zip(CELLS, ((0, 0), (0, 1), (1, 0), (1, 1)))), F.sum(w).alias("_n"))
    placed = persist_result(running_totals(cells, g, "_order", ["_n"]).select(
        *g, F.floor((F.col("_n_upto") - F.col("_n")) / BLOCK).alias("_block"), "_order", *CELLS))
    keys = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.select(*block).schema)

    def with_keys(key: tuple, parts: list[pd.DataFrame]) -> pd.DataFrame:
        out = pd.concat(parts, ignore_index=True)
        for at, (name, value) in enumerate(zip(block, key)):
            out.insert(at, name, value)
        return out

    def totals(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for numbers, p, copies in _copies(key, rows, draws):
            q = copies[:, :, 0] + copies[:, :, 1]
            fp, fn, tp = (copies[:, :, i].sum(1) for i in (1, 2, 3))
            parts.append(pd.DataFrame({
                "_draw": numbers, "_p": p.sum(1), "_q": q.sum(1), "_roc": (q * (p.cumsum(1) - p / 2)).sum(1), "_fp": fp, "_fn": fn, "_tp": tp}))
        return with_keys(key, parts)

    def precision(key: tuple, rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        above, parts = above.sort_values("_draw"), []
        p0, n0 = above["_p0"].to_numpy(), (above["_p0"] + above["_q0"]).to_numpy()
        for numbers, p, copies in _copies(key, rows, draws):
            reached = n0[numbers, None] + copies.sum(2).cumsum(1)
            share = (p0[numbers, None] + p.cumsum(1)) / np.maximum(reached, 1)
            parts.append(pd.DataFrame({"_draw": numbers, "_ap": (p * share).sum(1)}))
        return with_keys(key, parts)

    drawn = persist_result(placed.groupBy(*block).applyInPandas(
        totals, f"{keys}, _draw int, _p long, _q long, _roc double, _fp long, _fn long, _tp long"))
    higher = Window.partitionBy(*g, "_draw").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offset = drawn.select("*", *(F.coalesce(F.sum(c).over(higher), F.lit(0)).alias(f"{c}0") for c in ("_p", "_q")))
    steps = placed.groupBy(*block).cogroup(offset.select(*block, "_draw", "_p0", "_q0").groupBy(*block)).applyInPandas(
        precision, f"{keys}, _draw int, _ap double").groupBy(*g, "_draw").agg(F.sum("_ap").alias("_ap"))
    sums = offset.groupBy(*g, "_draw").agg(
        F.sum(F.col("_roc") + F.col("_q") * F.col("_p0").cast("double")).alias("_roc"),
        *(F.sum(c).cast("double").alias(c) for c in ("_p", "_q", "_fp", "_fn", "_tp")))
    both = (F.col("_p") > 0) & (F.col("_q") > 0)
    return sums.join(steps, [*g, "_draw"]).select(
        *g, "_draw", F.when(both, F.col("_roc") / (F.col("_p") * F.col("_q"))).alias("auc_roc"),
        F.when(both, F.col("_ap") / F.col("_p")).alias("average_precision"),
        F.try_divide(2 * F.col("_tp"), 2 * F.col("_tp") + F.col("_fp") + F.col("_fn")).alias("f1_class1"))


def metric_bounds(resampled: DataFrame, group_cols: list[str], metrics: list[str], level: float = 0.95) -> DataFrame:
    """Per group and ``metric`` the central interval ``low`` to ``high`` that holds ``level`` of the resamples."""
    tail = (1 - level) / 2
    one = resampled.select(*group_cols, F.inline(F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).alias("_v")) for m in metrics))))
    ends = one.groupBy(*group_cols, "metric").agg(F.percentile("_v", F.array(F.lit(tail), F.lit(1 - tail))).alias("_ends"))
    return ends.select(*group_cols, "metric", F.col("_ends")[0].alias("low"), F.col("_ends")[1].alias("high"))
