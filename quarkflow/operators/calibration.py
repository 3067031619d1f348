"""Honest probabilities from ranking scores: isotonic regression by pooling.

The best never-decreasing curve through labelled scores is found by pooling
neighbouring scores whose means are out of order (pool adjacent violators).
Pooling inside any range of scores leaves blocks that the final curve never
splits again, so ranges are pooled in parallel and their few blocks once more
together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarkflow.operators.asof import carry_forward
from quarkflow.operators.metrics import score_ranges


class Block(NamedTuple):
    """Neighbouring scores that share one value of the curve."""

    low: float
    high: float
    positives: int
    rows: int


def pool(blocks: Iterable[Block]) -> list[Block]:
    """Blocks in ascending order of score, merged until their means rise."""
    out: list[Block] = []
    for block in blocks:
        # whole-number cross products compare means without rounding
        while out and out[-1].positives * block.rows >= block.positives * out[-1].rows:
            before = out.pop()
            block = Block(before.low, block.high, before.positives + block.positives, before.rows + block.rows)
        out.append(block)
    return out


def _pool_rows(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Pool rows that arrive by keys and ascending score; a group may span batches."""
    held: list[Block] = []
    key: tuple | None = None

    def packed() -> pd.DataFrame:
        out = pd.DataFrame(held, columns=Block._fields)
        for name, value in zip(reversed(keys), reversed(key)):
            out.insert(0, name, value)
        return out

    for batch in batches:
        for _, part in batch.groupby(keys, sort=False):
            now = tuple(part[keys].iloc[0])
            if key is not None and now != key:
                yield packed()
                held = []
            key = now
            columns = (part[c].tolist() for c in Block._fields)
            held = pool([*held, *pool(Block(*row) for row in zip(*columns))])
    if key is not None:
        yield packed()


def isotonic_blocks(df: DataFrame, group_cols: list[str], label: str, score: str) -> DataFrame:
    """Blocks of the best never-decreasing curve per group: ``low``, ``high``, ``positives``, ``rows``.

    Rows whose label is not 0 or 1 must be left out beforehand.
    """
    schema = df.select(*group_cols).schema.simpleString()[7:-1]
    points = score_ranges(df, group_cols, label, score).select(
        *group_cols, "_k", F.col("_s").alias("low"), F.col("_s").alias("high"), F.col("_p").alias("positives"),
        (F.col("_p") + F.col("_q")).alias("rows"))
    blocks = "low double, high double, positives bigint, rows bigint"
    partial = (
        points.repartition(*group_cols, "_k").sortWithinPartitions(*group_cols, "_k", "low")
        .mapInPandas(lambda b: _pool_rows(b, [*group_cols, "_k"]), f"{schema},_k int,{blocks}"))
    return (
        partial.repartition(*group_cols).sortWithinPartitions(*group_cols, "low").select(*group_cols, *Block._fields)
        .mapInPandas(lambda b: _pool_rows(b, group_cols), f"{schema},{blocks}"))


def calibrate(df: DataFrame, curve: DataFrame, group_cols: list[str], score: str,
              out: str = "calibrated") -> DataFrame:
    """``df`` with the curve's value at each score; null in groups without a curve.

    The value is linear between fitted scores and constant beyond them.
    """
    g = list(group_cols)
    by_score = Window.partitionBy(*g).orderBy("_at")
    knots = (
        curve.select(*g, F.explode(F.array_distinct(F.array("low", "high"))).alias("_at"),
                     (F.col("positives") / F.col("rows")).alias("_value"))
        .withColumn("_next", F.lead(F.struct("_at", "_value")).over(by_score)))
    first = knots.groupBy(*g).agg(F.min_by("_value", "_at").alias("_first"))
    merged = df.withColumn("_at", F.col(score)).withColumn("_row", F.lit(1)).unionByName(
        knots.select(*g, "_at", F.lit(0).alias("_row"), F.struct("_at", "_value", "_next").alias("_knot")),
        allowMissingColumns=True)
    a, b, low, high = (F.col(f"_from.{c}") for c in ("_at", "_next._at", "_value", "_next._value"))
    between = F.greatest(low, F.least(high, low + (high - low) * ((F.col(score) - a) / (b - a))))
    value = F.when(F.col("_from").isNull(), F.col("_first")).when(b.isNull(), low).otherwise(between)
    return (
        carry_forward(merged, g, ["_at", "_row"], "_knot", "_from").where("_row = 1")
        .join(first, g, "left").select(*df.columns, value.alias(out)))
