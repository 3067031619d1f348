"""Rows of one table that lie close to rows of another in many features at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cell(coordinates: list[Column]) -> Column:
    return F.xxhash64(*coordinates)


def near_counts(rows: DataFrame, others: DataFrame, key_cols: list[str], features: list[str], reach: float,
                width: float = 0.8, grid_features: int = 12) -> DataFrame:
    """Per row with a neighbour: ``key_cols``, ``n_near`` and ``nearest``.

    Two rows are neighbours if no feature differs by more than ``reach``.  Space is
    cut into cells of ``width`` along the first ``grid_features`` features.  A row of
    ``others`` lies in one cell; one of ``rows`` visits its own and those that begin
    within reach of it, so each pair meets once.  Wide cells mean few visits, many
    features mean few rows in a cell.  Rows of ``others`` with equal features travel
    as one, so repeats do not fill a cell, and Spark splits cells that stay large.
    All features must be finite.
    """
    grid = features[:grid_features]
    edge = reach * (1 + 1e-6)  # differences are rounded
    place = [F.floor(F.col(f) / width) for f in grid]
    held = (
        others.groupBy(*(F.col(f).alias(f"_{f}") for f in features)).agg(F.count("*").alias("_times"))
        .withColumn("_cell", _cell([F.floor(F.col(f"_{f}") / width) for f in grid])))
    visits = rows.select(*key_cols, *features, F.array(*(F.struct(
        F.floor((F.col(f) - edge) / width).alias("a"), F.floor((F.col(f) + edge) / width).alias("b")) for f in grid)).alias("_span"))
    for i, _ in enumerate(place):
        visits = visits.withColumn(f"_at{i}", F.explode(F.sequence(F.col("_span")[i]["a"], F.col("_span")[i]["b"])))
    visits = visits.select(*key_cols, *features, _cell([F.col(f"_at{i}") for i in range(len(grid))]).alias("_cell"))
    distance = reduce(F.greatest, [F.abs(F.col(f) - F.col(f"_{f}")) for f in features])
    return (
        visits.join(held, "_cell").withColumn("_distance", distance).where(F.col("_distance") <= reach)
        .groupBy(*key_cols).agg(F.sum("_times").alias("n_near"), F.min("_distance").alias("nearest")))
