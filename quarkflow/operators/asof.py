"""The latest value at or before each row, found in one merged ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarkflow.session import checkpoint_root


def carry_forward(rows: DataFrame, group_cols: list[str], order_cols: list[str], value: str,
                  out: str) -> DataFrame:
    """``rows`` with ``out``: the last non-null ``value`` of the group up to each row, itself included.

    ``order_cols`` settle the order within a group.  Rows are range-partitioned,
    so a group may span many tasks; each task begins with what the ranges before
    it left, a table of one row per group and range.  Group columns must not be null.
    """
    checkpoint_root(rows.sparkSession)
    g = list(group_cols)
    ranged = rows.repartitionByRange(*g, *order_cols) \
        .withColumn("_range", F.spark_partition_id()).checkpoint()
    last = F.max_by(F.when(F.col(value).isNotNull(), F.col(value)),
                    F.when(F.col(value).isNotNull(), F.struct(*order_cols)))
    earlier = Window.partitionBy(*g).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(*g, "_range").agg(last.alias("_last")).select(
        *g, "_range", F.last("_last", ignorenulls=True).over(earlier).alias("_start"))
    within = Window.partitionBy(*g, "_range").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (ranged.withColumn("_own", F.last(value, ignorenulls=True).over(within))
            .join(starts, [*g, "_range"])
            .withColumn(out, F.coalesce("_own", "_start")).drop("_own", "_start", "_range"))
