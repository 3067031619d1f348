"""Row placement: spreading a skewed key and caching balanced training data."""

from __future__ import annotations

import contextlib
import math
from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repartition_by_key(df: DataFrame, key: str, num_partitions: int = 64,
                       spread: list[str] | None = None) -> DataFrame:
    """Distribute rows by ``key`` into ``num_partitions``, splitting hot keys.

    Plain hash partitioning puts every row of a key in one partition, so one
    run holding a tenth of the rows makes one task ten times too big.  Range
    partitioning on (key, a hash of the ``spread`` columns) keeps each key in
    a contiguous run of partitions while cutting a hot key into as many
    pieces as its size needs; partition bounds come from Spark's sampled
    range partitioner.  Partition placement is deterministic, so a retried
    task rebuilds the same partition.
    """
    spread_cols = spread or [c for c in df.columns if c != key]
    salt = F.xxhash64(*[F.col(c) for c in spread_cols])
    return (df.withColumn("_spread", salt)
            .repartitionByRange(num_partitions, F.col(key), F.col("_spread"))
            .drop("_spread"))


def partition_sizes(df: DataFrame) -> DataFrame:
    """Rows per physical partition: ``partition_id``, ``n`` (empty partitions absent)."""
    return (df.groupBy(F.spark_partition_id().alias("partition_id"))
            .agg(F.count(F.lit(1)).alias("n")))


def training_partitions(rows: int, rows_per_partition: int = 1_000_000,
                        min_rows_per_task: int = 4_000, spread: int = 8) -> int:
    """A partition count for cached training rows, from their number alone.

    Each partition holds at most ``rows_per_partition`` rows.  Smaller inputs
    take up to ``spread`` partitions of ``min_rows_per_task`` rows or more.
    Forests depend on how rows are partitioned, so the cluster has no say.
    """
    return max(1, math.ceil(rows / rows_per_partition), min(spread, math.ceil(rows / min_rows_per_task)))


def balance(df: DataFrame, num_partitions: int) -> DataFrame:
    """Spread the rows evenly by a hash of their values, in the same order wherever this runs."""
    row = F.xxhash64(*df.columns)
    return df.repartition(num_partitions, row).sortWithinPartitions(row)


@contextlib.contextmanager
def balanced_cache(*frames: DataFrame, num_partitions: int | None = None,
                   storage: StorageLevel = StorageLevel.MEMORY_AND_DISK
                   ) -> Iterator[tuple[DataFrame, ...]]:
    """Spread, cache and fill the cache of each frame; release them on exit.

    With ``num_partitions=None`` the count is chosen from the first frame's
    size (see ``training_partitions``): that frame is cached as it comes,
    counted, then rebalanced from the cache, so its upstream work runs once.
    The cache spills to disk rather than failing when it does not fit in
    memory.
    """
    cached: list[DataFrame] = []
    staged: DataFrame | None = None
    try:
        parts = num_partitions
        for frame in frames:
            source = frame
            if parts is None:
                staged = frame.persist(storage)
                parts = training_partitions(staged.count())
                source = staged
            spread = balance(source, parts).persist(storage)
            cached.append(spread)
            spread.count()
            if staged is not None:
                staged.unpersist()
                staged = None
        yield tuple(cached)
    finally:
        if staged is not None:
            staged.unpersist()
        for frame in cached:
            frame.unpersist()
