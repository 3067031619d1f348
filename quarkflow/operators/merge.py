"""Keyed upsert of arriving records into a stored table, one row per key.

A batch adds only rows that are news: keys not stored yet, and higher versions.
Nothing stored is rewritten; reading keeps the highest version per key.  Merging a
batch again, or its rows in another order or split, gives the same table.
:func:`compact` writes the table anew without the versions that were replaced, and
:func:`compact_if_worn` does so once they take up too much of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarkflow.operators.cleaning import latest_versions
from quarkflow.tables import read_if_stored


def merge_batch(batch: DataFrame, target: str, key: str, version: str) -> None:
    """Upsert ``batch`` into ``target``: a stored key is replaced only by a higher version.

    Of the stored table only keys and versions are read.
    """
    news = latest_versions(batch, key, version)
    stored = read_if_stored(batch.sparkSession, target, batch.schema)
    if stored is not None:
        known = stored.select(F.col(key).alias("_key"), F.col(version).alias("_version"))
        news = news.join(known, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_version") >= F.col(version)), "left_anti")
    news.write.mode("append").parquet(target)


def read_merged(spark: SparkSession, target: str, key: str, version: str) -> DataFrame:
    """The merged table: one row per key, its highest version."""
    return latest_versions(spark.read.parquet(target), key, version)


def compact(spark: SparkSession, target: str, new_target: str, key: str, version: str) -> None:
    """Write the merged table to ``new_target``, which must not exist yet."""
    read_merged(spark, target, key, version).write.parquet(new_target)


def compact_if_worn(spark: SparkSession, target: str, new_target: str, key: str, version: str, most_replaced: float = 0.2) -> str:
    """Where the merged table is from now on: ``new_target`` if over ``most_replaced`` of the stored rows were replaced.

    Keys are counted by a sketch, to about 1 %.
    """
    rows, keys = spark.read.parquet(target).agg(F.count("*"), F.approx_count_distinct(key, 0.01)).first()
    if rows - keys <= most_replaced * rows:
        return target
    compact(spark, target, new_target, key, version)
    return new_target
