"""The stored table: compressed Parquet partitioned by label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarkflow.operators.layout import repartition_by_key

DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def parquet_write_partitioned(df: DataFrame, path: str, by: str = "label",
                              num_partitions: int | None = None,
                              compression: str = "snappy") -> None:
    """Overwrite ``path`` with ``df`` as Parquet, one directory per value of ``by``.

    Rows are first range-distributed on (``by``, row hash): each writing task
    then holds one or two label values, so every label is spread over many
    files without one task per label, and file sizes stay even however the
    input files were sized.  The partition count defaults to the session's
    ``spark.sql.shuffle.partitions``, which is sized to the data.  Null
    values go to the default partition directory.
    """
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = repartition_by_key(df, by, parts)
    (spread.write.mode("overwrite")
     .option("compression", compression)
     .partitionBy(by)
     .parquet(path))


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored table; the partition column comes back last, from directory names."""
    return spark.read.parquet(path)


def partition_report(spark: SparkSession, path: str, by: str = "label") -> DataFrame:
    """Rows stored under each partition directory: ``partition`` (e.g. ``label=1.0``), ``n``."""
    rows = spark.read.parquet(path)
    directory = F.regexp_extract(F.col("_metadata.file_path"), f"/({by}=[^/]*)/[^/]*$", 1)
    return rows.groupBy(directory.alias("partition")).agg(F.count(F.lit(1)).alias("n"))
