"""Ingest: landed CSV files into the label-partitioned stored table.

Raw files are headerless CSV, label first then the 18 features, bound by
position under a declared all-double schema.  The stored table is Snappy
Parquet with one directory per label value; reading it back recovers the
label from the directory names, as the last column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarkflow.schema import FEATURES, LABEL, RAW_COLUMNS
from quarkflow.session import scratch_dir
from quarkflow.sources.csv import LINE_CLASSES, csv_report_write, csv_scan_typed, line_class
from quarkflow.sources.parquet import parquet_scan as read_stored
from quarkflow.sources.parquet import parquet_write_partitioned as write_stored
from quarkflow.sources.parquet import partition_report
from quarkflow.tables import read_table


def class_balance(stored: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per label value of a table, null included."""
    return stored.groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def ingest_csv_to_parquet(spark: SparkSession, src: str, dst: str,
                          columns: list[str] = RAW_COLUMNS, label: str = LABEL) -> DataFrame:
    """Convert the CSV files under ``src`` into the stored table at ``dst``.

    Returns the stored table's class balance, read back from ``dst``.  The
    stored schema is reported as a CSV file in ``<dst>_schema``.  A missing
    ``src`` is an error.
    """
    raw = csv_scan_typed(spark, src, columns)
    write_stored(raw, dst, by=label)
    stored = read_stored(spark, dst)
    csv_report_write(schema_report(stored), f"{dst.rstrip('/')}_schema")
    return class_balance(stored, label)


def schema_report(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, type name and nullability."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable)
            for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, data_type string, nullable boolean")


def stored_schema_report(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Ingest ``src`` into ``dst`` and report the stored table's schema as read back."""
    ingest_csv_to_parquet(spark, src, dst)
    return schema_report(read_stored(spark, dst))


def _stored_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "collision_events").select(LABEL, *FEATURES)


def parquet_write_partitioned(spark: SparkSession, tables_dir: str,
                              dst: str | None = None) -> DataFrame:
    """Store label and features of every event row by label; rows per partition directory."""
    target = dst or scratch_dir(spark, "stored")
    write_stored(_stored_input(spark, tables_dir), target, by=LABEL)
    return partition_report(spark, target, LABEL)


def parquet_scan(spark: SparkSession, tables_dir: str, dst: str | None = None) -> DataFrame:
    """Store every event row by label, then read the stored table back (label last)."""
    target = dst or scratch_dir(spark, "stored")
    write_stored(_stored_input(spark, tables_dir), target, by=LABEL)
    return read_stored(spark, target)


def audit_landed_files(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Lines of each landed file by class, before ingest turns damaged ones into nulls.

    Reads the lines in ``csv_lines``; a line listed twice counts once.  Damaged
    lines are stored in ``quarantine_dir`` with file, line number and class.
    """
    lines = read_table(spark, tables_dir, "csv_lines").dropDuplicates(["file_name", "line_no"]).select(
        "file_name", "line_no", "line", line_class(F.col("line")).alias("class"))
    damaged = lines.where(F.col("class").isin("wrong_width", "bad_label", "bad_feature"))
    damaged.write.mode("overwrite").parquet(quarantine_dir or scratch_dir(spark, "damaged-lines"))
    return lines.groupBy("file_name").agg(
        F.count("*").alias("n_lines"), *(F.count_if(F.col("class") == c).alias(c) for c in LINE_CLASSES))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over ``collision_events`` and ``csv_lines``.

AUDIT_LANDED_FILES_SQL = rf"""
WITH l AS (SELECT DISTINCT file_name, line_no, line, string_split(line, ',') AS f FROM csv_lines),
n AS (SELECT *, list_transform(f, lambda x: regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS ok FROM l),
c AS (
  SELECT file_name, CASE
    WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
    WHEN lower(line) = lower('{",".join(RAW_COLUMNS)}') THEN 'header'
    WHEN len(f) <> {len(RAW_COLUMNS)} THEN 'wrong_width'
    WHEN NOT ok[1] OR TRY_CAST(f[1] AS DOUBLE) NOT IN (0, 1) THEN 'bad_label'
    WHEN list_contains(ok, false) THEN 'bad_feature' ELSE 'good' END AS class
  FROM n)
SELECT file_name, count(*) AS n_lines, {", ".join(f"count(*) FILTER (class = '{c}') AS {c}" for c in LINE_CLASSES)}
FROM c GROUP BY file_name"""

PARQUET_WRITE_PARTITIONED_SQL = """
SELECT CASE WHEN label IS NULL THEN 'label=__HIVE_DEFAULT_PARTITION__'
            ELSE 'label=' || printf('%.1f', label) END AS partition,
       count(*)::BIGINT AS n
FROM collision_events GROUP BY 1"""

PARQUET_SCAN_SQL = "SELECT " + ", ".join(FEATURES) + ", label FROM collision_events"
