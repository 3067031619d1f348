"""Metric records: one JSON object per (run, model), as text or as files.

Records are parsed under a declared schema, so key order does not matter,
unknown keys are dropped, absent keys are null and integer-valued numbers
land in double columns as doubles.  Text that is not a valid JSON object is
set apart rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarkflow.schema import RUN_RECORD

RECORD_FIELDS = [f.name for f in RUN_RECORD.fields]


def _field(record: Column, field: T.StructField) -> Column:
    """A record's value under the declared type; null if absent or of another kind."""
    value = F.try_variant_get(record, f"$.{field.name}", field.dataType.simpleString())
    if isinstance(field.dataType, T.NumericType):
        kind = F.schema_of_variant(F.try_variant_get(record, f"$.{field.name}", "variant"))
        value = F.when(~kind.isin("STRING", "BOOLEAN"), value)
    return value.alias(field.name)


def parse_records(df: DataFrame, body: str = "body",
                  schema: T.StructType = RUN_RECORD) -> tuple[DataFrame, DataFrame]:
    """Parse a text column holding one JSON object per row.

    Returns (parsed rows: the other columns plus the schema's fields,
    unparsable rows: the input rows whose text is not one valid object).  A
    field of the wrong kind is null and leaves the record valid.
    """
    others = [c for c in df.columns if c != body]
    # the parser stops after one value; within an outer object it must reach the end mark
    whole = F.try_parse_json(F.concat(F.lit('{"record":'), F.col(body), F.lit(',"end":true}')))
    record = F.when(F.try_variant_get(whole, "$.end", "boolean"), F.try_variant_get(whole, "$.record", "variant"))
    parsed = df.withColumn("_rec", record)
    good = F.coalesce(F.schema_of_variant("_rec").startswith("OBJECT"), F.lit(False))
    return (parsed.where(good).select(*others, *[_field(F.col("_rec"), f) for f in schema.fields]),
            parsed.where(~good).select(*df.columns))


def _relative_path(full: Column, folder: str) -> Column:
    """Path of a file relative to ``folder``, decoded from the file URI."""
    decoded = F.url_decode(F.regexp_replace(full, r"\+", "%2B"))
    root = folder
    for prefix in ("file://", "file:"):
        if root.startswith(prefix):
            root = root[len(prefix):]
            break
    root = root.rstrip("/") + "/"
    start = F.locate(root, decoded)
    return F.when(start > 0, F.substr(decoded, start + F.lit(len(root)))).otherwise(decoded)


def json_records_scan(spark: SparkSession, folder: str, schema: T.StructType = RUN_RECORD,
                      name_filter: str = "*.json") -> tuple[DataFrame, DataFrame]:
    """Read every file under ``folder`` whose name matches ``name_filter`` as one JSON record.

    Each file is read whole, so an indented object spanning many lines is one
    record.  Returns (records with their relative ``path``, unparsable files as
    ``path`` and raw ``content``).  An empty folder gives empty tables with
    these schemas; a missing folder is an error.
    """
    found = (spark.read.format("binaryFile")
             .option("pathGlobFilter", name_filter)
             .option("recursiveFileLookup", True)
             .load(folder))
    files = found.select(_relative_path(F.col("_metadata.file_path"), folder).alias("path"),
                         F.col("content").cast("string").alias("content"))
    # reading passes over files of no bytes, which only the listing shows
    listed = spark.createDataFrame([(f,) for f in found.inputFiles()], "file string") \
        .select(_relative_path(F.col("file"), folder).alias("path"))
    whole = listed.join(files, "path", "left").withColumn("content", F.coalesce("content", F.lit("")))
    return parse_records(whole, "content", schema)


def json_records_write(df: DataFrame, store: str,
                       partition_by: tuple[str, ...] = ("run_id", "model")) -> None:
    """Write one JSON record per (run_id, model), replacing only those partitions.

    Partitions not present in ``df`` are left untouched (dynamic partition
    overwrite); records with a null partition value are not stored.  Creating a
    file takes far longer than filling it, so the records are spread over
    ``spark.sql.shuffle.partitions`` tasks however few bytes they have.
    """
    keep = df
    for c in partition_by:
        keep = keep.where(F.col(c).isNotNull())
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # placed by a hash of its own: a shuffle by the bare columns is dropped where one went before, and merged into few tasks
    (keep.repartition(tasks, F.xxhash64(*partition_by))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .json(store))


def json_store_scan(spark: SparkSession, store: str,
                    schema: T.StructType = RUN_RECORD) -> DataFrame:
    """Read a record store written by ``json_records_write``, partition values as strings."""
    return spark.read.schema(schema).json(store).select(*[f.name for f in schema.fields])


def records_frame(spark: SparkSession, records: list[tuple | dict],
                  schema: T.StructType | str) -> DataFrame:
    """A table of small result records (one per model, setting or run) under a declared schema.

    For reports assembled on the driver from a handful of timed runs; row
    data never passes through here.
    """
    return spark.createDataFrame(records, schema)
