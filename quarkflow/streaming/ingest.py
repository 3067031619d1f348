"""Continuous ingest of landed CSV files into the label-partitioned stored table.

The file stream source lists the landing folder and records every file it
has taken in the query's checkpoint, so each file is read exactly once; the
Parquet sink's commit log makes the appends exactly-once across stops and
restarts.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarkflow.schema import LABEL, RAW_COLUMNS
from quarkflow.sources.csv import decimal, text_schema


def start_csv_ingest(spark: SparkSession, landing_dir: str, table_dir: str,
                     checkpoint_dir: str, columns: list[str] = RAW_COLUMNS,
                     label: str = LABEL, name_filter: str | None = None,
                     files_per_batch: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Start a stream that appends each newly landed CSV file to ``table_dir``.

    Files are parsed exactly as the batch reader does: declared all-double
    schema bound by position, bad fields null, extra fields dropped, blank
    lines skipped.  With ``available_now`` the query processes what has
    landed and stops; otherwise it keeps watching the folder.
    """
    reader = (spark.readStream.schema(text_schema(columns))
              .option("header", False)
              .option("mode", "PERMISSIVE"))
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = reader.csv(landing_dir).select(*map(decimal, columns))
    writer = (rows.writeStream.format("parquet")
              .option("checkpointLocation", checkpoint_dir)
              .option("compression", "snappy")
              .partitionBy(label)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(table_dir)
