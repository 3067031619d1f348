"""Streams of event records: scoring each new version, and per-run class counts.

Event records arrive roughly in ``ingested_at`` order, some of them months late.
None is too late to count: the keys seen so far are kept, not timed out.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarkflow.operators.cleaning import is_valid, latest_versions
from quarkflow.operators.models import score
from quarkflow.schema import EVENT_KEY, EVENT_VERSION, LABEL


def read_event_stream(spark: SparkSession, landing: str, schema,
                      files_per_batch: int | None = None) -> DataFrame:
    """Event records landed as Parquet files under ``landing`` (a path or glob)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def start_event_scoring(events: DataFrame, model_path: str, out_dir: str,
                        checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Score each valid event version once with a saved model and append the scores.

    Invalid rows (bad label, null or NaN feature) are skipped.  The state
    store keeps the key of every scored (event_id, reco_version), so a repeat
    is dropped and a late event is scored whenever it arrives; use the RocksDB
    state store for large tables.  Scores land in ``out_dir`` as Parquet.
    """
    model = PipelineModel.load(model_path)
    fresh = events.where(is_valid()).dropDuplicates([EVENT_KEY, EVENT_VERSION])
    scored = score(model, fresh, [EVENT_KEY, EVENT_VERSION]).select(
        EVENT_KEY, EVENT_VERSION, "raw_margin", "probability", "prediction")
    writer = (scored.writeStream.format("parquet")
              .option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(out_dir)


def start_label_counts(events: DataFrame, table_dir: str, checkpoint_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep class counts per acquisition run, each event counted under its latest version.

    Each batch stores the event versions that are news, and by how much they
    change the counts, in folders of its own under ``checkpoint_dir``.  A batch
    that runs again looks only at earlier ones and replaces what it wrote.  The
    counts table is small (runs x labels) and is rewritten whole.
    """
    spark = events.sparkSession
    versions, changes = f"{checkpoint_dir}/latest_versions", f"{checkpoint_dir}/count_changes"
    columns = [EVENT_KEY, EVENT_VERSION, "run_number", LABEL]

    def count(batch: DataFrame, batch_id: int) -> None:
        new = latest_versions(batch.select(columns))
        if batch_id > 0:
            earlier = spark.read.parquet(versions).where(F.col("batch") < batch_id).select(columns)
            asked = earlier.join(new.select(EVENT_KEY), EVENT_KEY, "left_semi")
            old = latest_versions(asked).select(
                F.col(EVENT_KEY).alias("_key"), F.col(EVENT_VERSION).alias("_version"),
                F.struct(F.col("run_number"), F.col(LABEL), F.lit(-1).alias("n")).alias("_old"))
            new = new.join(old, F.col(EVENT_KEY) == F.col("_key"), "left").where(
                F.col("_version").isNull() | (F.col(EVENT_VERSION) > F.col("_version")))
        else:
            new = new.withColumn("_old", F.lit(None).cast(f"struct<run_number:bigint,{LABEL}:double,n:int>"))
        place = f"batch={batch_id}"
        new.select(*columns, "_old").write.mode("overwrite").parquet(f"{versions}/{place}")
        stored = spark.read.parquet(f"{versions}/{place}")
        moves = F.array(F.struct(F.col("run_number"), F.col(LABEL), F.lit(1).alias("n")), F.col("_old"))
        (stored.select(F.inline(F.array_compact(moves))).groupBy("run_number", LABEL).agg(F.sum("n").alias("n"))
         .write.mode("overwrite").parquet(f"{changes}/{place}"))
        (spark.read.parquet(changes).where(F.col("batch") <= batch_id)
         .groupBy("run_number", LABEL).agg(F.sum("n").alias("n")).where("n > 0")
         .write.mode("overwrite").parquet(table_dir))

    writer = events.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(count)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_score_confusion_counts(scores: DataFrame, table_dir: str, checkpoint_dir: str,
                                 available_now: bool = True) -> StreamingQuery:
    """Running confusion counts per (score_run, model) over a stream of stored predictions.

    An exact repeat of a row already seen is dropped whenever it arrives;
    rows without a label are left out.  The small counts table is rewritten
    whole after each micro-batch.
    """
    counts = (scores.where(F.col(LABEL).isNotNull())
              .dropDuplicates()
              .groupBy("score_run", "model",
                       F.col(LABEL).cast("int").alias("y"),
                       F.col("prediction").cast("int").alias("yhat"))
              .agg(F.count(F.lit(1)).alias("count")))

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_dir)

    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
