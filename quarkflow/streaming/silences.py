"""Sources that stop delivering: one report per silence, from a stream of records in order of arrival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

#: Records may overtake each other by this much; equal times may thus be spread over batches.
DISORDER = "10 minutes"


def _micros(hours: float) -> int:
    return round(hours * 3_600_000_000)


def find_silences(spans: DataFrame, source: str, gap: int, now: Column) -> DataFrame:
    """Silences of ``gap`` microseconds or more up to ``now``.

    ``spans`` holds per source spans of delivery without such a gap: ``first`` and
    ``last``, in microseconds, and ``n`` records.
    """
    ordered = Window.partitionBy(source).orderBy("first")
    after_gap = F.col("first") - F.lag("last").over(ordered) >= gap
    return (
        spans.withColumn("_new", F.coalesce(after_gap, F.lit(False)).cast("int"))
        .withColumn("_delivery", F.sum("_new").over(ordered))
        .withColumn("_resumed", F.max("_delivery").over(Window.partitionBy(source)) > F.col("_delivery"))
        .groupBy(source, "_delivery", "_resumed")
        .agg(F.max("last").alias("last"), F.min("first").alias("first"), F.sum("n").alias("n_records"))
        .where(F.col("_resumed") | (now - F.col("last") >= gap))
        .select(source, F.timestamp_micros("last").alias("silent_since"), F.timestamp_micros("first").alias("delivering_since"), "n_records"))


def start_silence_reports(records: DataFrame, source: str, keys: list[str], arrived: str, report_dir: str, checkpoint_dir: str,
                          hours: float = 6, available_now: bool = True) -> StreamingQuery:
    """Report in ``report_dir`` each time a source has sent nothing for ``hours``, once and without waiting for it to resume.

    The clock is the latest ``arrived`` of any record.  Records come in its order, give or
    take ``DISORDER``; later ones can only be repeats and are left out.  Copies of a record
    are equal in ``keys`` and ``arrived`` and count once.

    Records are counted per source and period of ``hours``.  No silence fits within a
    period, so however busy a source is, its silences follow from a few rows: first, last and number.
    Each batch stores the rows that changed and the silences that are news in
    folders of its own; one that runs again replaces them.
    """
    spark, gap, spans_dir = records.sparkSession, _micros(hours), f"{checkpoint_dir}/spans"
    periods = (
        records.select(source, *keys, arrived).withWatermark(arrived, DISORDER).dropDuplicates([*dict.fromkeys([source, *keys, arrived])])
        .groupBy(source, F.window(arrived, f"{gap} microseconds").alias("period"))
        .agg(F.min(F.unix_micros(arrived)).alias("first"), F.max(F.unix_micros(arrived)).alias("last"), F.count("*").alias("n")))

    def report(batch: DataFrame, batch_id: int) -> None:
        place = f"batch={batch_id}"
        batch.select(source, F.col("period.start").alias("period"), "first", "last", "n").write.mode("overwrite").parquet(f"{spans_dir}/{place}")
        known = spark.read.parquet(spans_dir).where(F.col("batch") <= batch_id)
        now = known.agg(F.max("last")).first()[0]
        latest = known.groupBy(source, "period").agg(F.max_by(F.struct("first", "last", "n"), "batch").alias("span")).select(source, "span.*")
        silences = find_silences(latest, source, gap, F.lit(now).cast("bigint"))
        if batch_id > 0:
            told = spark.read.parquet(report_dir).where(F.col("batch") < batch_id).select(source, "silent_since")
            silences = silences.join(told, [source, "silent_since"], "left_anti")
        silences.coalesce(1).write.mode("overwrite").parquet(f"{report_dir}/{place}")

    writer = periods.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(report)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
