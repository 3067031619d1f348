"""Keyed upserts and streams on small built rows, including restarts and repeats."""

from __future__ import annotations

import datetime as dt
import gzip
import os

from pyspark.sql import functions as F

from quarkflow.operators.merge import compact, compact_if_worn, merge_batch, read_merged
from quarkflow.operators.models import model_pipeline, score
from quarkflow.schema import FEATURES
from quarkflow.streaming.events import start_event_scoring, start_label_counts, start_score_confusion_counts
from quarkflow.streaming.ingest import start_csv_ingest

EVENT_SCHEMA = ("event_id long, run_number long, reco_version int, ingested_at timestamp, "
                "label double, x double")


def event_rows():
    t0 = dt.datetime(2026, 3, 1)
    day = dt.timedelta(days=1)
    return [
        (1, 10, 1, t0, 1.0, 0.1),
        (1, 10, 1, t0, 1.0, 0.1),            # exact repeat
        (2, 10, 1, t0 + day, 0.0, 0.2),
        (3, 11, 1, t0 + day, None, 0.3),     # null label is one class value
        (2, 10, 2, t0 + 20 * day, 1.0, 0.25),  # re-processed: moves event 2 to label 1
        (4, 11, 1, t0 + 21 * day, 0.0, None),
        (1, 10, 1, t0, 1.0, 0.1),            # repeat arriving late
    ]


def test_merge_keeps_highest_version_whatever_the_batches(spark, scratch):
    rows = event_rows()
    expected = {1: (1, 1.0), 2: (2, 1.0), 3: (1, None), 4: (1, 0.0)}
    for split in ([rows], [rows[:3], rows[3:]], [rows[4:], rows[:4], rows[2:5]]):
        target = os.path.join(scratch, f"t{len(split)}")
        for part in split:
            merge_batch(spark.createDataFrame(part, EVENT_SCHEMA), target, "event_id", "reco_version")
        merge_batch(spark.createDataFrame(split[-1], EVENT_SCHEMA), target, "event_id", "reco_version")
        compact(spark, target, f"{target}-compact", "event_id", "reco_version")
        for rows_now in (read_merged(spark, target, "event_id", "reco_version"), spark.read.parquet(f"{target}-compact")):
            assert {r["event_id"]: (r["reco_version"], r["label"]) for r in rows_now.collect()} == expected
            assert rows_now.count() == 4


def test_repeated_batches_add_nothing_and_worn_tables_are_written_anew(spark, scratch):
    target, fresh, key = f"{scratch}/t", f"{scratch}/fresh", ("event_id", "reco_version")
    rows = [(i, 1, 1, None, 1.0, None) for i in range(100)] + [(None, 1, 1, None, 0.0, None)]
    for _ in range(2):
        merge_batch(spark.createDataFrame(rows, EVENT_SCHEMA), target, *key)
        assert spark.read.parquet(target).count() == 101
    for replaced, place in ((10, target), (40, fresh)):
        merge_batch(spark.createDataFrame([(i, 1, 1 + replaced, None, 0.0, None) for i in range(replaced)], EVENT_SCHEMA), target, *key)
        assert compact_if_worn(spark, target, fresh, *key) == place
    assert spark.read.parquet(target).count() == 151 and spark.read.parquet(fresh).count() == 101
    assert spark.read.parquet(fresh).where("reco_version = 41").count() == 40


def test_merge_keeps_stored_rows_without_success_markers(spark, scratch):
    target, marker = os.path.join(scratch, "t"), "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set(marker, "false")
    try:
        for part in (event_rows()[:3], event_rows()[3:4]):
            merge_batch(spark.createDataFrame(part, EVENT_SCHEMA), target, "event_id", "reco_version")
    finally:
        conf.unset(marker)
    assert read_merged(spark, target, "event_id", "reco_version").count() == 3


def land(spark, rows, schema, folder, i):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/b{i:04d}")


def test_label_counts_follow_latest_version_across_restarts(spark, scratch):
    rows = event_rows()
    landing, table, checkpoint = (os.path.join(scratch, d) for d in ("in", "counts", "cp"))
    for i, batch in enumerate([rows[:3], rows[3:5], rows[5:]]):
        land(spark, batch, EVENT_SCHEMA, landing, i)
        stream = spark.readStream.schema(EVENT_SCHEMA).parquet(f"{landing}/*")
        start_label_counts(stream, table, checkpoint).awaitTermination()
    got = {(r["run_number"], r["label"]): r["n"] for r in spark.read.parquet(table).collect()}
    assert got == {(10, 1.0): 2, (11, None): 1, (11, 0.0): 1}


def test_confusion_counts_drop_repeats_in_later_batches(spark, scratch):
    schema = "score_run string, model string, event_id long, label double, prediction double"
    rows = [("r", "m", 1, 1.0, 1.0), ("r", "m", 2, 0.0, 1.0), ("r", "m", 3, None, 0.0),
            ("r", "m", 4, 0.0, 0.0)]
    landing, table, checkpoint = (os.path.join(scratch, d) for d in ("in", "counts", "cp"))
    for i, batch in enumerate([rows[:2], rows[1:], rows]):
        land(spark, batch, schema, landing, i)
        stream = spark.readStream.schema(schema).parquet(f"{landing}/*")
        start_score_confusion_counts(stream, table, checkpoint).awaitTermination()
    got = {(r["y"], r["yhat"]): r["count"] for r in spark.read.parquet(table).collect()}
    assert got == {(1, 1): 1, (0, 1): 1, (0, 0): 1}


def test_csv_stream_takes_each_file_once(spark, scratch):
    landing, table, checkpoint = (os.path.join(scratch, d) for d in ("in", "table", "cp"))
    os.makedirs(landing)
    files = {"a.csv.gz": ["1,0.5", "0,1.5", ""], "b.csv.gz": ["label,x", "1,2"],
             "c.csv.gz": ["0,n/a,9"]}
    for name, lines in files.items():
        with gzip.open(os.path.join(landing, name), "wt") as fh:
            fh.write("\n".join(lines) + "\n")
        start_csv_ingest(spark, landing, table, checkpoint, ["label", "x"],
                         files_per_batch=1).awaitTermination()
    start_csv_ingest(spark, landing, table, checkpoint, ["label", "x"]).awaitTermination()
    stored = spark.read.parquet(table)
    counts = {r["label"]: r["count"] for r in stored.groupBy("label").count().collect()}
    assert counts == {1.0: 2, 0.0: 2, None: 1}
    assert stored.where(F.col("x").isNull()).count() == 2


def test_scores_every_event_once_however_late(spark, scratch):
    rows = spark.range(300).selectExpr(
        "id event_id", "1 reco_version", "double(id % 2) label",
        "timestamp'2026-06-01' - make_interval(0, 0, 0, int(if(id < 150, 0, 180))) ingested_at",
        *(f"sin(id * {i + 1}) + id % 2 {name}" for i, name in enumerate(FEATURES)))
    model = model_pipeline("logreg", FEATURES).fit(rows)
    model_path, landing, out, checkpoint = (os.path.join(scratch, d) for d in ("model", "in", "out", "cp"))
    model.save(model_path)
    for i, part in enumerate(("event_id < 150", "event_id >= 150", "event_id < 200")):  # the last one repeats others
        rows.where(part).write.parquet(f"{landing}/b{i}")
        start_event_scoring(spark.readStream.schema(rows.schema).parquet(f"{landing}/*"), model_path, out, checkpoint).awaitTermination()
    columns = ["event_id", "raw_margin", "prediction"]
    got = sorted(map(tuple, spark.read.parquet(out).select(columns).collect()))
    assert got == sorted(map(tuple, score(model, rows, ["event_id"]).select(columns).collect())) and len(got) == 300
