"""Sources and sinks: dirty CSV, the partitioned stored table, JSON records, CSV reports."""

from __future__ import annotations

import csv
import glob
import gzip
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from quarkflow.plans.ingest import ingest_csv_to_parquet, schema_report
from quarkflow.plans.records import SUMMARY_SCHEMA, summarize_run_records
from quarkflow.sources import csv as csv_io
from quarkflow.sources import parquet as pq
from quarkflow.sources import records as rec_io


def write_gz(path, lines):
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_dirty_csv_reads_tolerantly(spark, scratch):
    # Deliberately malformed lines, made up for this test.
    lines = ["1.000000000000000000e+00,9.5e-01,-2.5e-01", "1,abc,3", "0,4", "1,5,6,7",
             "0,,8", ",1,1", "1,NaN,2", "", "label,a,b", "1,0x1F,1.2.3"]
    write_gz(os.path.join(scratch, "part.csv.gz"), lines)
    rows = csv_io.csv_scan_typed(spark, scratch, ["label", "a", "b"]).collect()
    got = [tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
           for r in rows]
    assert got == [(1.0, 0.95, -0.25), (1.0, None, 3.0), (0.0, 4.0, None), (1.0, 5.0, 6.0),
                   (0.0, None, 8.0), (None, 1.0, 1.0), (1.0, "NaN", 2.0),
                   (None, None, None), (1.0, None, None)]


def test_missing_csv_path_is_an_error(spark, scratch):
    with pytest.raises(Exception):
        csv_io.csv_scan_typed(spark, os.path.join(scratch, "absent")).count()


def test_ingest_partitions_by_label_and_prunes(spark, scratch):
    src = os.path.join(scratch, "landing")
    os.makedirs(src)
    write_gz(os.path.join(src, "a.csv.gz"), ["1,0.5,0.25", "0,1,2", ",3,4", "1,5,6"])
    dst = os.path.join(scratch, "stored")
    balance = {r["label"]: r["n"] for r in
               ingest_csv_to_parquet(spark, src, dst, ["label", "a", "b"]).collect()}
    assert balance == {1.0: 2, 0.0: 1, None: 1}
    dirs = sorted(os.path.basename(p) for p in glob.glob(os.path.join(dst, "label=*")))
    assert dirs == ["label=0.0", "label=1.0", "label=__HIVE_DEFAULT_PARTITION__"]
    stored = pq.parquet_scan(spark, dst)
    assert stored.columns == ["a", "b", "label"]
    plan = stored.where(F.col("label") == 1.0)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(label" in plan
    report = schema_report(stored).collect()
    assert [(r["position"], r["column_name"], r["data_type"]) for r in report] == \
        [(1, "a", "double"), (2, "b", "double"), (3, "label", "double")]


def test_stored_table_spreads_a_label_over_several_files(spark, scratch):
    df = spark.range(4000).select((F.col("id") % 2).cast("double").alias("label"),
                                  F.rand(1).alias("x"))
    dst = os.path.join(scratch, "stored")
    pq.parquet_write_partitioned(df, dst, num_partitions=8)
    files = glob.glob(os.path.join(dst, "label=1.0", "*.parquet"))
    assert len(files) >= 2
    pq.parquet_write_partitioned(df, dst, num_partitions=8)
    assert spark.read.parquet(dst).count() == 4000


def write_records(folder):
    # Metric files made up for this test, including a truncated one and a backup.
    os.makedirs(os.path.join(folder, "exp"), exist_ok=True)
    good = {"run_id": "20260101_000000", "model": "gbt", "sample_fraction": 0.3,
            "auc_roc": 0.8, "auc_pr": None, "f1": 1,
            "confusion_matrix_counts": [{"y": 1, "yhat": 1, "count": 3},
                                        {"y": 0, "yhat": 0, "count": 5}],
            "notes": "  kept, with \"quotes\"  "}
    with open(os.path.join(folder, "exp", "gbt_20260101_000000.json"), "w") as fh:
        json.dump(good, fh, indent=2)
    with open(os.path.join(folder, "exp", "gbt_20260101_000000 (copy).json"), "w") as fh:
        json.dump(good, fh, indent=2)
    with open(os.path.join(folder, "exp", "logreg_x.json"), "w") as fh:
        fh.write('{\n  "model": "logreg,\n  "f1"')
    with open(os.path.join(folder, "exp", "old.json.bak"), "w") as fh:
        json.dump({"model": "old"}, fh)
    with open(os.path.join(folder, "svm.json"), "w") as fh:
        json.dump({"model": " Linear_SVM ", "run_id": "x, \"y\"", "f1": 0.5}, fh, indent=4)


def test_json_records_scan(spark, scratch):
    write_records(scratch)
    good, bad = rec_io.json_records_scan(spark, scratch)
    rows = {r["path"]: r for r in good.collect()}
    assert set(rows) == {"exp/gbt_20260101_000000.json",
                         "exp/gbt_20260101_000000 (copy).json", "svm.json"}
    assert [r["path"] for r in bad.collect()] == ["exp/logreg_x.json"]
    gbt = rows["exp/gbt_20260101_000000.json"]
    assert gbt["f1"] == 1.0 and gbt["auc_pr"] is None
    assert [(c["y"], c["yhat"], c["count"]) for c in gbt["confusion_matrix_counts"]] == \
        [(1, 1, 3), (0, 0, 5)]
    assert rows["svm.json"]["confusion_matrix_counts"] is None


def test_empty_metrics_folder_gives_empty_table(spark, scratch):
    good, bad = rec_io.json_records_scan(spark, scratch)
    assert good.count() == 0 and bad.count() == 0
    assert good.columns[0] == "path"


def test_summary_report_round_trips_through_a_standard_reader(spark, scratch):
    metrics = os.path.join(scratch, "metrics")
    write_records(metrics)
    report = os.path.join(scratch, "report")
    summary = summarize_run_records(spark, metrics, report).collect()
    assert [r["run_id"] for r in summary] == ["20260101_000000", "20260101_000000", "x, \"y\""]
    assert summary[0]["confusion_matrix_counts"] == \
        '[{"y":0,"yhat":0,"count":5},{"y":1,"yhat":1,"count":3}]'
    files = glob.glob(os.path.join(report, "*.csv"))
    assert len(files) == 1
    with open(files[0], newline="") as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == [f.name for f in SUMMARY_SCHEMA.fields]
    assert lines[3][5] == 'x, "y"'
    assert lines[3][4] == " Linear_SVM "
    back = csv_io.csv_report_scan(spark, report, SUMMARY_SCHEMA).collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in summary]
    unparsable = csv_io.csv_report_scan(spark, report + "_unparsable", "path string").collect()
    assert [r["path"] for r in unparsable] == ["exp/logreg_x.json"]


def test_record_store_overwrites_only_written_partitions(spark, scratch):
    store = os.path.join(scratch, "store")
    schema = "run_id string, model string, sample_fraction double, auc_roc double, " \
             "auc_pr double, f1 double, " \
             "confusion_matrix_counts array<struct<y:int,yhat:int,count:bigint>>"
    first = spark.createDataFrame([("r1", "gbt", 0.3, 0.8, 0.7, 0.6, None),
                                   ("r1", "logreg", 0.3, 0.7, 0.6, 0.5, None)], schema)
    rec_io.json_records_write(first, store)
    second = spark.createDataFrame([("r1", "gbt", 0.3, 0.9, 0.7, 0.6, None),
                                    (None, "svm", 0.3, 0.1, 0.1, 0.1, None)], schema)
    rec_io.json_records_write(second, store)
    rows = {(r["run_id"], r["model"]): r["auc_roc"]
            for r in rec_io.json_store_scan(spark, store).collect()}
    assert rows == {("r1", "gbt"): 0.9, ("r1", "logreg"): 0.7}


def test_record_store_is_written_by_many_tasks(spark, scratch):
    records = spark.range(80).select(F.format_string("r%d", "id").alias("run_id"), F.lit("gbt").alias("model"), "id")
    latest = records.groupBy("run_id", "model").agg(F.max("id").alias("f1"))
    rec_io.json_records_write(latest, scratch)
    files = glob.glob(os.path.join(scratch, "*", "*", "part-*"))
    tasks = {os.path.basename(f).split("-")[1] for f in files}
    assert len(files) == 80 and len(tasks) == 8


def test_only_plain_decimal_numbers_are_read(spark, scratch):
    fields = ["1.5", "+.5", "-2e3", "7.", "NaN", "1.5d", "2f", "Infinity", "Inf", " 3.5 ", "0x1p3", "1.2.3", "", "１２"]
    with open(os.path.join(scratch, "a.csv"), "w", encoding="utf-8") as out:
        out.write(",".join(fields) + "\n")
    row = csv_io.csv_scan_typed(spark, scratch, [f"c{i}" for i in range(len(fields))]).first()
    assert list(row[:4]) == [1.5, 0.5, -2000.0, 7.0] and math.isnan(row[4])
    assert set(row[5:]) == {None}


def test_a_record_is_one_whole_json_object(spark, scratch):
    """Bodies made up for the test, each with the f1 it gives or False for no record."""
    bodies = {
        '{"f1":"0.5"}': None, '{"f1":1}': 1.0, '\n {"f1": 5e-1}\n': 0.5, '{"confusion_matrix_counts":[{"y":0.0,"yhat":1,"count":3}]}': None,
        '{"f1":0.5} more': False, '{"f1":0.5}{"f1":0.5}': False, "{'f1':0.5}": False, '{"f1":NaN}': False,
        '[{"f1":1},{"f1":2}]': False, '{"f1":1},{"f1":2}': False, '{"f1":tr': False, "": False, "3": False}
    good, bad = rec_io.parse_records(spark.createDataFrame([(b, b) for b in bodies], "path string, body string"))
    assert {r.path: r.f1 for r in good.collect()} == {b: f for b, f in bodies.items() if f is not False}
    assert {r.path for r in bad.collect()} == {b for b, f in bodies.items() if f is False}
    cells = good.where("confusion_matrix_counts is not null").first().confusion_matrix_counts
    assert [tuple(c) for c in cells] == [(0, 1, 3)]
    for i, body in enumerate(bodies):
        with open(os.path.join(scratch, f"{i}.json"), "w", encoding="utf-8") as out:
            out.write(body)
    good, bad = rec_io.json_records_scan(spark, scratch)
    assert {r.path for r in good.collect()} == {f"{i}.json" for i, f in enumerate(bodies.values()) if f is not False}
    assert bad.count() == 9
