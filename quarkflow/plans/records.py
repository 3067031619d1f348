"""Jobs over stored metric records (``run_records``) and metrics folders.

A record is one indented JSON object per (run, model) with the run id, model
name, sample fraction, ROC area, PR area, F1 and usually the long-form
confusion counts.  Records arrive dirty: missing or extra keys, other key
orders, null values, truncated files and backup copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarkflow.functions import f1 as f1fn
from quarkflow.functions.columns import counts_to_json
from quarkflow.operators.ranking import global_row_number
from quarkflow.schema import SUMMARY_COLUMNS
from quarkflow.session import scratch_dir
from quarkflow.sources import csv as csv_io
from quarkflow.sources import records as rec_io
from quarkflow.tables import read_table

SUMMARY_SCHEMA = T.StructType([
    T.StructField("auc_pr", T.DoubleType()),
    T.StructField("auc_roc", T.DoubleType()),
    T.StructField("confusion_matrix_counts", T.StringType()),
    T.StructField("f1", T.DoubleType()),
    T.StructField("model", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("sample_fraction", T.DoubleType()),
])

# Report order: run, model, then the remaining columns, all ascending, nulls first.
SUMMARY_ORDER = ["run_id", "model"] + [c for c in SUMMARY_COLUMNS if c not in ("run_id", "model")]


def records_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record body that is a valid JSON object, under the declared schema."""
    files = read_table(spark, tables_dir, "run_records").select("path", "body")
    good, _bad = rec_io.parse_records(files)
    return good


def nested_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's confusion counts as compact JSON text, cells sorted by y then yhat."""
    return records_to_table(spark, tables_dir).select(
        "path", counts_to_json("confusion_matrix_counts").alias("confusion_matrix_counts_json"))


def _cell(cells: Column, y: int, yhat: int) -> Column:
    matching = F.filter(cells, lambda c: (c["y"] == y) & (c["yhat"] == yhat))
    return F.aggregate(matching, F.lit(0).cast("long"),
                       lambda acc, c: acc + F.coalesce(c["count"], F.lit(0).cast("long")))


def f1_from_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both F1 definitions recomputed from each record's confusion counts.

    Missing cells count 0 and repeated cells add up, so models reported under
    different F1 names compare on equal terms.
    """
    rows = records_to_table(spark, tables_dir).where(
        F.col("confusion_matrix_counts").isNotNull())
    cells = F.col("confusion_matrix_counts")
    rows = rows.select("path", "run_id", "model", F.col("f1").alias("stored_f1"),
                       _cell(cells, 0, 0).alias("tn"), _cell(cells, 0, 1).alias("fp"),
                       _cell(cells, 1, 0).alias("fn"), _cell(cells, 1, 1).alias("tp"))
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return rows.select("path", "run_id", "model", "tn", "fp", "fn", "tp",
                       f1fn.f1_weighted(tn, fp, fn, tp, None).alias("f1_weighted"),
                       f1fn.f1_class1(tn, fp, fn, tp, 0.0).alias("f1_class1"),
                       "stored_f1")


def latest_records(records: DataFrame) -> DataFrame:
    """Per (run_id, model): the record of the most recently modified file, ties by path."""
    fields = [c for c in records.columns if c not in ("run_id", "model")]
    packed = F.struct(*[F.col(c) for c in fields])
    order = F.struct(F.col("modified_at"), F.col("path"))
    return (records.groupBy("run_id", "model")
            .agg(F.max_by(packed, order).alias("_r"))
            .select("run_id", "model", *[F.col(f"_r.{c}").alias(c) for c in fields]))


def json_records_write(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Store the latest record per (run, model) from ``*.json`` files and read the store back.

    Only the partitions being written are replaced; records with a null run id
    or model are not stored.
    """
    target = store or scratch_dir(spark, "records")
    files = read_table(spark, tables_dir, "run_records").where(
        F.col("path").endswith(".json")).select("path", "body", "modified_at")
    good, _bad = rec_io.parse_records(files)
    latest = latest_records(good.where(F.col("run_id").isNotNull() & F.col("model").isNotNull()))
    rec_io.json_records_write(
        latest.withColumn("confusion_matrix_counts", F.array_sort("confusion_matrix_counts"))
        .select(*rec_io.RECORD_FIELDS), target)
    return rec_io.json_store_scan(spark, target)


def summary_rows(records: DataFrame) -> DataFrame:
    """Records flattened for a CSV report: counts as compact JSON, columns alphabetical."""
    return records.select(
        "auc_pr", "auc_roc",
        counts_to_json("confusion_matrix_counts").alias("confusion_matrix_counts"),
        "f1", "model", "run_id", "sample_fraction")


def summarize_run_records(spark: SparkSession, metrics_dir: str,
                          report_path: str | None = None) -> DataFrame:
    """Flatten every ``*.json`` metrics file of a folder into one sorted summary.

    Copies are kept.  The summary is written as one CSV report with a header;
    files that are not one valid JSON object give no row and are listed apart
    in a second report, ``<report_path>_unparsable``.
    """
    records, bad = rec_io.json_records_scan(spark, metrics_dir)
    summary = summary_rows(records).orderBy(*[F.col(c).asc_nulls_first() for c in SUMMARY_ORDER])
    target = report_path or scratch_dir(spark, "summary")
    csv_io.csv_report_write(summary, target)
    csv_io.csv_report_write(bad.select("path").orderBy("path"), f"{target}_unparsable")
    return summary


def csv_report_write(spark: SparkSession, metrics_dir: str,
                     report_path: str | None = None) -> DataFrame:
    """Write the summary as one CSV report and read it back with the same column types."""
    path = report_path or scratch_dir(spark, "report")
    summarize_run_records(spark, metrics_dir, path)
    return csv_io.csv_report_scan(spark, path, SUMMARY_SCHEMA)


def rank_results(spark: SparkSession, metrics_dir: str, metric: str = "auc_roc") -> DataFrame:
    """Summary rows ranked by a metric, best first, with a deterministic tie-break."""
    records, _bad = rec_io.json_records_scan(spark, metrics_dir)
    summary = summary_rows(records)
    rest = [c for c in SUMMARY_ORDER if c != metric]
    order = [F.col(metric).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in rest]
    ranked = global_row_number(summary, order, "rank")
    return ranked.select("rank", "run_id", "model", "sample_fraction", "auc_roc", "auc_pr", "f1")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over ``run_records``.

_PARSED = """
parsed AS (
  SELECT path, modified_at, body::JSON AS j FROM run_records
  WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'),
recs AS (
  SELECT path, modified_at,
         j->>'run_id' AS run_id, j->>'model' AS model,
         (j->>'sample_fraction')::DOUBLE AS sample_fraction,
         (j->>'auc_roc')::DOUBLE AS auc_roc, (j->>'auc_pr')::DOUBLE AS auc_pr,
         (j->>'f1')::DOUBLE AS f1,
         CASE WHEN json_type(j->'confusion_matrix_counts') = 'ARRAY' THEN
           from_json(j->'confusion_matrix_counts',
                     '[{"y":"INTEGER","yhat":"INTEGER","count":"BIGINT"}]') END AS cells
  FROM parsed)"""

RECORDS_TO_TABLE_SQL = "WITH" + _PARSED + """
SELECT path, run_id, model, sample_fraction, auc_roc, auc_pr, f1,
       cells AS confusion_matrix_counts FROM recs"""

NESTED_TO_JSON_SQL = "WITH" + _PARSED + """
SELECT path,
  CASE WHEN cells IS NULL THEN NULL
       WHEN len(cells) = 0 THEN '[]'
       ELSE '[' || array_to_string(list_transform(
              list_sort(list_transform(cells, lambda c: [c.y::BIGINT, c.yhat, c.count])),
              lambda c: '{"y":' || c[1] || ',"yhat":' || c[2] || ',"count":' || c[3] || '}'),
              ',') || ']' END AS confusion_matrix_counts_json
FROM recs"""

F1_FROM_COUNTS_SQL = "WITH" + _PARSED + """,
cells AS (
  SELECT path, run_id, model, f1,
    coalesce(list_sum(list_transform(list_filter(cells, lambda c: c.y = 0 AND c.yhat = 0),
             lambda c: coalesce(c.count, 0))), 0)::BIGINT AS tn,
    coalesce(list_sum(list_transform(list_filter(cells, lambda c: c.y = 0 AND c.yhat = 1),
             lambda c: coalesce(c.count, 0))), 0)::BIGINT AS fp,
    coalesce(list_sum(list_transform(list_filter(cells, lambda c: c.y = 1 AND c.yhat = 0),
             lambda c: coalesce(c.count, 0))), 0)::BIGINT AS fn,
    coalesce(list_sum(list_transform(list_filter(cells, lambda c: c.y = 1 AND c.yhat = 1),
             lambda c: coalesce(c.count, 0))), 0)::BIGINT AS tp
  FROM recs WHERE cells IS NOT NULL),
parts AS (
  SELECT *,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1_1,
    CASE WHEN 2 * tn + fn + fp = 0 THEN 0.0 ELSE 2.0 * tn / (2 * tn + fn + fp) END AS f1_0
  FROM cells)
SELECT path, run_id, model, tn, fp, fn, tp,
  CASE WHEN tn + fp + fn + tp = 0 THEN NULL
       ELSE (f1_0 * (tn + fp) + f1_1 * (fn + tp)) / (tn + fp + fn + tp) END AS f1_weighted,
  f1_1 AS f1_class1, f1 AS stored_f1
FROM parts"""

JSON_RECORDS_WRITE_SQL = "WITH" + _PARSED + """,
latest AS (
  SELECT * FROM recs
  WHERE path LIKE '%.json' AND run_id IS NOT NULL AND model IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, model
                             ORDER BY modified_at DESC, path DESC) = 1)
SELECT run_id, model, sample_fraction, auc_roc, auc_pr, f1,
       list_sort(cells) AS confusion_matrix_counts
FROM latest"""
