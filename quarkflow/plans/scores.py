"""Jobs over stored model predictions (the ``event_scores`` table).

Each row is one model's prediction for one event in one scoring run.  Exact
repeats of a row are delivered now and then, so every metric first keeps one
copy of each row; rows without a label cannot be scored and are left out.
All metrics are computed for every (score_run, model) pair in one job.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the input
tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarkflow.functions.columns import stamp_run as stamp_columns
from quarkflow.functions.columns import threshold_predict as threshold_column
from quarkflow.functions.columns import positive_score as positive_score_column
from quarkflow.functions.draws import keyed_uniform
from quarkflow.functions.f1 import f1_class1
from quarkflow.operators import metrics as M
from quarkflow.operators.intervals import metric_bounds, resampled_metrics
from quarkflow.operators.models import has_probability
from quarkflow.session import persist_result
from quarkflow.tables import read_table

GROUP = ["score_run", "model"]


def stored_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored rows, each exact repeat counted once, rows with a null label left out."""
    return read_table(spark, tables_dir, "event_scores").dropDuplicates() \
        .where(F.col("label").isNotNull())


def select_predictions(spark: SparkSession, tables_dir: str, model: str = "gbt") -> DataFrame:
    """Label, prediction and margin of one model's rows, plus probability if it has one."""
    rows = read_table(spark, tables_dir, "event_scores").where(F.col("model") == model)
    cols = ["event_id", "label", "prediction", "raw_margin"]
    if has_probability(model):
        cols.append("probability")
    return rows.select(*cols)


def positive_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-1 element of the two-class probability vector (1 - p, p) of each row."""
    rows = read_table(spark, tables_dir, "event_scores").where(F.col("probability").isNotNull())
    vectors = rows.withColumn(
        "_probabilities", array_to_vector(F.array(1.0 - F.col("probability"),
                                                  F.col("probability"))))
    return positive_score_column(vectors, "_probabilities", "score").select(
        "score_run", "model", "event_id", "score")


def threshold_predict(spark: SparkSession, tables_dir: str,
                      threshold: float = 0.5) -> DataFrame:
    """Predicted class from probability >= threshold; null where probability is null."""
    rows = read_table(spark, tables_dir, "event_scores")
    return threshold_column(rows, "probability", threshold).select(
        "score_run", "model", "event_id", "probability", "predicted")


def stamp_run(spark: SparkSession, tables_dir: str, run_id: str = "20260501_093000",
              sample_fraction: float = 0.3) -> DataFrame:
    """Every stored prediction tagged with a run id and the run's sample fraction."""
    rows = read_table(spark, tables_dir, "event_scores")
    return stamp_columns(rows, run_id, sample_fraction=float(sample_fraction))


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form confusion counts per scoring run and model."""
    return M.confusion_counts(stored_predictions(spark, tables_dir), GROUP)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense zero-filled 2x2 matrix per scoring run and model."""
    cells = M.confusion_cells(stored_predictions(spark, tables_dir), GROUP)
    return cells.select(*GROUP, "tn", "fp", "fn", "tp", M.matrix_column().alias("matrix"))


def _areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.rank_areas(stored_predictions(spark, tables_dir), GROUP, "label", "raw_margin")


def auc_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area of raw_margin per scoring run and model, ties counting one half."""
    return _areas(spark, tables_dir).select(*GROUP, "auc_roc")


def auc_pr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trapezoid precision-recall area of raw_margin per scoring run and model."""
    return _areas(spark, tables_dir).select(*GROUP, "auc_pr")


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step precision-recall area (average precision) per scoring run and model."""
    return _areas(spark, tables_dir).select(*GROUP, "average_precision")


def f1_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support-weighted per-class F1 of stored predictions."""
    cells = M.with_f1(M.confusion_cells(stored_predictions(spark, tables_dir), GROUP))
    return cells.select(*GROUP, "f1_weighted")


def f1_binary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """F1 of class 1 of stored predictions (0 when undefined)."""
    cells = M.with_f1(M.confusion_cells(stored_predictions(spark, tables_dir), GROUP))
    return cells.select(*GROUP, "f1_class1")


def counted_predictions(spark: SparkSession, tables_dir: str, score: str = "raw_margin",
                        prediction: str = "prediction", probability_only: bool = False
                        ) -> DataFrame:
    """De-duplicated stored predictions counted per (run, model, score, label, prediction).

    Checkpointed, so the metrics built on it share one scan and one
    de-duplication of the input instead of repeating them per metric.
    """
    rows = stored_predictions(spark, tables_dir)
    if probability_only:
        rows = rows.where(F.col("probability").isNotNull())
    return persist_result(M.score_table(rows, GROUP, "label", score, prediction))


def evaluate_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One metrics record per scoring run and model, with nested confusion counts."""
    counted = counted_predictions(spark, tables_dir)
    return M.evaluate(counted, GROUP, "label", "raw_margin", "prediction", weight="_w")


def evaluate_stored_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank areas, both F1 scores and the four cells per scoring run and model.

    A metric with a zero denominator is null, and so are all areas of a group
    holding only one class.
    """
    return _stored_metrics(counted_predictions(spark, tables_dir))


def _stored_metrics(counted: DataFrame) -> DataFrame:
    areas = M.rank_areas(counted, GROUP, "label", "raw_margin", weight="_w")
    one_class = (F.col("positives") == 0) | (F.col("negatives") == 0)
    areas = areas.select(
        *GROUP,
        *[F.when(one_class, F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)
          for c in ("auc_roc", "auc_pr", "average_precision")])
    w = F.col("_w")
    cells = M.with_f1(counted.groupBy(*GROUP).agg(
        F.sum(w).alias("n"),
        F.sum(F.when(F.col("label") == 1, w).otherwise(0)).cast("long").alias("positives"),
        *M.cell_aggregates(weight="_w")), zero_value=None)
    return (cells.join(areas, GROUP, "left")
            .select(*GROUP, "n", "positives", "auc_roc", "auc_pr", "average_precision",
                    "tn", "fp", "fn", "tp", "f1_weighted", "f1_class1"))


def metric_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area, average precision and F1 of every stored model, each with its 95 % confidence interval."""
    metrics = ["auc_roc", "average_precision", "f1_class1"]
    counted = counted_predictions(spark, tables_dir)
    values = _stored_metrics(counted).select(*GROUP, F.inline(F.array(*(
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics))))
    resampled = persist_result(resampled_metrics(counted, GROUP, "label", "raw_margin", "prediction", "_w"))
    known = F.col("value").isNotNull()
    return values.join(metric_bounds(resampled, GROUP, metrics), [*GROUP, "metric"], "left").select(
        *GROUP, "metric", "value", F.when(known, F.col("low")).alias("low"), F.when(known, F.col("high")).alias("high"))


def threshold_metrics(spark: SparkSession, tables_dir: str,
                      threshold: float = 0.5) -> DataFrame:
    """Probability-based evaluation: predict at probability >= threshold.

    Reports ROC area and average precision of the probability, the four
    cells of the thresholded prediction, class-1 F1 and the matrix as text.
    """
    rows = stored_predictions(spark, tables_dir).where(F.col("probability").isNotNull())
    rows = threshold_column(rows, "probability", threshold)
    counted = persist_result(M.score_table(rows, GROUP, "label", "probability", "predicted"))
    areas = M.rank_areas(counted, GROUP, "label", "probability", weight="_w")
    cells = M.with_f1(counted.groupBy(*GROUP).agg(
        F.sum("_w").alias("n_rows"), *M.cell_aggregates("label", "predicted", "_w")),
        zero_value=0.0)
    return (cells.join(areas, GROUP, "left")
            .select(*GROUP, "n_rows", "auc_roc", "average_precision", "tn", "fp", "fn", "tp",
                    "f1_class1", M.matrix_text().alias("confusion_matrix")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the ``event_scores`` table.

_STORED = """
stored AS (SELECT DISTINCT * FROM event_scores WHERE label IS NOT NULL)"""

_CELLS = _STORED + """,
cells AS (
  SELECT score_run, model,
         count(*) FILTER (WHERE label = 0 AND prediction = 0)::BIGINT AS tn,
         count(*) FILTER (WHERE label = 0 AND prediction = 1)::BIGINT AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0)::BIGINT AS fn,
         count(*) FILTER (WHERE label = 1 AND prediction = 1)::BIGINT AS tp
  FROM stored GROUP BY score_run, model)"""


def _areas_sql(rows: str, score: str) -> str:
    return f"""
pts AS (
  SELECT score_run, model, {score} AS s,
         count(*) FILTER (WHERE label = 1)::DOUBLE AS p,
         count(*) FILTER (WHERE label = 0)::DOUBLE AS q
  FROM {rows} WHERE {score} IS NOT NULL GROUP BY score_run, model, {score}),
run AS (
  SELECT *, sum(p) OVER w AS cp, sum(q) OVER w AS cq,
         sum(p) OVER (PARTITION BY score_run, model) AS tp_all,
         sum(q) OVER (PARTITION BY score_run, model) AS tq_all
  FROM pts
  WINDOW w AS (PARTITION BY score_run, model ORDER BY s DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
areas AS (
  SELECT score_run, model, any_value(tp_all) AS pos, any_value(tq_all) AS neg,
         CASE WHEN any_value(tp_all) > 0 AND any_value(tq_all) > 0
              THEN sum(q * (cp - p / 2.0)) / (any_value(tp_all) * any_value(tq_all)) END
           AS auc_roc,
         CASE WHEN any_value(tp_all) > 0
              THEN sum(p * (cp / (cp + cq) + CASE WHEN cp - p + cq - q > 0
                     THEN (cp - p) / (cp - p + cq - q) ELSE cp / (cp + cq) END) / 2.0)
                   / any_value(tp_all) END AS auc_pr,
         CASE WHEN any_value(tp_all) > 0
              THEN sum(p * cp / (cp + cq)) / any_value(tp_all) END AS average_precision
  FROM run GROUP BY score_run, model)"""


CONFUSION_COUNTS_SQL = "WITH" + _STORED + """
SELECT score_run, model, trunc(label)::INTEGER AS y, trunc(prediction)::INTEGER AS yhat,
       count(*)::BIGINT AS count
FROM stored GROUP BY ALL"""

CONFUSION_MATRIX_SQL = "WITH" + _CELLS + """
SELECT score_run, model, tn, fp, fn, tp, [[tn, fp], [fn, tp]] AS matrix FROM cells"""

AUC_ROC_SQL = "WITH" + _STORED + "," + _areas_sql("stored", "raw_margin") + """
SELECT score_run, model, auc_roc FROM areas"""

AUC_PR_SQL = "WITH" + _STORED + "," + _areas_sql("stored", "raw_margin") + """
SELECT score_run, model, auc_pr FROM areas"""

AVERAGE_PRECISION_SQL = "WITH" + _STORED + "," + _areas_sql("stored", "raw_margin") + """
SELECT score_run, model, average_precision FROM areas"""

_F1_PARTS = """
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1_1,
  CASE WHEN 2 * tn + fn + fp = 0 THEN 0.0 ELSE 2.0 * tn / (2 * tn + fn + fp) END AS f1_0"""

F1_WEIGHTED_SQL = "WITH" + _CELLS + """,
parts AS (SELECT *, """ + _F1_PARTS + """ FROM cells)
SELECT score_run, model,
       (f1_0 * (tn + fp) + f1_1 * (fn + tp)) / (tn + fp + fn + tp) AS f1_weighted
FROM parts"""

F1_BINARY_SQL = "WITH" + _CELLS + """,
parts AS (SELECT *, """ + _F1_PARTS + """ FROM cells)
SELECT score_run, model, f1_1 AS f1_class1 FROM parts"""

EVALUATE_STORED_SCORES_SQL = "WITH" + _CELLS + "," + _areas_sql("stored", "raw_margin") + """,
parts AS (SELECT *, """ + _F1_PARTS + """ FROM cells),
sizes AS (SELECT score_run, model, count(*)::BIGINT AS n,
                 count(*) FILTER (WHERE label = 1)::BIGINT AS positives
          FROM stored GROUP BY score_run, model)
SELECT z.score_run, z.model, z.n, z.positives,
       CASE WHEN a.pos > 0 AND a.neg > 0 THEN a.auc_roc END AS auc_roc,
       CASE WHEN a.pos > 0 AND a.neg > 0 THEN a.auc_pr END AS auc_pr,
       CASE WHEN a.pos > 0 AND a.neg > 0 THEN a.average_precision END AS average_precision,
       c.tn, c.fp, c.fn, c.tp,
       (c.f1_0 * (c.tn + c.fp) + c.f1_1 * (c.fn + c.tp)) / (c.tn + c.fp + c.fn + c.tp)
         AS f1_weighted,
       CASE WHEN 2 * c.tp + c.fp + c.fn = 0 THEN NULL ELSE c.f1_1 END AS f1_class1
FROM sizes z JOIN areas a USING (score_run, model) JOIN parts c USING (score_run, model)"""

THRESHOLD_METRICS_SQL = """WITH
stored AS (SELECT DISTINCT * FROM event_scores
           WHERE label IS NOT NULL AND probability IS NOT NULL),
pred AS (SELECT *, CASE WHEN probability >= 0.5 THEN 1 ELSE 0 END AS predicted FROM stored),
cells AS (
  SELECT score_run, model, count(*)::BIGINT AS n_rows,
         count(*) FILTER (WHERE label = 0 AND predicted = 0)::BIGINT AS tn,
         count(*) FILTER (WHERE label = 0 AND predicted = 1)::BIGINT AS fp,
         count(*) FILTER (WHERE label = 1 AND predicted = 0)::BIGINT AS fn,
         count(*) FILTER (WHERE label = 1 AND predicted = 1)::BIGINT AS tp
  FROM pred GROUP BY score_run, model),""" + _areas_sql("pred", "probability") + """
SELECT c.score_run, c.model, c.n_rows, a.auc_roc, a.average_precision,
       c.tn, c.fp, c.fn, c.tp,
       CASE WHEN 2 * c.tp + c.fp + c.fn = 0 THEN 0.0
            ELSE 2.0 * c.tp / (2 * c.tp + c.fp + c.fn) END AS f1_class1,
       printf('[[%d, %d], [%d, %d]]', c.tn, c.fp, c.fn, c.tp) AS confusion_matrix
FROM cells c JOIN areas a USING (score_run, model)"""

SELECT_PREDICTIONS_SQL = """
SELECT event_id, label, prediction, raw_margin, probability
FROM event_scores WHERE model = 'gbt'"""

POSITIVE_SCORE_SQL = """
SELECT score_run, model, event_id, probability AS score
FROM event_scores WHERE probability IS NOT NULL"""

THRESHOLD_PREDICT_SQL = """
SELECT score_run, model, event_id, probability,
       CASE WHEN probability IS NULL THEN NULL
            WHEN probability >= 0.5 THEN 1 ELSE 0 END::INTEGER AS predicted
FROM event_scores"""

STAMP_RUN_SQL = """
SELECT score_run, model, event_id, label, raw_margin, probability, prediction,
       '20260501_093000' AS run_id, 0.3::DOUBLE AS sample_fraction
FROM event_scores"""

EVALUATE_PREDICTIONS_SQL = "WITH" + _CELLS + "," + _areas_sql("stored", "raw_margin") + """,
parts AS (SELECT *, """ + _F1_PARTS + """ FROM cells),
counts AS (
  SELECT score_run, model,
         list(struct_pack(y := y, yhat := yhat, count := n) ORDER BY y, yhat)
           AS confusion_matrix_counts
  FROM (SELECT score_run, model, trunc(label)::INTEGER AS y,
               trunc(prediction)::INTEGER AS yhat, count(*)::BIGINT AS n
        FROM stored GROUP BY ALL)
  GROUP BY score_run, model)
SELECT a.score_run, a.model, a.auc_roc, a.auc_pr,
       (c.f1_0 * (c.tn + c.fp) + c.f1_1 * (c.fn + c.tp)) / (c.tn + c.fp + c.fn + c.tp) AS f1,
       k.confusion_matrix_counts
FROM areas a JOIN parts c USING (score_run, model) JOIN counts k USING (score_run, model)"""


def calibration_bins(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Probability calibration of each stored model: predicted against observed rate.

    De-duplicated rows with a label and a probability are cut into ``bins``
    equal-width probability bins (a probability of 1 falls in the top bin).
    Per (score_run, model, bin): rows, mean predicted probability and the
    observed share of positives.  A calibrated model has the two close.
    """
    rows = stored_predictions(spark, tables_dir).where(F.col("probability").isNotNull())
    bin_index = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).cast("int")
    return rows.groupBy(*GROUP, bin_index.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("probability").alias("mean_probability"),
        F.avg((F.col("label") == 1).cast("double")).alias("positive_rate"))


CALIBRATION_BINS_SQL = """
WITH stored AS (SELECT DISTINCT * FROM event_scores
                WHERE label IS NOT NULL AND probability IS NOT NULL)
SELECT score_run, model, least(floor(probability * 10), 9)::INTEGER AS bin,
       count(*)::BIGINT AS n, avg(probability) AS mean_probability,
       avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS positive_rate
FROM stored GROUP BY ALL"""


def roc_curve_points(spark: SparkSession, tables_dir: str, points: int = 128) -> DataFrame:
    """A down-sampled ROC curve of raw_margin per scoring run and model, for plotting.

    At most ``points`` + 1 points per (score_run, model): the origin (null
    threshold) and, per bucket of about equal numbers of distinct scores, the
    true and false positive rates of predicting 1 at or above the bucket's
    lowest score.  Every point is exact for its threshold.
    """
    counted = counted_predictions(spark, tables_dir)
    return M.roc_curve_points(counted, GROUP, "label", "raw_margin", points, weight="_w")


def lift_by_decile(spark: SparkSession, tables_dir: str, deciles: int = 10) -> DataFrame:
    """Per scoring run and model, what each raw_margin decile captures, best first.

    Decile d holds the rows ranked in the d-th tenth by raw_margin (tied
    scores share a decile).  Reports rows, positives, positive share, lift
    over the model's base rate and cumulative capture of all positives, to
    compare models at a fixed selection budget.
    """
    counted = counted_predictions(spark, tables_dir)
    return M.lift_by_decile(counted, GROUP, "label", "raw_margin", deciles, weight="_w")


LIFT_BY_DECILE_SQL = """
WITH stored AS (SELECT DISTINCT * FROM event_scores WHERE label IS NOT NULL),
pts AS (
  SELECT score_run, model, raw_margin AS s,
         count(*) FILTER (WHERE label = 1)::DOUBLE AS p,
         count(*) FILTER (WHERE label = 0)::DOUBLE AS q
  FROM stored GROUP BY score_run, model, raw_margin),
run AS (
  SELECT *, sum(p + q) OVER w - (p + q) AS above,
         sum(p + q) OVER (PARTITION BY score_run, model) AS n_all,
         sum(p) OVER (PARTITION BY score_run, model) AS p_all
  FROM pts
  WINDOW w AS (PARTITION BY score_run, model ORDER BY s DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
dec AS (
  SELECT score_run, model, least(floor(10 * above / n_all), 9)::INTEGER AS decile,
         sum(p + q)::BIGINT AS n, sum(p)::BIGINT AS positives,
         any_value(p_all) AS p_all, any_value(n_all) AS n_all
  FROM run GROUP BY score_run, model, decile)
SELECT score_run, model, decile, n, positives,
       positives / n AS positive_rate, (positives / n) / (p_all / n_all) AS lift,
       sum(positives) OVER (PARTITION BY score_run, model ORDER BY decile) / p_all AS capture
FROM dec"""


def signal_efficiency_at_background(spark: SparkSession, tables_dir: str,
                                    targets: tuple[float, ...] = (0.01, 0.1)) -> DataFrame:
    """Signal efficiency (true positive rate) of raw_margin at fixed background rates.

    Per scoring run, model and target false positive rate: the lowest
    raw_margin threshold whose false positive rate stays within the target,
    and the true and false positive rates there.
    """
    counted = counted_predictions(spark, tables_dir)
    return M.efficiency_at_background(counted, GROUP, "label", "raw_margin", targets,
                                      weight="_w")


SIGNAL_EFFICIENCY_AT_BACKGROUND_SQL = """
WITH stored AS (SELECT DISTINCT * FROM event_scores WHERE label IS NOT NULL),
pts AS (
  SELECT score_run, model, raw_margin AS s,
         count(*) FILTER (WHERE label = 1)::DOUBLE AS p,
         count(*) FILTER (WHERE label = 0)::DOUBLE AS q
  FROM stored GROUP BY score_run, model, raw_margin),
run AS (
  SELECT *, sum(p) OVER w AS cp, sum(q) OVER w AS cq,
         sum(p) OVER (PARTITION BY score_run, model) AS tot_p,
         sum(q) OVER (PARTITION BY score_run, model) AS tot_q
  FROM pts
  WINDOW w AS (PARTITION BY score_run, model ORDER BY s DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
rates AS (
  SELECT score_run, model, s, tot_p, tot_q,
         CASE WHEN tot_p > 0 THEN cp / tot_p END AS tpr,
         CASE WHEN tot_q > 0 THEN cq / tot_q END AS fpr
  FROM run),
grid AS (SELECT *, unnest([0.01, 0.1])::DOUBLE AS target_fpr FROM rates),
best AS (
  SELECT score_run, model, target_fpr, min(s) AS threshold, max(tpr) AS best_tpr,
         max(fpr) AS best_fpr
  FROM grid WHERE fpr <= target_fpr GROUP BY ALL),
totals AS (
  SELECT score_run, model, target_fpr, any_value(tot_p) AS tp, any_value(tot_q) AS tq
  FROM grid GROUP BY ALL)
SELECT t.score_run, t.model, t.target_fpr,
       CASE WHEN t.tp > 0 AND t.tq > 0 THEN coalesce(b.best_tpr, 0.0) END AS tpr,
       CASE WHEN t.tp > 0 AND t.tq > 0 THEN coalesce(b.best_fpr, 0.0) END AS fpr,
       CASE WHEN t.tp > 0 AND t.tq > 0 THEN b.threshold END AS threshold
FROM totals t LEFT JOIN best b USING (score_run, model, target_fpr)"""


def tune_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw_margin threshold with the best class-1 F1, chosen on half the events and checked on the rest.

    ``f1_tuned`` and ``f1_stored`` compare the threshold with the stored
    predictions on the checking half.  Without a positive row to tune on, the
    threshold and ``f1_tuned`` are null.  Of equally good thresholds the greatest wins.
    """
    rows = persist_result(stored_predictions(spark, tables_dir).select(
        *GROUP, "label", "prediction", "raw_margin",
        (keyed_uniform("event_id", "tune") < 0.5).alias("tuning")))
    f1 = 2 * F.col("_cp") / (F.col("_cp") + F.col("_cq") + F.col("_tot_p"))
    best = (
        M.running_counts(rows.where("tuning"), GROUP, "label", "raw_margin").where("_tot_p > 0")
        .groupBy(*GROUP).agg(F.max(F.struct(f1.alias("f1"), F.col("_s").alias("threshold"))).alias("best"))
        .select(*GROUP, "best.threshold"))

    def checked_f1(predicted: str) -> Column:
        tp, fp, fn = (F.count_if(F.expr(f"not tuning and {cell}")) for cell in (
            f"label = 1 and {predicted}", f"label = 0 and {predicted}", f"label = 1 and not {predicted}"))
        return f1_class1(F.lit(0), fp, fn, tp)

    return (
        rows.join(best, GROUP, "left").groupBy(*GROUP, "threshold")
        .agg(F.count_if(~F.col("tuning")).alias("n_check"),
             checked_f1("(raw_margin >= threshold)").alias("f1_tuned"), checked_f1("(prediction = 1)").alias("f1_stored"))
        .withColumn("f1_tuned", F.when(F.col("threshold").isNotNull(), F.col("f1_tuned")))
    )


TUNE_THRESHOLDS_SQL = """
WITH stored AS (
  SELECT DISTINCT *, ('0x' || substr(md5('42:tune:' || event_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.5 AS tuning
  FROM event_scores WHERE label IS NOT NULL),
points AS (
  SELECT score_run, model, raw_margin AS s,
         sum(count(*) FILTER (WHERE label = 1)) OVER w AS tp, sum(count(*)) OVER w AS predicted,
         sum(count(*) FILTER (WHERE label = 1)) OVER (PARTITION BY score_run, model) AS positives
  FROM stored WHERE tuning GROUP BY score_run, model, raw_margin
  WINDOW w AS (PARTITION BY score_run, model ORDER BY raw_margin DESC)),
best AS (
  SELECT score_run, model, s AS threshold FROM points WHERE positives > 0
  QUALIFY row_number() OVER (PARTITION BY score_run, model ORDER BY 2.0::DOUBLE * tp / (predicted + positives) DESC, s DESC) = 1),
checked AS (
  SELECT score_run, model, threshold, count(*) FILTER (WHERE NOT tuning) AS n_check,
         count(*) FILTER (WHERE NOT tuning AND label = 1) AS positives,
         count(*) FILTER (WHERE NOT tuning AND raw_margin >= threshold) AS above,
         count(*) FILTER (WHERE NOT tuning AND raw_margin >= threshold AND label = 1) AS hits,
         count(*) FILTER (WHERE NOT tuning AND prediction = 1) AS said,
         count(*) FILTER (WHERE NOT tuning AND prediction = 1 AND label = 1) AS right_said
  FROM stored LEFT JOIN best USING (score_run, model) GROUP BY ALL)
SELECT score_run, model, threshold, n_check,
       CASE WHEN threshold IS NOT NULL THEN coalesce(2.0::DOUBLE * hits / nullif(above + positives, 0), 0) END AS f1_tuned,
       coalesce(2.0::DOUBLE * right_said / nullif(said + positives, 0), 0) AS f1_stored
FROM checked"""
