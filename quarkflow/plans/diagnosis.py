"""Jobs that compare stored predictions event by event and show where they err.

Input rows are those of :func:`quarkflow.plans.scores.stored_predictions`.
Each ``*_SQL`` constant states the same result in DuckDB SQL; tests compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarkflow.operators import metrics as M
from quarkflow.operators.cleaning import is_bad_value
from quarkflow.plans.events import events
from quarkflow.plans.scores import GROUP, stored_predictions
from quarkflow.schema import EVENT_KEY, EVENT_VERSION, FEATURES
from quarkflow.session import persist_result
from quarkflow.tables import read_table

PAIR = ["score_run_a", "model_a", "score_run_b", "model_b"]


def paired_model_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether one scorer ranks events better than another, judged on the events both scored.

    A scorer is a scoring run and model.  Every event is placed among the
    other class by each scorer; the spread of the differences gives the
    standard error of the difference between the two ROC areas.  Rows grow
    with events times pairs of scorers, of which there are few.
    """
    scored = persist_result(stored_predictions(spark, tables_dir).select(
        *GROUP, EVENT_KEY, "label", "raw_margin"))
    a, b = (scored.select(EVENT_KEY, "label", *(F.col(c).alias(f"{c}_{side}") for c in (*GROUP, "raw_margin")))
            for side in "ab")
    later = (F.col("score_run_a") < F.col("score_run_b")) | (
        (F.col("score_run_a") == F.col("score_run_b")) & (F.col("model_a") < F.col("model_b")))
    sides = a.join(b, [EVENT_KEY, "label"]).where(later).select(
        *PAIR, EVENT_KEY, (F.col("label") == 1).cast("int").alias("y"),
        F.inline(F.array(*(F.struct(F.lit(s).alias("side"), F.col(f"raw_margin_{s}").alias("_s")) for s in "ab"))))

    steps = M.running_counts(sides, [*PAIR, "side"], "y", "_s")
    positive_share = F.try_divide(F.col("_cp") - F.col("_p") / 2, F.col("_tot_p"))
    negative_share = F.try_divide(F.col("_tot_q") - F.col("_cq") + F.col("_q") / 2, F.col("_tot_q"))
    placed = sides.join(
        steps.select(*PAIR, "side", "_s", positive_share.alias("_above"), negative_share.alias("_below")),
        [*PAIR, "side", "_s"],
    ).withColumn("v", F.when(F.col("y") == 1, F.col("_below")).otherwise(F.col("_above")))

    def under(side: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col("v")))

    each = placed.groupBy(*PAIR, EVENT_KEY, "y").agg(under("a").alias("va"), under("b").alias("vb"))
    is_positive, difference = F.col("y") == 1, F.col("va") - F.col("vb")
    totals = each.groupBy(*PAIR).agg(
        F.count("*").alias("n"), F.count_if(is_positive).alias("positives"),
        F.round(F.avg(F.when(is_positive, F.col("va"))), 9).alias("auc_a"),
        F.round(F.avg(F.when(is_positive, F.col("vb"))), 9).alias("auc_b"),
        F.var_samp(F.when(is_positive, difference)).alias("_vp"),
        F.var_samp(F.when(~is_positive, difference)).alias("_vn"))
    negatives = F.col("n") - F.col("positives")
    error = F.when((F.col("positives") > 1) & (negatives > 1), F.round(
        F.sqrt(F.try_divide(F.col("_vp"), F.col("positives")) + F.try_divide(F.col("_vn"), negatives)), 9))
    return totals.withColumn("standard_error", error).select(
        *PAIR, "n", "positives", "auc_a", "auc_b", "standard_error",
        F.try_divide(F.col("auc_a") - F.col("auc_b"), F.col("standard_error")).alias("z"))


def errors_by_feature_region(spark: SparkSession, tables_dir: str, regions: int = 5) -> DataFrame:
    """Error rate of each stored model per equal-sized region of every feature.

    Regions count from 1, lowest values first, and equal values share one;
    region 0 holds the rows where the feature is null or NaN.  Feature values
    are those of an event's first reconstruction.
    """
    # every scored event gives a row per feature, so more tasks share them than other shuffles have
    tasks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    first = events(spark, tables_dir).where(F.col(EVENT_VERSION) == 1).select(
        EVENT_KEY, *(F.when(~is_bad_value(c), F.col(c)).alias(c) for c in FEATURES)
    ).repartition(tasks, EVENT_KEY).dropDuplicates([EVENT_KEY])
    wrong = (~F.col("prediction").eqNullSafe(F.col("label"))).cast("int").alias("wrong")
    cells = stored_predictions(spark, tables_dir).select(*GROUP, EVENT_KEY, wrong).join(first, EVENT_KEY).select(
        *GROUP, "wrong", F.posexplode(F.array(*FEATURES)).alias("position", "value"))
    name = F.element_at(F.array(*map(F.lit, FEATURES)), F.col("position") + 1).alias("feature")

    # one number stands for run, model and feature, as their names would fill a task's memory
    scorers = read_table(spark, tables_dir, "event_scores").select(*GROUP).distinct().withColumn(
        "scorer", F.row_number().over(Window.orderBy(*GROUP)))  # few rows
    numbered = cells.join(F.broadcast(scorers), GROUP).select(
        (F.col("scorer") * len(FEATURES) + F.col("position")).alias("cell"), "wrong", "value")
    rows, valid = F.col("_p") + F.col("_q"), F.col("_tot_p") + F.col("_tot_q")
    below = (valid - F.col("_cp") - F.col("_cq")).cast("bigint")
    region = (1 + F.floor(regions * below / valid)).cast("int")
    counted = M.running_counts(numbered, ["cell"], "wrong", "value").groupBy("cell", region.alias("region")).agg(
        F.sum(rows).alias("n"), F.min("_s").alias("low"), F.max("_s").alias("high"), F.sum("_p").alias("errors"))
    present = counted.select(
        F.floor(F.col("cell") / len(FEATURES)).cast("int").alias("scorer"), (F.col("cell") % len(FEATURES)).alias("position"),
        "region", "n", "low", "high", "errors").join(F.broadcast(scorers), "scorer").select(
        *GROUP, name, "region", "n", "low", "high", "errors")
    missing = cells.where(F.col("value").isNull()).groupBy(*GROUP, name, F.lit(0).alias("region")).agg(
        F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"), F.sum("wrong").alias("errors"))
    return present.unionByName(missing).withColumn("error_rate", F.col("errors") / F.col("n"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over ``event_scores`` and ``collision_events``.

PAIRED_MODEL_TEST_SQL = """
WITH s AS (SELECT DISTINCT * FROM event_scores WHERE label IS NOT NULL),
p AS (
  SELECT a.score_run AS ra, a.model AS ma, b.score_run AS rb, b.model AS mb, a.label = 1 AS pos,
         a.raw_margin AS sa, b.raw_margin AS sb
  FROM s a JOIN s b ON a.event_id = b.event_id AND a.label = b.label
   AND (a.score_run < b.score_run OR (a.score_run = b.score_run AND a.model < b.model))),
v AS (
  SELECT ra, ma, rb, mb, pos,
    CASE WHEN pos THEN (count(*) FILTER (NOT pos) OVER up_a - count(*) FILTER (NOT pos) OVER tie_a / 2)
                       / nullif(count(*) FILTER (NOT pos) OVER pair, 0)
         ELSE (count(*) FILTER (pos) OVER down_a - count(*) FILTER (pos) OVER tie_a / 2)
              / nullif(count(*) FILTER (pos) OVER pair, 0) END AS va,
    CASE WHEN pos THEN (count(*) FILTER (NOT pos) OVER up_b - count(*) FILTER (NOT pos) OVER tie_b / 2)
                       / nullif(count(*) FILTER (NOT pos) OVER pair, 0)
         ELSE (count(*) FILTER (pos) OVER down_b - count(*) FILTER (pos) OVER tie_b / 2)
              / nullif(count(*) FILTER (pos) OVER pair, 0) END AS vb
  FROM p
  WINDOW pair AS (PARTITION BY ra, ma, rb, mb),
    up_a AS (PARTITION BY ra, ma, rb, mb ORDER BY sa), down_a AS (PARTITION BY ra, ma, rb, mb ORDER BY sa DESC),
    tie_a AS (PARTITION BY ra, ma, rb, mb, sa), up_b AS (PARTITION BY ra, ma, rb, mb ORDER BY sb),
    down_b AS (PARTITION BY ra, ma, rb, mb ORDER BY sb DESC), tie_b AS (PARTITION BY ra, ma, rb, mb, sb)),
t AS (
  SELECT ra, ma, rb, mb, count(*) AS n, count(*) FILTER (pos) AS positives,
    round(avg(va) FILTER (pos), 9) AS auc_a, round(avg(vb) FILTER (pos), 9) AS auc_b,
    round(sqrt(var_samp(va - vb) FILTER (pos) / nullif(count(*) FILTER (pos), 0)
               + var_samp(va - vb) FILTER (NOT pos) / nullif(count(*) FILTER (NOT pos), 0)), 9) AS se
  FROM v GROUP BY ALL)
SELECT *, (auc_a - auc_b) / nullif(se, 0) AS z FROM t"""

ERRORS_BY_FEATURE_REGION_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM collision_events WHERE reco_version = 1),
s AS (SELECT DISTINCT * FROM event_scores WHERE label IS NOT NULL),
c AS (
  SELECT score_run, model, prediction <> s.label AS wrong,
         unnest([{", ".join(f"'{c}'" for c in FEATURES)}]) AS feature,
         unnest([{", ".join(f'CASE WHEN NOT isnan(e."{c}") THEN e."{c}" END' for c in FEATURES)}]) AS value
  FROM s JOIN e USING (event_id)),
r AS (
  SELECT *, CASE WHEN value IS NULL THEN 0 ELSE
    1 + (5 * (rank() OVER (PARTITION BY score_run, model, feature ORDER BY value NULLS LAST) - 1))
        // count(value) OVER (PARTITION BY score_run, model, feature) END AS region
  FROM c)
SELECT score_run, model, feature, region::INT AS region, count(*) AS n, min(value) AS low, max(value) AS high,
       count(*) FILTER (wrong) AS errors, count(*) FILTER (wrong) / count(*) AS error_rate
FROM r GROUP BY ALL"""
