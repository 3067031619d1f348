"""Binary-classification metrics over scored rows, computed per group.

Every metric takes a ``group_cols`` list, so one job evaluates many models or
scoring runs at once.

Rank areas (ROC area, trapezoid PR area, average precision) need running sums
of positives and negatives in descending score order.  A window over a whole
group would put one model's rows in a single task, so the distinct scores are
cut into ranges, as many as their number asks for: the totals of each range give
its starting sums, and the running sums are then taken inside each range in
parallel.

Metrics also accept a ``weight`` column, so several of them can share one
pre-counted table of (group, score, label, prediction, rows) instead of each
re-reading and re-de-duplicating the scored rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarkflow.functions import f1 as f1fn
from quarkflow.session import checkpoint_root

# Score buckets per group for down-sampled curves: a power of two keeps the binary
# search over the 127 bucket bounds balanced.
DEFAULT_SCORE_BUCKETS = 128


def _count_below(bounds: Column, value: Column, lo: int, hi: int) -> Column:
    """Number of sorted ``bounds[lo:hi]`` elements strictly below ``value`` (binary search)."""
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(bounds[mid] < value, _count_below(bounds, value, mid + 1, hi)) \
        .otherwise(_count_below(bounds, value, lo, mid))


def _weight(weight: str | None) -> Column:
    return F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")


def score_groups(df: DataFrame, group_cols: list[str], label: str,
                 score: str, weight: str | None = None) -> DataFrame:
    """One row per (group, distinct score): ``_s``, positives ``_p`` and negatives ``_q``.

    Rows whose label or score is null are left out.  With ``weight``, each
    row stands for that many rows.
    """
    w = _weight(weight)
    zero = F.lit(0).cast("long")
    return (df.where(F.col(label).isNotNull() & F.col(score).isNotNull())
            .groupBy(*group_cols, F.col(score).alias("_s"))
            .agg(F.sum(F.when(F.col(label) == 1, w).otherwise(zero)).alias("_p"),
                 F.sum(F.when(F.col(label) == 0, w).otherwise(zero)).alias("_q")))


def score_buckets(df: DataFrame, group_cols: list[str], label: str, score: str,
                  buckets: int = DEFAULT_SCORE_BUCKETS, accuracy: int = 10000,
                  weight: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Distinct scores cut into per-group quantile buckets, with each bucket's start.

    Returns (points: group, ``_s``, ``_p``, ``_q``, bucket ``_k``;
    starts: group, ``_k``, positives ``_p0`` and negatives ``_q0`` in all
    higher buckets, bucket totals ``_bp``/``_bq`` and group totals
    ``_tot_p``/``_tot_q``).  Higher ``_k`` holds higher scores; equal scores
    share a bucket.  ``starts`` has at most groups x buckets rows.
    """
    g = list(group_cols)
    points = score_groups(df, g, label, score, weight)
    n_bounds = buckets - 1
    probs = [(i + 1) / buckets for i in range(n_bounds)]
    bounds = points.groupBy(*g).agg(
        F.percentile_approx("_s", probs, accuracy).alias("_bounds"))
    bucketed = points.join(bounds, g) \
        .withColumn("_k", _count_below(F.col("_bounds"), F.col("_s"), 0, n_bounds)) \
        .drop("_bounds")
    totals = bucketed.groupBy(*g, "_k").agg(F.sum("_p").alias("_bp"),
                                            F.sum("_q").alias("_bq"))
    return bucketed, _bucket_starts(totals, g)


def _bucket_starts(totals: DataFrame, g: list[str]) -> DataFrame:
    """Each bucket's start from bucket totals ``_bp`` and ``_bq``; see ``score_buckets``."""
    higher = Window.partitionBy(*g).orderBy(F.col("_k").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    return totals.select(
        *g, "_k", "_bp", "_bq",
        F.coalesce(F.sum("_bp").over(higher), F.lit(0)).alias("_p0"),
        F.coalesce(F.sum("_bq").over(higher), F.lit(0)).alias("_q0"),
        F.sum("_bp").over(whole).alias("_tot_p"),
        F.sum("_bq").over(whole).alias("_tot_q"))


def score_ranges(df: DataFrame, group_cols: list[str], label: str, score: str,
                 buckets: int | None = None, weight: str | None = None) -> DataFrame:
    """``score_groups`` with the range of scores ``_k`` that each row falls in.

    The distinct (group, score) pairs are range-partitioned, so ranges hold
    about equal numbers of them.  Their number follows from the data's size, as
    that of other shuffled partitions does, unless ``buckets`` is given.  The
    rows are stored, which fixes the ranges.
    """
    checkpoint_root(df.sparkSession)
    keys = [*group_cols, "_s"]
    points = score_groups(df, group_cols, label, score, weight)
    ranged = points.repartitionByRange(*keys) if buckets is None else \
        points.repartitionByRange(buckets, *keys)
    return ranged.withColumn("_k", F.spark_partition_id()).checkpoint()


def running_counts(df: DataFrame, group_cols: list[str], label: str, score: str,
                   buckets: int | None = None, weight: str | None = None) -> DataFrame:
    """Per (group, distinct score), highest first: counts and running counts.

    Columns: group, ``_s``, ``_p``/``_q`` (positives/negatives at the score),
    ``_cp``/``_cq`` (running sums through the score, as doubles) and
    ``_tot_p``/``_tot_q`` (group totals).  Running sums are taken inside
    ranges of scores and offset by the range's start, so no task sees a whole
    group.
    """
    g = list(group_cols)
    ranged = score_ranges(df, g, label, score, buckets, weight)
    totals = ranged.groupBy(*g, "_k").agg(F.sum("_p").alias("_bp"), F.sum("_q").alias("_bq"))
    starts = _bucket_starts(totals, g).drop("_bp", "_bq")
    running = Window.partitionBy(*g, "_k").orderBy(F.col("_s").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = ranged.select(*g, "_k", "_s", "_p", "_q",
                           F.sum("_p").over(running).alias("_rp"),
                           F.sum("_q").over(running).alias("_rq"))
    return (within.join(starts, g + ["_k"])
            .select(*g, "_s", "_p", "_q",
                    (F.col("_p0") + F.col("_rp")).cast("double").alias("_cp"),
                    (F.col("_q0") + F.col("_rq")).cast("double").alias("_cq"),
                    "_tot_p", "_tot_q"))


def lift_by_decile(df: DataFrame, group_cols: list[str], label: str = "label",
                   score: str = "score", deciles: int = 10,
                   weight: str | None = None) -> DataFrame:
    """Rows, positives and lift per score decile, highest scores first.

    A score's decile is ``floor(deciles * rows scoring strictly higher / n)``,
    so tied scores share a decile and deciles hold about ``n / deciles`` rows.
    ``lift`` is the decile's positive share over the group's; ``capture`` is
    the share of all positives found in this and the higher deciles.
    """
    g = list(group_cols)
    steps = running_counts(df, g, label, score, weight=weight)
    n = F.col("_tot_p") + F.col("_tot_q")
    above = F.col("_cp") + F.col("_cq") - F.col("_p") - F.col("_q")
    decile = F.least(F.floor(F.try_divide(F.lit(deciles) * above, n)),
                     F.lit(deciles - 1)).cast("int")
    per = steps.groupBy(*g, decile.alias("decile")).agg(
        F.sum(F.col("_p") + F.col("_q")).alias("n"), F.sum("_p").alias("positives"),
        F.first("_tot_p").alias("_tot_p"), F.first("_tot_q").alias("_tot_q"))
    upto = Window.partitionBy(*g).orderBy("decile").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rate = F.try_divide(F.col("positives").cast("double"), F.col("n"))
    base = F.try_divide(F.col("_tot_p").cast("double"), F.col("_tot_p") + F.col("_tot_q"))
    return per.select(
        *g, "decile", F.col("n").cast("long").alias("n"),
        F.col("positives").cast("long").alias("positives"),
        rate.alias("positive_rate"), F.try_divide(rate, base).alias("lift"),
        F.try_divide(F.sum("positives").over(upto).cast("double"), F.col("_tot_p"))
        .alias("capture"))


def efficiency_at_background(df: DataFrame, group_cols: list[str], label: str = "label",
                             score: str = "score", targets: tuple[float, ...] = (0.01, 0.1),
                             weight: str | None = None) -> DataFrame:
    """True positive rate at fixed false positive rates, per group and target.

    For each target rate f the threshold is the lowest score whose false
    positive rate (negatives scoring at or above it, over all negatives) is
    at most f; the reported ``tpr`` is the largest reachable at that rate.
    With no such threshold ``tpr`` and ``fpr`` are 0 and ``threshold`` null;
    a group without positives or negatives gives nulls.
    """
    g = list(group_cols)
    steps = running_counts(df, g, label, score, weight=weight).select(
        *g, "_s", "_tot_p", "_tot_q",
        F.try_divide(F.col("_cp"), F.col("_tot_p")).alias("_tpr"),
        F.try_divide(F.col("_cq"), F.col("_tot_q")).alias("_fpr"))
    wanted = steps.withColumn("target_fpr", F.explode(F.array(*[F.lit(float(t))
                                                                for t in targets])))
    best = (wanted.where(F.col("_fpr") <= F.col("target_fpr"))
            .groupBy(*g, "target_fpr")
            .agg(F.min("_s").alias("threshold"), F.max("_tpr").alias("_best_tpr"),
                 F.max("_fpr").alias("_best_fpr")))
    totals = wanted.groupBy(*g, "target_fpr").agg(F.first("_tot_p").alias("_P"),
                                                  F.first("_tot_q").alias("_N"))
    defined = (F.col("_P") > 0) & (F.col("_N") > 0)
    return totals.join(best, g + ["target_fpr"], "left").select(
        *g, "target_fpr",
        F.when(defined, F.coalesce("_best_tpr", F.lit(0.0))).alias("tpr"),
        F.when(defined, F.coalesce("_best_fpr", F.lit(0.0))).alias("fpr"),
        F.when(defined, F.col("threshold")).alias("threshold"))


def rank_areas(df: DataFrame, group_cols: list[str], label: str = "label",
               score: str = "score", buckets: int | None = None,
               weight: str | None = None) -> DataFrame:
    """Exact rank areas per group, tied scores grouped together.

    Groups of equal score are visited highest first.  With ``p``/``q`` a
    group's positives/negatives, ``cp``/``cq`` their running sums through the
    group, ``P``/``N`` the totals and ``prec = cp / (cp + cq)``:

    * ``auc_roc = sum q * (cp - p / 2) / (P * N)`` (ties count one half)
    * ``auc_pr = sum (p / P) * (prec + previous prec) / 2`` (trapezoid; the
      first group's previous precision is its own)
    * ``average_precision = sum (p / P) * prec`` (step area)

    Returns the group columns, ``positives`` (P), ``negatives`` (N) and the
    three areas, each null when its denominator is zero.  With ``weight``,
    each input row stands for that many rows.
    """
    if not group_cols:
        return rank_areas(df.withColumn("_all", F.lit(0)), ["_all"], label, score,
                          buckets, weight).drop("_all")
    g = list(group_cols)
    steps = running_counts(df, g, label, score, buckets, weight)
    prec = F.try_divide(F.col("_cp"), F.col("_cp") + F.col("_cq"))
    prev_cp = F.col("_cp") - F.col("_p")
    prev_cq = F.col("_cq") - F.col("_q")
    prev_prec = F.when(prev_cp + prev_cq > 0,
                       F.try_divide(prev_cp, prev_cp + prev_cq)).otherwise(prec)
    sums = steps.groupBy(*g).agg(
        F.first("_tot_p").alias("positives"),
        F.first("_tot_q").alias("negatives"),
        F.sum(F.col("_q") * (F.col("_cp") - F.col("_p") / 2.0)).alias("_roc"),
        F.sum(F.col("_p") * (prec + prev_prec) / 2.0).alias("_pr"),
        F.sum(F.col("_p") * prec).alias("_ap"))
    P = F.col("positives").cast("double")
    N = F.col("negatives").cast("double")
    return sums.select(
        *g, F.col("positives").cast("long").alias("positives"),
        F.col("negatives").cast("long").alias("negatives"),
        F.when((P > 0) & (N > 0), F.col("_roc") / (P * N)).alias("auc_roc"),
        F.when(P > 0, F.col("_pr") / P).alias("auc_pr"),
        F.when(P > 0, F.col("_ap") / P).alias("average_precision"))


def roc_curve_points(df: DataFrame, group_cols: list[str], label: str = "label",
                     score: str = "score", buckets: int = DEFAULT_SCORE_BUCKETS,
                     weight: str | None = None) -> DataFrame:
    """A down-sampled ROC curve per group: one point per score bucket, plus the origin.

    Each point is exact for its threshold: ``threshold`` is the lowest score
    of its bucket, and ``tpr``/``fpr`` are the shares of positives/negatives
    scoring at or above it.  Buckets hold about equal numbers of distinct
    scores, so a group yields at most ``buckets + 1`` points.
    """
    g = list(group_cols)
    bucketed, starts = score_buckets(df, g, label, score, buckets, weight=weight)
    lowest = bucketed.groupBy(*g, "_k").agg(F.min("_s").alias("threshold"))
    P = F.col("_tot_p").cast("double")
    N = F.col("_tot_q").cast("double")
    points = starts.join(lowest, g + ["_k"]).select(
        *g, "threshold",
        F.try_divide(F.col("_p0") + F.col("_bp"), P).alias("tpr"),
        F.try_divide(F.col("_q0") + F.col("_bq"), N).alias("fpr"))
    origin = starts.groupBy(*g).agg(F.lit(None).cast("double").alias("threshold"),
                                    F.lit(0.0).alias("tpr"), F.lit(0.0).alias("fpr"))
    return points.unionByName(origin).where(F.col("tpr").isNotNull() & F.col("fpr").isNotNull())


def confusion_counts(df: DataFrame, group_cols: list[str], label: str = "label",
                     prediction: str = "prediction", weight: str | None = None) -> DataFrame:
    """Long-form counts: one row per non-empty (group, y, yhat) cell.

    ``y`` and ``yhat`` are the label and prediction cast to int (fraction
    dropped); rows with a null label or prediction are left out.
    """
    return (df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
            .groupBy(*group_cols,
                     F.col(label).cast("int").alias("y"),
                     F.col(prediction).cast("int").alias("yhat"))
            .agg(F.sum(_weight(weight)).alias("count")))


def cell_aggregates(label: str = "label", prediction: str = "prediction",
                    weight: str | None = None) -> list[Column]:
    """Aggregates tn, fp, fn, tp over rows (each standing for ``weight`` rows)."""
    y, yhat, w = F.col(label), F.col(prediction), _weight(weight)
    zero = F.lit(0).cast("long")

    def cell(cond: Column, name: str) -> Column:
        return F.sum(F.when(cond, w).otherwise(zero)).alias(name)

    return [cell((y == 0) & (yhat == 0), "tn"), cell((y == 0) & (yhat == 1), "fp"),
            cell((y == 1) & (yhat == 0), "fn"), cell((y == 1) & (yhat == 1), "tp")]


def confusion_cells(df: DataFrame, group_cols: list[str], label: str = "label",
                    prediction: str = "prediction", weight: str | None = None) -> DataFrame:
    """Dense two-by-two cells per group: tn, fp, fn, tp (zero when empty)."""
    return (df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
            .groupBy(*group_cols)
            .agg(*cell_aggregates(label, prediction, weight)))


def matrix_column() -> Column:
    """``[[tn, fp], [fn, tp]]`` as a nested array."""
    return F.array(F.array(F.col("tn"), F.col("fp")), F.array(F.col("fn"), F.col("tp")))


def matrix_text() -> Column:
    """``[[tn, fp], [fn, tp]]`` as text, one space after each comma."""
    return F.format_string("[[%d, %d], [%d, %d]]", F.col("tn"), F.col("fp"),
                           F.col("fn"), F.col("tp"))


def with_f1(cells: DataFrame, zero_value: float | None = 0.0) -> DataFrame:
    """Append ``f1_weighted`` and ``f1_class1`` computed from tn, fp, fn, tp."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return cells.withColumns({
        "f1_weighted": f1fn.f1_weighted(tn, fp, fn, tp, None),
        "f1_class1": f1fn.f1_class1(tn, fp, fn, tp, zero_value),
    })


def nested_counts(df: DataFrame, group_cols: list[str], label: str = "label",
                  prediction: str = "prediction", weight: str | None = None) -> DataFrame:
    """Per group, the non-empty cells as ``array<struct<y, yhat, count>>`` sorted by y, yhat."""
    counts = confusion_counts(df, group_cols, label, prediction, weight)
    return counts.groupBy(*group_cols).agg(
        F.array_sort(F.collect_list(F.struct("y", "yhat", "count")))
        .alias("confusion_matrix_counts"))


def score_table(df: DataFrame, group_cols: list[str], label: str = "label",
                score: str = "raw_margin", prediction: str = "prediction") -> DataFrame:
    """Rows counted per (group, score, label, prediction): the ``_w`` column.

    Every metric here can be computed from this table with ``weight="_w"``.
    It is usually far smaller than the scored rows (tree scores repeat), and
    computing it once lets several metrics share one pass over the input.
    """
    return df.groupBy(*group_cols, F.col(score).alias(score), F.col(label).alias(label),
                      F.col(prediction).alias(prediction)) \
        .agg(F.count(F.lit(1)).alias("_w"))


def evaluate(df: DataFrame, group_cols: list[str], label: str = "label",
             score: str = "raw_margin", prediction: str = "prediction",
             weight: str | None = None) -> DataFrame:
    """One metrics record per group: auc_roc, auc_pr, weighted f1 and nested counts.

    The areas are exact (see ``rank_areas``); the cell list per group has at
    most four entries.
    """
    if not group_cols:
        return evaluate(df.withColumn("_all", F.lit(0)), ["_all"], label, score,
                        prediction, weight).drop("_all")
    areas = rank_areas(df, group_cols, label, score, weight=weight) \
        .select(*group_cols, "auc_roc", "auc_pr")
    cells = with_f1(confusion_cells(df, group_cols, label, prediction, weight)) \
        .select(*group_cols, F.col("f1_weighted").alias("f1"))
    nested = nested_counts(df, group_cols, label, prediction, weight)
    return (areas.join(cells, group_cols, "full").join(nested, group_cols, "full")
            .select(*group_cols, "auc_roc", "auc_pr", "f1", "confusion_matrix_counts"))
