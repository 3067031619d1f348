"""Whole distributions of many columns at once: running counts, shifts between periods and rank correlations.

A column's values are counted and ordered in ranges that many tasks share, so
none of them sees a whole column.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarkflow.session import checkpoint_root, persist_result


def long_values(rows: DataFrame, keep: list[str], columns: list[str]) -> DataFrame:
    """One row per row and column: ``keep``, ``feature`` (the column's name) and ``value``; no nulls or NaNs."""
    pairs = F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in columns))
    return rows.select(*keep, F.inline(pairs)).where(F.col("value").isNotNull() & ~F.isnan("value"))


def running_totals(rows: DataFrame, group_cols: list[str], order_col: str, counts: list[str]) -> DataFrame:
    """``rows`` with ``<count>_upto``, its sum over the group up to the row, and ``<count>_all``, over the group.

    Takes one row per group and ``order_col``.  Rows are range-partitioned, sums are
    taken within each range, and a small table of range totals supplies the rest.
    """
    checkpoint_root(rows.sparkSession)
    g = list(group_cols)
    ranged = rows.repartitionByRange(*g, order_col).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*g).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    totals = ranged.groupBy(*g, "_range").agg(*(F.sum(c).alias(f"_{c}") for c in counts)).select(
        *g, "_range", *(F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in counts),
        *(F.sum(f"_{c}").over(whole).alias(f"{c}_all") for c in counts))
    within = Window.partitionBy(*g, "_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.select("*", *(F.sum(c).over(within).alias(f"{c}_upto") for c in counts)).join(totals, [*g, "_range"])
    return summed.select(
        *rows.columns, *((F.col(f"{c}_upto") + F.col(f"_{c}")).alias(f"{c}_upto") for c in counts), *(f"{c}_all" for c in counts))


def distribution_shifts(values: DataFrame, period: str, limit: float = 1.628) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov test of each period's values against all earlier ones.

    ``values`` has ``feature``, ``value`` and the column ``period``.  One row per
    period and feature with values on both sides: ``n_before``, ``n``, ``distance`` and
    ``shifted``, true beyond ``limit`` (1.628 is the 1 % level) times the standard error.
    Each period takes a column of counts, so there should be hundreds of them at most.
    """
    periods = [r[0] for r in values.select(period).distinct().orderBy(period).collect()]
    if len(periods) < 2:
        periods = periods * 2 or [None, None]  # nothing precedes the first period, so no row comes out
    upto = [f"_t{i}" for i in range(len(periods))]
    counted = values.groupBy("feature", "value").agg(
        *(F.count_if(F.col(period) <= F.lit(p)).alias(t) for t, p in zip(upto, periods)))

    def share(part: Column, whole: Column) -> Column:
        return F.try_divide(part.cast("double"), whole)

    def sides(old: str, new: str, suffix: str) -> tuple[Column, Column]:
        return F.col(old + suffix), F.col(new + suffix) - F.col(old + suffix)

    gaps = []
    for i, (old, new) in enumerate(zip(upto, upto[1:])):
        (before, now), (all_before, all_now) = sides(old, new, "_upto"), sides(old, new, "_all")
        gaps += [F.max(F.abs(share(now, all_now) - share(before, all_before))).alias(f"_gap{i}"),
                 F.first(all_before).alias(f"_before{i}"), F.first(all_now).alias(f"_now{i}")]
    widest = running_totals(counted, ["feature"], "value", upto).groupBy("feature").agg(*gaps)
    error = F.sqrt((F.col("n_before") + F.col("n")) / (F.col("n_before").cast("double") * F.col("n")))
    return widest.select("feature", F.inline(F.array(*(
        F.struct(F.lit(p).alias(period), F.col(f"_before{i}").alias("n_before"), F.col(f"_now{i}").alias("n"),
                 F.col(f"_gap{i}").alias("distance")) for i, p in enumerate(periods[1:]))))) \
        .where("n_before > 0 and n > 0") \
        .select(period, "feature", "n_before", "n", "distance", (F.col("distance") > limit * error).alias("shifted"))


def centred_ranks(rows: DataFrame, key: str, label: str, columns: list[str]) -> DataFrame:
    """Per row two arrays in the order of ``columns``: ``overall`` and ``in_class``, its ranks among all rows and those of its label.

    A rank is the mean position of equal values, less the mean of all positions and
    divided by the number of rows, so a column that does not vary has zeros only.
    Labels are 0 or 1, keys are unique and values are real numbers.
    """
    values = long_values(rows, [key, label], columns).withColumn("value", F.col("value") + F.lit(0.0))
    counted = values.groupBy("feature", "value").agg(
        F.count_if(F.col(label) == 0).alias("_n0"), F.count_if(F.col(label) == 1).alias("_n1"))

    def rank(n: Column, upto: Column, whole: Column) -> Column:
        return F.try_divide(2 * upto - n - whole, 2.0 * whole)

    def of(suffix: str) -> tuple[Column, Column]:
        return F.col(f"_n0{suffix}"), F.col(f"_n1{suffix}")

    parts = list(zip(of(""), of("_upto"), of("_all")))
    both = [zero + one for zero, one in (of(""), of("_upto"), of("_all"))]
    places = running_totals(counted, ["feature"], "value", ["_n0", "_n1"]).select(
        "feature", "value", rank(*both).alias("_overall"), rank(*parts[0]).alias("_in0"), rank(*parts[1]).alias("_in1"))
    position = F.array_position(F.array(*map(F.lit, columns)), F.col("feature"))
    ranked = values.join(places, ["feature", "value"]).groupBy(key, label).agg(F.array_sort(F.collect_list(F.struct(
        position.alias("at"), F.col("_overall").alias("overall"),
        F.when(F.col(label) == 1, F.col("_in1")).otherwise(F.col("_in0")).alias("in_class")))).alias("_ranks"))
    return ranked.select(key, label, F.col("_ranks.overall").alias("overall"), F.col("_ranks.in_class").alias("in_class"))


def rank_correlations(rows: DataFrame, key: str, label: str, columns: list[str]) -> DataFrame:
    """Spearman correlation of every two columns over all rows and within each class; null if one does not vary.

    Columns: ``feature_a``, ``feature_b`` (later in ``columns``), ``correlation``,
    ``within_signal`` (label 1) and ``within_background`` (label 0).
    """
    spark = rows.sparkSession
    ranks = persist_result(centred_ranks(rows, key, label, columns))

    def matrix(part: DataFrame, ranked: str):
        if len(part.take(2)) < 2:
            return None
        return Correlation.corr(part.select(array_to_vector(ranked).alias("ranks")), "ranks").first()[0].toArray()

    found = [matrix(ranks, "overall"), *(matrix(ranks.where(F.col(label) == y), "in_class") for y in (1, 0))]

    def cell(m, i: int, j: int) -> float | None:
        return None if m is None or m[i, j] != m[i, j] else max(-1.0, min(1.0, float(m[i, j])))

    pairs = [(a, b, *(cell(m, i, j) for m in found)) for i, a in enumerate(columns) for j, b in enumerate(columns) if i < j]
    return spark.createDataFrame(
        pairs, "feature_a string, feature_b string, correlation double, within_signal double, within_background double")
