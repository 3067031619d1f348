"""Samples, train/test splits and cross-validation folds.

Two families are offered.  Keyed operators derive every decision from a
uniform draw of the row key (see ``quarkflow.functions.draws``), so results
are identical under any partitioning and can be re-derived by another engine.
Native operators call Spark's own seeded samplers, which are cheaper but move
with the partitioning of the input.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarkflow.functions.draws import FOLD, SAMPLE, SAMPLE_N, SPLIT, STRATIFY, keyed_uniform
from quarkflow.operators.ranking import rank_by_draw


def with_draw(df: DataFrame, key: str, purpose: str, seed: int = 42,
              out: str | None = None) -> DataFrame:
    """Append the keyed uniform draw for ``purpose`` as column ``out`` (default ``u_<purpose>``)."""
    return df.withColumn(out or f"u_{purpose}", keyed_uniform(key, purpose, seed))


def sample_fraction(df: DataFrame, fraction: float, key: str, seed: int = 42,
                    purpose: str = SAMPLE, keep_draw: bool = False) -> DataFrame:
    """Rows whose keyed draw is below ``fraction``; a smaller fraction gives a subset."""
    u = keyed_uniform(key, purpose, seed)
    if keep_draw:
        return df.withColumn(f"u_{purpose}", u).where(F.col(f"u_{purpose}") < fraction)
    return df.where(u < F.lit(fraction))


def sample_fraction_native(df: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Spark's seeded Bernoulli sample without replacement."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def sample_exact_n(df: DataFrame, n: int, key: str, seed: int = 42,
                   purpose: str = SAMPLE_N, rank_col: str = "rank") -> DataFrame:
    """The ``min(n, rows)`` rows with the smallest keyed draw, ties by key, ranked 1..n.

    Distributed top-n: rows are cut into draw buckets and only buckets that
    start before rank ``n`` are sorted, each in its own task.
    """
    u_col = f"u_{purpose}"
    drawn = df.withColumn(u_col, keyed_uniform(key, purpose, seed))
    return rank_by_draw(drawn, u_col, [key], out=rank_col, limit=n)


def random_split(df: DataFrame, weights: tuple[float, ...], key: str, seed: int = 42,
                 purpose: str = SPLIT, names: tuple[str, ...] = ("train", "test"),
                 out: str = "split") -> DataFrame:
    """Tag each row with the split whose range of the keyed draw holds it.

    Weights are normalised; split i takes draws in [w_0+..+w_{i-1}, w_0+..+w_i).
    """
    if len(weights) != len(names):
        raise ValueError("one name per weight is required")
    total = float(sum(weights))
    u = keyed_uniform(key, purpose, seed)
    expr = None
    edge = 0.0
    for i, (w, name) in enumerate(zip(weights, names)):
        edge += w / total
        if i == len(weights) - 1:
            expr = F.lit(name) if expr is None else expr.otherwise(F.lit(name))
        else:
            cond = u < F.lit(edge)
            expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn(out, expr)


def train_test(df: DataFrame, key: str, train_fraction: float = 0.8, seed: int = 42,
               purpose: str = SPLIT) -> tuple[DataFrame, DataFrame]:
    """(train, test): train where the keyed split draw is below ``train_fraction``."""
    u = keyed_uniform(key, purpose, seed)
    return df.where(u < F.lit(train_fraction)), df.where(u >= F.lit(train_fraction))


def random_split_native(df: DataFrame, weights: tuple[float, ...] = (0.8, 0.2),
                        seed: int = 42) -> list[DataFrame]:
    """Spark's seeded random split: disjoint and exhaustive, sizes approximate."""
    return df.randomSplit(list(weights), seed)


def kfold_assign(df: DataFrame, k: int, key: str, seed: int = 42,
                 purpose: str = FOLD, out: str = "fold") -> DataFrame:
    """Fold ``floor(k * u)`` in 0..k-1 for each row, unstratified."""
    return df.withColumn(out, F.floor(keyed_uniform(key, purpose, seed) * k).cast("int"))


def stratified_quotas(df: DataFrame, label: str, test_size: float) -> DataFrame:
    """Test rows per class for an exact-size stratified split.

    The test set has ``ceil(test_size * n)`` rows.  Class c gets the floor of
    its proportional share; the leftover rows go one each to the classes with
    the largest fractional parts, ties to the lower label.  Shares are compared
    as exact integer remainders, so no rounding error can move a row.  The
    result holds one row per class.
    """
    ratio = Fraction(str(test_size)).limit_denominator(10 ** 9)
    num, den = ratio.numerator, ratio.denominator
    wide = "decimal(38,0)"
    counts = df.groupBy(label).agg(F.count(F.lit(1)).cast(wide).alias("_n_c"))
    everything = Window.partitionBy()
    total = F.sum("_n_c").over(everything)
    test_total = F.floor((total * num + (den - 1)) / den)
    share_num = test_total * F.col("_n_c")
    with_share = (counts.withColumn("_n", total)
                  .withColumn("_floor", F.floor(share_num / F.col("_n")))
                  .withColumn("_rem", share_num - F.col("_floor") * F.col("_n"))
                  .withColumn("_left", test_total - F.sum("_floor").over(everything)))
    order = Window.partitionBy().orderBy(F.col("_rem").desc(), F.col(label).asc())
    return (with_share.withColumn("_pos", F.row_number().over(order))
            .select(label, (F.col("_floor") + (F.col("_pos") <= F.col("_left")).cast("int"))
                    .cast("long").alias("_quota")))


def stratified_split(df: DataFrame, label: str, key: str, test_size: float = 0.2,
                     seed: int = 42, purpose: str = STRATIFY,
                     out: str = "split") -> DataFrame:
    """Exact-size train/test split keeping each class's share.

    Within each class the test rows are those with the smallest keyed draw,
    ties by key; ranks come from draw buckets, so a large class is ranked in
    many tasks, not one.
    """
    u_col = f"_u_{purpose}"
    drawn = df.withColumn(u_col, keyed_uniform(key, purpose, seed))
    ranked = rank_by_draw(drawn, u_col, [key], groups=[label], out="_rank_in_class")
    quotas = stratified_quotas(df, label, test_size)
    return (ranked.join(F.broadcast(quotas), on=label, how="left")
            .withColumn(out, F.when(F.col("_rank_in_class") <= F.col("_quota"), F.lit("test"))
                        .otherwise(F.lit("train")))
            .drop(u_col, "_rank_in_class", "_quota"))
