"""Feature stages: packing columns into one vector and scaling it.

Both are ML pipeline stages, so they are fitted on training rows only and
applied unchanged to held-out rows.
"""

from __future__ import annotations

from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RAW_VECTOR = "features_vec"
SCALED_VECTOR = "features"


def assemble_features(columns: list[str], out: str = RAW_VECTOR,
                      handle_invalid: str = "error") -> VectorAssembler:
    """Pack numeric columns into one vector, in order.

    ``handle_invalid``: ``error`` fails on a null or NaN value, ``skip`` drops
    the row, ``keep`` passes NaN through.
    """
    return VectorAssembler(inputCols=list(columns), outputCol=out,
                           handleInvalid=handle_invalid)


def scale_features(inp: str = RAW_VECTOR, out: str = SCALED_VECTOR,
                   with_std: bool = True, with_mean: bool = False) -> StandardScaler:
    """Divide each feature by its sample standard deviation; no centring by default.

    A constant feature (standard deviation 0) scales to 0.
    """
    return StandardScaler(inputCol=inp, outputCol=out, withStd=with_std, withMean=with_mean)


def scale_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: position, count, mean, sample stddev and the scaling factor 1/stddev.

    The factor is 0 for a constant column, as the scaler uses it.  One pass
    computes every column; the wide row is unpivoted to one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(columns):
        aggs += [F.mean(c).alias(f"_mean{i}"), F.stddev_samp(c).alias(f"_sd{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(i + 1).alias("position"),
                 F.col(f"_mean{i}").alias("mean"),
                 F.when(F.col("_n") >= 2, F.col(f"_sd{i}")).alias("stddev"))
        for i, c in enumerate(columns)])
    return (wide.select(F.col("_n").alias("n"), F.inline(rows))
            .select("feature", F.col("position").cast("int"), F.col("n").cast("long"),
                    "mean", "stddev",
                    F.when(F.col("stddev") == 0, F.lit(0.0))
                    .otherwise(1.0 / F.col("stddev")).alias("factor")))
