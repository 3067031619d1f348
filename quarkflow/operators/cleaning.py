"""Validation and de-duplication of labelled event rows.

A training row is valid when its label is 0 or 1 and every feature is a real
number (not null, not NaN).  An event may be delivered several times: exact
repeats, and re-processed versions with a higher ``reco_version``.  Only the
latest version of each event is used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarkflow.schema import EVENT_KEY, EVENT_VERSION, FEATURES, LABEL


def is_bad_value(col: str) -> Column:
    """True when a value is null or NaN."""
    return F.col(col).isNull() | F.isnan(F.col(col))


def bad_feature_count(features: list[str] = FEATURES) -> Column:
    """Number of features that are null or NaN, as an int."""
    return reduce(lambda a, b: a + b,
                  [is_bad_value(c).cast("int") for c in features])


def invalid_reason(label: str = LABEL, features: list[str] = FEATURES) -> Column:
    """First reason a row cannot be trained on, or null for a valid row.

    Order: null_label, bad_label (not 0 or 1), null_feature, nan_feature.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in features])
    any_nan = reduce(lambda a, b: a | b, [F.isnan(F.col(c)) for c in features])
    return (F.when(F.col(label).isNull(), F.lit("null_label"))
            .when(~F.col(label).isin(0.0, 1.0), F.lit("bad_label"))
            .when(any_null, F.lit("null_feature"))
            .when(any_nan, F.lit("nan_feature")))


def is_valid(label: str = LABEL, features: list[str] = FEATURES) -> Column:
    """True for rows with a 0/1 label and finite-or-infinite, non-NaN features."""
    return invalid_reason(label, features).isNull()


def latest_versions(df: DataFrame, key: str = EVENT_KEY,
                    version: str = EVENT_VERSION) -> DataFrame:
    """One row per key: the row with the highest version.

    Rows equal in (key, version) are copies, so any of them may stand for the
    group.  One shuffle on the key, which has no hot values (at most a few
    versions per event), then a sort within each partition.  Columns pass
    through unaliased, which keeps Catalyst's constraint inference small on
    wide rows.
    """
    newest = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (df.withColumn("_newest", F.row_number().over(newest))
            .where(F.col("_newest") == 1)
            .drop("_newest"))


def clean_events(df: DataFrame, key: str = EVENT_KEY, version: str = EVENT_VERSION,
                 label: str = LABEL, features: list[str] = FEATURES) -> DataFrame:
    """Latest version of each event, kept only when it is valid for training.

    Validity is settled before the shuffle on the key, so a caller that drops
    the features does not pay for moving them.
    """
    flagged = df.withColumn("_valid", is_valid(label, features))
    return latest_versions(flagged, key, version).where("_valid").drop("_valid")


def split_valid(df: DataFrame, label: str = LABEL,
                features: list[str] = FEATURES) -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, invalid rows with ``reason`` and ``bad_features``)."""
    tagged = df.withColumn("_reason", invalid_reason(label, features))
    valid = tagged.where(F.col("_reason").isNull()).drop("_reason")
    invalid = (tagged.where(F.col("_reason").isNotNull())
               .withColumnRenamed("_reason", "reason")
               .withColumn("bad_features", bad_feature_count(features)))
    return valid, invalid


def null_audit(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: rows, nulls, NaNs, valid values and their min and max.

    One pass over the table computes every column's counts; the wide result
    row is then unpivoted to one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        valid = F.col(c).isNotNull() & ~F.isnan(F.col(c))
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"_null{i}"),
            F.count_if(F.isnan(F.col(c))).alias(f"_nan{i}"),
            F.min(F.when(valid, F.col(c))).alias(f"_min{i}"),
            F.max(F.when(valid, F.col(c))).alias(f"_max{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.col(f"_null{i}").alias("n_null"),
                 F.col(f"_nan{i}").alias("n_nan"),
                 F.col(f"_min{i}").alias("min_value"),
                 F.col(f"_max{i}").alias("max_value"))
        for i, c in enumerate(columns)])
    return (wide.select(F.col("_rows").alias("n_rows"), F.inline(rows))
            .select("column_name", "n_rows", "n_null", "n_nan",
                    (F.col("n_rows") - F.col("n_null") - F.col("n_nan")).alias("n_valid"),
                    "min_value", "max_value"))
