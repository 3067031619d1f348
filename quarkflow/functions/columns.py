"""Row-level column functions: label casts, score extraction, thresholds, run tags."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cast_label(df: DataFrame, label: str = "label", to: str = "double",
               alias: str | None = None) -> DataFrame:
    """Cast the label column to ``int`` (fraction dropped toward zero) or ``double``."""
    return df.withColumn(alias or label, F.col(label).cast(to))


def vector_element(vec: Column | str, index: int) -> Column:
    """Element ``index`` of an ML vector column, as a double (JVM-side)."""
    vec_col = F.col(vec) if isinstance(vec, str) else vec
    return vector_to_array(vec_col)[index]


def positive_score(scored: DataFrame, col: str = "probability",
                   out: str = "score") -> DataFrame:
    """Class-1 probability of a two-class probability vector as a plain column."""
    return scored.withColumn(out, vector_element(col, 1))


def threshold_predict(df: DataFrame, score: str, threshold: float = 0.5,
                      out: str = "predicted") -> DataFrame:
    """Predict 1 when ``score >= threshold``; a score at the threshold predicts 1."""
    return df.withColumn(out, (F.col(score) >= F.lit(threshold)).cast("int"))


def stamp_run(df: DataFrame, run_id: str, **settings) -> DataFrame:
    """Append the run id and the run's settings as constant columns."""
    cols = {"run_id": F.lit(run_id)}
    cols.update({k: F.lit(v) for k, v in settings.items()})
    return df.withColumns(cols)


def counts_to_json(cells: Column | str) -> Column:
    """Compact JSON text of (y, yhat, count) cells, sorted by y then yhat.

    ``[{"y":0,"yhat":0,"count":12},...]``; null stays null and an empty list
    becomes ``[]``.
    """
    cells_col = F.col(cells) if isinstance(cells, str) else cells
    ordered = F.array_sort(cells_col)
    return F.when(cells_col.isNull(), F.lit(None).cast("string")).otherwise(
        F.to_json(ordered))
