"""CSV in (raw event files) and out (small reports)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarkflow.schema import RAW_COLUMNS


def text_schema(columns: list[str]) -> T.StructType:
    """All columns as nullable strings, the form in which CSV fields are first read."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def plain_number(text: Column) -> Column:
    """The number in a text, or null unless it is a plain ASCII decimal number.

    A cast alone also takes ``1.5d``, ``Infinity``, hexadecimal and padded numbers.
    """
    return F.when(F.translate(text, "0123456789+-.eE", "") == "", text.try_cast("double"))


def decimal(field: str) -> Column:
    """The number in a text field: NaN for ``NaN``, null for anything that is no plain number."""
    return F.when(F.col(field) == "NaN", F.lit(float("nan"))).otherwise(plain_number(F.col(field))).alias(field)


LINE_CLASSES = ("blank", "header", "wrong_width", "bad_label", "bad_feature", "good")


def line_class(line: Column, columns: list[str] = RAW_COLUMNS) -> Column:
    """The first of LINE_CLASSES that a raw CSV line belongs to."""
    fields = F.split(line, ",")
    label = plain_number(fields[0])
    return (
        F.when(F.translate(line, " \t", "") == "", "blank")
        .when(F.lower(line) == ",".join(columns).lower(), "header")
        .when(F.size(fields) != len(columns), "wrong_width")
        .when(label.isNull() | ~label.isin(0.0, 1.0), "bad_label")
        .when(F.exists(fields, lambda field: plain_number(field).isNull()), "bad_feature")
        .otherwise("good")
    )


def csv_scan_typed(spark: SparkSession, path: str, columns: list[str] = RAW_COLUMNS,
                   mode: str = "PERMISSIVE", name_filter: str | None = None,
                   recursive: bool = True) -> DataFrame:
    """Read headerless CSV (plain or gzip) under a declared all-double schema.

    Field i fills column i.  In the default tolerant mode a field that does
    not parse as a number is null, missing trailing fields are null, extra
    fields are dropped and blank lines give no row; a header line therefore
    reads as a row of nulls.  No schema is inferred.  A missing path is an
    error.  Compression is detected from the file extension.
    """
    reader = (spark.read.schema(text_schema(columns))
              .option("header", False)
              .option("mode", mode)
              .option("recursiveFileLookup", recursive))
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    return reader.csv(path).select(*map(decimal, columns))


def csv_report_write(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as exactly one CSV file with a header.

    Quotes inside a field are doubled (not backslash-escaped), so standard
    CSV readers read the file back unchanged.  The row order of ``df`` is
    kept, and so are leading and trailing spaces inside text fields.  Reports
    are small, so a single writing task is fine.
    """
    (df.coalesce(1).write.mode("overwrite")
     .option("header", True)
     .option("quote", '"')
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def csv_report_scan(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a report written by ``csv_report_write`` under its column types."""
    return (spark.read.schema(schema)
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))
