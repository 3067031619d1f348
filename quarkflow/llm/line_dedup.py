"""Remove boilerplate lines: lines that many different sites carry.

A HyperLogLog sketch per line estimates on how many sites it occurs; sketches
merge in the aggregation, so a line on a million pages costs no more than a rare
one.  Lines whose estimate is too near the threshold to trust are counted
exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarkflow.llm.row_keys import key_of
from quarkflow.session import checkpoint_root


def line_keys(text: Column) -> Column:
    """A 64-bit key for every line, in order; null for empty lines and lines of spaces."""
    return F.transform(
        F.split(text, "\n"),
        lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line))))


def boilerplate_lines(
    docs: DataFrame, site_col: str, id_col: str = "doc_id", text_col: str = "text", min_sites: int = 10,
    sketch_bits: int = 12, margin: float = 0.1,
) -> DataFrame:
    """Keys of lines on at least ``min_sites`` distinct sites, with ``keeper``, the smallest id that has one.

    ``margin`` is the share of the threshold around it within which sites are
    counted exactly; the sketch's standard error is ``1.04 / 2 ** (sketch_bits / 2)``.
    Rows without a site count as one site of their own.
    """
    lines = docs.select(
        key_of(id_col, text_col).alias("id"), F.xxhash64(site_col).alias("site"),
        F.explode(F.array_distinct(line_keys(F.col(text_col)))).alias("line"),
    ).where("line is not null")
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("sites"), F.min("id").alias("keeper"))
    close = F.col("sites").between(min_sites * (1 - margin), min_sites * (1 + margin))
    counted = (
        lines.join(spread.where(close), "line").groupBy("line", "keeper")
        .agg(F.countDistinct("site").alias("sites")).where(F.col("sites") >= min_sites)
    )
    return spread.where(~close & (F.col("sites") >= min_sites)).select("line", "keeper").unionByName(
        counted.select("line", "keeper"))


def drop_boilerplate_lines(
    docs: DataFrame, site_col: str, id_col: str = "doc_id", text_col: str = "text", **limits: float,
) -> DataFrame:
    """``docs`` without boilerplate lines, each of which stays only in the document with the smallest id.

    So a text copied to many sites is not lost.  Documents without an id give way to
    those with one; rows that share the smallest id all keep the line.  Other lines, their order and
    blank lines stay as they are; null texts stay null, and a document may be
    left with an empty text.  ``limits`` go to :func:`boilerplate_lines`.
    """
    checkpoint_root(docs.sparkSession)
    # stored, so that the join below has a shuffle of its own and Spark can split a very common line
    found = boilerplate_lines(docs, site_col, id_col, text_col, **limits).checkpoint()
    marked = (
        docs.select(key_of(id_col, text_col).alias("id"), F.explode(F.array_distinct(line_keys(F.col(text_col)))).alias("line"))
        .join(found, "line").where("id != keeper").groupBy("id").agg(F.collect_set("line").alias("lines"))
    )
    text, drop = docs[text_col], marked["lines"]
    rest = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(drop, F.xxhash64(F.trim(line))))
    return docs.join(marked.hint("shuffle_hash"), key_of(docs[id_col], text) == marked["id"], "left").select(*(
        F.when(drop.isNull(), text).otherwise(F.array_join(rest, "\n")).alias(c) if c == text_col else docs[c]
        for c in docs.columns))
