"""From raw documents to token ids, in five stages that each work on what the last one kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarkflow.llm import byte_bpe, line_dedup, quality_rules, queries, simhash, source_mixing
from quarkflow.llm.row_keys import key_of
from quarkflow.session import scratch_dir
from quarkflow.tables import read_table


def packed(docs: DataFrame, *columns: str) -> DataFrame:
    """``key``, ``row`` with all columns of ``docs``, and the named ones; results of a stage cannot overwrite what is in ``row``."""
    return docs.select(key_of("doc_id", "text").alias("key"), F.struct(*docs.columns).alias("row"), *columns)


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed tests and the rules learned from labelled ones."""
    rules = quality_rules.fit_rules(docs.select("doc_id", "text"), read_table(spark, sf_dir, "labels"))
    return quality_rules.judge_quality(packed(docs, "doc_id", "text"), rules).where("kept").select("row.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without lines that many sources carry, and their new lengths."""
    return line_dedup.drop_boilerplate_lines(docs, "source").withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, in one row.

    Documents without an id are compared like others and give way to those with one.
    Of rows that share an id, the one whose text has the smallest hash stands for it.
    """
    keyed = packed(docs, "text").withColumn("text_hash", F.xxhash64("text"))
    first = keyed.groupBy("key").agg(F.min("text_hash").alias("text_hash"))
    single = keyed.join(first.hint("shuffle_hash"), ["key", "text_hash"], "left_semi").dropDuplicates(["key", "text_hash"])
    groups = simhash.simhash_groups(single, "key")
    kept = groups.where("kept").select("key")
    return single.join(kept.hint("shuffle_hash"), "key", "left_semi").select("row.*")


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with flatter shares of sources, languages and topics; documents without an id are drawn by their text."""
    keyed = packed(docs, "text", "source", "lang")
    drawn = source_mixing.mix_sources(keyed, queries.MIX, "key").where("sampled").select("key")
    return keyed.join(drawn.hint("shuffle_hash"), "key", "left_semi").select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and whether decoding them gives the text back."""
    path = queries.tokenizer_path(queries.RANK_FILE)
    return (
        docs.select("doc_id", "source", "lang", "text", byte_bpe.encode_and_decode(F.col("text"), path).alias("t"))
        .select("doc_id", "source", "lang", "text", "t.*")
        .select("doc_id", "source", "lang", "ids", F.size("ids").cast("bigint").alias("n_tokens"),
                (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("restored"))
    )


STAGES = [
    ("quality rules", drop_poor_texts),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("source mix", balance_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each result is stored in the shared folder before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
