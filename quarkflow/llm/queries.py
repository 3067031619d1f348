"""Corpus jobs over the tables ``documents`` and ``labels`` in a folder.

Each takes ``(spark, tables_dir)`` and returns one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarkflow.llm import (
    byte_bpe, exact_dedup, lexical_search, license_scan, line_dedup, minhash, quality_rules, repeated_spans, sharding, simhash, source_mixing, token_files,
)
from quarkflow.session import scratch_dir
from quarkflow.tables import read_table

#: Exponents that flatten each marginal: large sources, languages and topics give way to small ones.
MIX = {"source": 0.7, "lang": 0.7, "topic": 0.9}
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))
RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_path(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are worth keeping, by rules learned from the quality labels."""
    docs = read_table(spark, tables_dir, "documents")
    rules = quality_rules.fit_rules(docs, read_table(spark, tables_dir, "labels"))
    return quality_rules.judge_quality(docs, rules).select("doc_id", "quality_stats.*", "base_failed", "kept")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics have flatter shares of the tokens."""
    return source_mixing.mix_sources(read_table(spark, tables_dir, "documents"), MIX)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in few bits."""
    groups = simhash.simhash_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def shard_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard that each document belongs on."""
    return sharding.place_on_shards(read_table(spark, tables_dir, "documents"), SHARDS).select("doc_id", "slot", "shard")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every text; digests of ids and bytes show that nothing is lost."""
    path = tokenizer_path(RANK_FILE)
    docs = read_table(spark, tables_dir, "documents")
    return (
        docs.select("doc_id", byte_bpe.encode_and_decode(F.col("text"), path).alias("t")).select("doc_id", "t.*")
        .select(
            "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
            F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
    )


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all token ids to indexed files and look every document up in them again."""
    docs = read_table(spark, tables_dir, "documents")
    files = token_files.write_token_files(docs, scratch_dir(spark, "token-files"), tokenizer_path(TOKENIZER_FILE), end_id=2)
    return token_files.read_token_files(files, docs).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal texts; the latest of each stays."""
    groups = exact_dedup.exact_groups(read_table(spark, tables_dir, "documents"), keep="largest")
    return groups.withColumn("text_sha256", F.lower(F.hex("text_sha256")))


def texts_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that many sources carry."""
    return line_dedup.drop_boilerplate_lines(read_table(spark, tables_dir, "documents"), "source")


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier passages of 100 bytes or more, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents")
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["end"] - span["start"])
    return repeated_spans.drop_repeated_spans(docs).select(
        "doc_id", (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", license_scan.scan_licences(F.col("text")).alias("found")).select("doc_id", "found.*")


def similar_shingle_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their word shingles; the first of each stays."""
    return minhash.minhash_groups(read_table(spark, tables_dir, "documents"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that rank highest for each benchmark item."""
    docs, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return lexical_search.rank_documents(docs, items, "item_id")
