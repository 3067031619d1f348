"""The corpus jobs as users call them, over tables in a folder: every digest and count against plain versions."""

from __future__ import annotations

import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarkflow.llm import queries
from tests.llm.test_exact_dedup import folded
from tests.llm.test_quality_rules import plain_stats
from tests.llm.test_repeated_spans import plain_cut
from tests.llm.test_simhash import plain_components, plain_fingerprint


@pytest.fixture(scope="module")
def folder(docs, spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(r.doc_id, r.doc_id % 2) for r in docs.collect()], "doc_id bigint, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def by_id(rows, texts, columns):
    """The named columns of each document's only row."""
    found = {r.doc_id: tuple(r[c] for c in columns) for r in rows.select("doc_id", *columns).collect()}
    assert found.keys() == texts.keys() and rows.count() == len(texts)
    return found


def test_quality_verdicts(spark, folder, texts):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    for i, (*stats, failed, kept) in by_id(queries.quality_verdicts(spark, folder), texts, names).items():
        assert tuple(stats) == plain_stats(texts[i])
        assert failed == (stats[0] < 10 or 100 * stats[4] > 20 * stats[0])
        assert not (failed and kept)


def test_near_duplicate_groups(spark, folder, texts):
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    groups = plain_components(prints)
    assert by_id(queries.near_duplicate_groups(spark, folder), texts, ["fingerprint", "component_id"]) == {
        i: (f"{prints[i]:016x}", groups[i]) for i in texts}


def test_exact_duplicate_groups(spark, folder, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[folded(text)].append(i)
    wanted = {}
    for text, ids in groups.items():
        wanted |= {i: (max(ids), len(ids), i == max(ids), sha256(text.encode()).hexdigest()) for i in ids}
    assert by_id(queries.exact_duplicate_groups(spark, folder), texts, ["keep_id", "group_size", "kept", "text_sha256"]) == wanted


def test_token_file_contents(spark, folder, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    start, wanted = 0, {}
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        wanted[i] = start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert by_id(queries.token_file_contents(spark, folder), texts, ["start", "n_tokens", "ids_crc32"]) == wanted


def test_texts_without_repeats(spark, folder, texts):
    wanted = {
        i: (len((texts[i] or "").encode()), sum(b - a for a, b in spans), len(spans), sha256(kept).hexdigest())
        for i, (spans, kept) in plain_cut(texts, 100).items()}
    assert by_id(queries.texts_without_repeats(spark, folder), texts, ["n_bytes", "n_removed", "n_spans", "kept_sha256"]) == wanted


def test_placement_is_the_same_each_time(spark, folder, texts):
    placed = by_id(queries.shard_placement(spark, folder), texts, ["slot", "shard"])
    assert {shard for _, shard in placed.values()} <= set(queries.SHARDS)
    assert placed == by_id(queries.shard_placement(spark, folder), texts, ["slot", "shard"])
