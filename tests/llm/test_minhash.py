"""Shingle-set near-duplicates against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quarkflow.llm import minhash, queries


def plain_set(text: str | None) -> frozenset[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    size = min(5, len(words))
    return frozenset(zip(*(words[i:] for i in range(size))))


def plain_groups(texts: dict[int, str | None]) -> dict[int, int]:
    """Smallest id that links of 85 % similarity reach, from all pairs."""
    sets = {i: plain_set(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) > 0 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return group


@pytest.fixture(scope="module")
def copies(texts) -> dict[int, str | None]:
    """The made-up corpus and copies of one text with a few words changed, which are alike only by way of that text."""
    rng = random.Random(5)
    words = [f"w{rng.randrange(10**6)}" for _ in range(150)]
    out = dict(texts)
    for i in range(60):
        near = list(words)
        for _ in range(i % 5):
            near[rng.randrange(150)] = f"x{i}"
        out[2**53 + 2 * i + 1] = " ".join(near)
    return out


@pytest.mark.parametrize("block", [1000, 7])
def test_groups_equal_a_comparison_of_all_pairs(spark, copies, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK_DOCS", block)
    docs = spark.createDataFrame(list(copies.items()), "doc_id bigint, text string").repartition(4)
    found = {r.doc_id: r for r in minhash.minhash_groups(docs).collect()}
    assert {i: r.component_id for i, r in found.items()} == plain_groups(copies)
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(plain_set(t)) for i, t in copies.items()}
    assert all(r.kept == (i == r.component_id) for i, r in found.items())


def test_rows_without_an_id_give_way_to_those_with_one(spark, no_docs):
    text, other = "one two three four five six", "seven eight"
    rows = [(None, text, 1), (2**60 + 1, text, 2), (None, other, 3), (None, other, 4), (5, None, 5), (5, None, 6), (6, " \t", 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, key int")
    found = sorted(map(tuple, minhash.minhash_groups(docs).collect()), key=str)
    assert found == sorted([
        (None, 2, 2**60 + 1, False), (2**60 + 1, 2, 2**60 + 1, True), (None, 1, None, True), (None, 1, None, True),
        (5, 0, 5, True), (5, 0, 5, True), (6, 0, 6, True)], key=str)
    assert minhash.minhash_groups(no_docs).count() == 0


def test_signature_agreement_estimates_similarity():
    rng = np.random.default_rng(0)
    values = rng.integers(0, 2**63, 1150, np.uint64)
    a, b = minhash.signature(values[:1000], 2000), minhash.signature(values[150:], 2000)
    assert abs(np.mean(a == b) - 850 / 1150) < 0.03


def test_shared_counts_over_several_tiles():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 300, n, np.uint64)) for n in (0, 1, 50, 200, 400)]
    shared = minhash.shared_counts(sets, width=16)
    assert all(shared[i, j] == len(np.intersect1d(sets[i], sets[j])) for i in range(5) for j in range(5) if i != j)


def test_registered_columns(spark, docs, tmp_path, texts):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.similar_shingle_groups(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"] and found.count() == len(texts)
