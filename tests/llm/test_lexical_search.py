"""Ranked search against a plain calculation of every score."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from quarkflow.llm import lexical_search, queries

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def plain_terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranks(docs: list[tuple[int, str | None]], items: list[tuple[int, str | None]], top: int) -> list[tuple]:
    counts = [(i, Counter(plain_terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    total = sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counts:
            m = 100 - 50 + (50 * sum(c.values()) * len(counts)) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holders[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 20 * m))
                for t in set(plain_terms(text)) if c[t])
            if score > 0:
                scored.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def items(texts) -> list[tuple[int, str | None]]:
    found = [t for t in texts.values() if t and len(t) > 40]
    return [(i, t[i:i + 300]) for i, t in enumerate(found[:25])] + [(100, None), (101, ""), (102, "unheard of"), (103, "x X x ab")]


@pytest.mark.parametrize("tile, batch", [((256, 4096), 500_000), ((3, 5), 60)])
def test_ranks_equal_a_plain_calculation(spark, docs, texts, items, monkeypatch, tile, batch):
    for name, value in zip(("TILE_DOCS", "TILE_TERMS", "BATCH_TERMS"), (*tile, batch)):
        monkeypatch.setattr(lexical_search, name, value)
    wanted = spark.createDataFrame(items, "item_id bigint, text string")
    found = lexical_search.rank_documents(docs, wanted, "item_id", top=7)
    assert sorted(map(tuple, found.collect())) == plain_ranks(list(texts.items()), items, 7)


def test_ties_missing_ids_and_empty_tables(spark, no_docs):
    rows = [(i, "red fox") for i in (9, 2**60 + 1, 4, None, 7, 4)] + [(1, "blue"), (None, None), (3, "green hill")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    items = spark.createDataFrame([(1, "Fox!"), (None, "fox"), (1, "Fox!")], "item_id bigint, text string")
    found = lexical_search.rank_documents(docs, items, "item_id", top=5).collect()
    for item, times in ((1, 2), (None, 1)):
        ranks = sorted((r["rank"], r.doc_id) for r in found if r.item_id == item)
        assert ranks == sorted([(1, 4), (2, 4), (3, 7), (4, 9), (5, 2**60 + 1)] * times)
    assert {r.doc_id for r in lexical_search.rank_documents(docs, items, "item_id").collect()} == {4, 7, 9, 2**60 + 1, None}
    assert lexical_search.rank_documents(no_docs, items, "item_id").count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0), "item_id").count() == 0


def test_registered_columns(spark, docs, items, texts, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = queries.benchmark_matches(spark, str(tmp_path))
    assert dict(found.dtypes) == {"item_id": "bigint", "rank": "int", "doc_id": "bigint", "score": "bigint"}
    assert sorted(map(tuple, found.collect())) == plain_ranks(list(texts.items()), items, 50)
