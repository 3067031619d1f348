"""The whole pipeline over the small tables and over their dirty copy."""

import random

import pytest

import corpus_pipeline
from quarkflow.tables import read_table
from tests.conftest import tables


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stages_pass_documents_on(spark, scale):
    docs = read_table(spark, tables(scale), "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, tables(scale)).cache()
        if name == "token ids":
            assert docs.where("not restored").count() == 0
            assert docs.count() == before.count()
        else:
            assert sorted(docs.columns) == sorted(columns)
            assert 0 < docs.count() <= before.count()
            assert docs.join(before, "doc_id", "left_anti").count() == 0


def test_missing_and_repeated_ids(spark):
    rng = random.Random(2)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(80)) for _ in range(60)]
    rows = [(i, texts[i]) for i in range(20)] + [(3, texts[3])] * 2 + [(None, texts[5])] + [(None, t) for t in texts[20:]] * 2
    docs = spark.createDataFrame(
        [(i, t, "en", "site", len(t)) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in kept) == sorted(
        (i >= 20, i if i < 20 else 0, t) for i, t in enumerate(texts))
    drawn = corpus_pipeline.balance_sources(spark, spark.createDataFrame(kept, docs.schema), "").collect()
    unnamed = sum(r.doc_id is None for r in drawn)
    assert 0 < unnamed < 40 and len({r.text for r in drawn}) == len(drawn)


def test_stages_leave_other_columns_alone_and_accept_no_rows(spark):
    folder = tables("sf0.001")
    docs = read_table(spark, folder, "documents").selectExpr(
        "*", "-doc_id AS key", "'mine' AS kept", "2.5 AS base_failed", "7 AS text_hash", "doc_id AS quality_stats", "'r' AS row", "text AS component_id")
    none = docs.limit(0)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, none, folder).count() == 0
        out = stage(spark, docs, folder).cache()
        assert out.columns == docs.columns and out.count() > 0
        assert out.where("key = -doc_id AND kept = 'mine' AND base_failed = 2.5 AND text_hash = 7 AND quality_stats = doc_id AND row = 'r'").count() == out.count()
    assert corpus_pipeline.STAGES[-1][1](spark, none, folder).count() == 0
