"""Documents without an id beside ids too large for a float, in every duplicate search."""

from __future__ import annotations

from quarkflow.llm import exact_dedup, line_dedup, simhash

LARGE = 2**53 + 1
ROWS = [(LARGE, "a b c d e f"), (None, "A b c d e f"), (None, "A b c d e f"), (None, "x y z"), (None, "x y z"), (LARGE + 1, "other words")]


def test_exact_groups(spark):
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string").repartition(3)
    for keep in ("smallest", "largest"):
        found = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_groups(docs, keep=keep).collect()), key=str)
        assert [r for r in found if r[0]] == [(LARGE, LARGE, 3, True), (LARGE + 1, LARGE + 1, 1, True)]
        assert [r[1:3] for r in found if not r[0]] == [(LARGE, 3)] * 2 + [(None, 2)] * 2
        assert not any(r[3] for r in found if not r[0] and r[1])


def test_simhash_groups(spark):
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string").repartition(3)
    found = sorted(((r.doc_id, r.component_id, r.kept) for r in simhash.simhash_groups(docs).collect()), key=str)
    assert found == sorted([
        (LARGE, LARGE, True), (None, LARGE, False), (None, LARGE, False), (None, None, True), (None, None, True), (LARGE + 1, LARGE + 1, True)], key=str)


def test_boilerplate_lines(spark):
    rows = [(i if i % 2 else None, f"own {i}\nSubscribe now", f"site{i}") for i in range(LARGE, LARGE + 30)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(3)
    kept = [r.doc_id for r in line_dedup.drop_boilerplate_lines(docs, "source").collect() if "Subscribe" in r.text]
    assert kept == [LARGE]
