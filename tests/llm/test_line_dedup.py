from collections import defaultdict

import pytest

from quarkflow.llm.line_dedup import drop_boilerplate_lines


@pytest.mark.parametrize("min_sites", [2, 4, 9])
def test_matches_a_plain_count(docs, texts, no_docs, min_sites):
    rows = docs.collect()
    sites, keeper = defaultdict(set), {}
    for r in rows:
        for line in {x.strip(" ") for x in (r.text or "").split("\n")} - {""}:
            sites[line].add(r.source or "")
            keeper[line] = min(r.doc_id, keeper.get(line, r.doc_id))
    out = drop_boilerplate_lines(docs, "source", min_sites=min_sites)
    assert out.columns == docs.columns and out.count() == len(rows)
    got = {r.doc_id: r for r in out.collect()}
    changed = 0
    for r in rows:
        wanted = r.text and "\n".join(
            x for x in r.text.split("\n") if len(sites[x.strip(" ")]) < min_sites or keeper[x.strip(" ")] == r.doc_id)
        assert got[r.doc_id].text == wanted and got[r.doc_id].source == r.source
        changed += wanted != r.text
    assert changed or min_sites > 4
    assert drop_boilerplate_lines(no_docs, "source").count() == 0


def test_counts_exactly_near_the_threshold(spark):
    """Sketches this small are off by a quarter; lines on 99 and 100 sites are still told apart."""
    rows = [(i, f"often\n{'seldom' if i < 99 else 'x'}", f"site{i}") for i in range(100)]
    docs = spark.createDataFrame(rows * 3, "doc_id bigint, text string, source string")
    out = drop_boilerplate_lines(docs, "source", min_sites=100, sketch_bits=4, margin=0.9).where("doc_id = 50").first()
    assert out.text == "seldom"


def test_runs_no_python(docs):
    plan = drop_boilerplate_lines(docs.sparkSession.range(5).selectExpr("id doc_id", "string(id) text", "'a' source"), "source")
    assert "Python" not in plan._jdf.queryExecution().executedPlan().toString()
