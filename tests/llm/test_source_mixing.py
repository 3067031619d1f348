import math
from collections import defaultdict

import numpy as np
import pytest

from quarkflow.llm import source_mixing as m


def test_rake_reaches_every_marginal(spark):
    rng = np.random.default_rng(5)
    rows = [(s, l, int(rng.integers(1, 10_000))) for s in ("a", "b", "c", None) for l in ("x", "y", None)] + [("dead", "x", 0)]
    cells = spark.createDataFrame(rows, "source string, lang string, tokens bigint")
    out = m.rake(cells, {"source": {"a": 0.7, "b": 0.1}, "lang": 0.0}, tolerance=1e-6).collect()
    total = sum(r.weight for r in out)
    share = defaultdict(float)
    for r in out:
        share["s", r.source] += r.weight / total
        share["l", r.lang] += r.weight / total
    seen = {s: sum(t for a, _, t in rows if a == s) / sum(t for *_, t in rows) for s in ("c", None)}
    wanted = {"a": 0.7, "b": 0.1} | seen
    for name, weight in wanted.items():
        assert math.isclose(share["s", name], weight / sum(wanted.values()), abs_tol=1e-4)
    assert all(math.isclose(share["l", name], 1 / 3, abs_tol=1e-4) for name in ("x", "y", None))


def test_draws_tokens_close_to_the_targets(spark):
    rows = [(i, "one two three four five " * (1 + i % 3), "big" if i % 10 else "small") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    out = m.mix_sources(docs, {"source": {"big": 0.8, "small": 0.2}}, sample_share=0.4).toPandas()
    assert len(out) == len(rows) and out.doc_id.is_unique
    drawn = out[out.sampled]
    share = drawn[drawn.source == "small"].n_tokens.sum() / drawn.n_tokens.sum()
    assert abs(share - 0.2) < 0.02
    assert abs(drawn.n_tokens.sum() / out.n_tokens.sum() - 0.4) < 0.02


def test_odd_rows(docs, no_docs, texts):
    out = m.mix_sources(docs, {"source": 0.5, "lang": 0.5, "topic": 1.0}, topics=3).collect()
    assert sorted(r.doc_id for r in out) == sorted(texts)
    for r in out:
        assert r.n_tokens == len((texts[r.doc_id] or "").encode().split())
        assert (r.topic is None) == (r.n_tokens == 0) and 0 <= r.probability <= 1
        assert r.n_tokens or not r.sampled
    assert m.mix_sources(no_docs, {"source": 0.5, "topic": 1.0}).count() == 0


def plain_rake(cells: dict[tuple, int], targets: list[float], share: float) -> dict[tuple, float]:
    """Bounded proportional fitting of flattened marginals, in plain NumPy."""
    keys, tokens = list(cells), np.array(list(cells.values()), float)
    groups = [np.unique([str(k[d]) for k in keys], return_inverse=True)[1] for d in range(len(targets))]
    wanted = []
    for group, exponent in zip(groups, targets):
        seen = np.bincount(group, tokens)
        low, high = 0.0, 1e12
        for _ in range(200):
            middle = (low + high) / 2
            low, high = (middle, high) if np.minimum(seen, middle * seen**exponent).sum() < share * tokens.sum() else (low, middle)
        wanted.append(np.minimum(seen, high * seen**exponent))
    weight = tokens * share
    for _ in range(3000):
        for group, want in zip(groups, wanted):
            weight = np.minimum(tokens, weight * (want / np.bincount(group, weight))[group])
    return dict(zip(keys, weight))


def test_small_values_are_taken_whole_and_the_rest_makes_up_for_them(spark):
    rng = np.random.default_rng(2)
    cells = {(s, l): int(10 ** rng.uniform(3, 4.3)) for s in "abcdef" for l in ("x", "y", None)}
    table = spark.createDataFrame([(*k, n) for k, n in cells.items()], "source string, lang string, tokens bigint")
    found = {(r.source, r.lang): r.weight for r in m.rake(table, {"source": 0.5, "lang": 0.6}, 0.5, tolerance=1e-5).collect()}
    wanted = plain_rake(cells, [0.5, 0.6], 0.5)
    assert all(math.isclose(found[k], wanted[k], rel_tol=0.01) for k in cells)
    assert math.isclose(sum(found.values()), sum(cells.values()) / 2, rel_tol=1e-4)


def test_targets_that_contradict_each_other_are_reported(spark, caplog):
    table = spark.createDataFrame([("a", "x", 100), ("b", "y", 100)], "source string, lang string, tokens bigint")
    m.rake(table, {"source": {"a": 0.7, "b": 0.3}, "lang": {"x": 0.3, "y": 0.7}})
    assert "cannot all be met" in caplog.text


@pytest.mark.parametrize("rows", [1, 2, 5])
def test_few_documents(spark, rows):
    docs = spark.createDataFrame([(i, f"word{i} and more", "s") for i in range(rows)] + [(None, "", "t")], "doc_id bigint, text string, source string")
    found = m.mix_sources(docs, {"source": 0.7, "topic": 0.9}).collect()
    assert len(found) == rows + 1
    assert math.isclose(sum(r.probability for r in found), rows / 2, rel_tol=0.01)


def test_topics_are_learned_from_all_documents(spark):
    # one document in 6,001 has words of its own; only a fit over all of them can give it a topic
    rows = spark.range(6_001).selectExpr("id AS doc_id", "IF(id = 4711, 'quark', 'lepton') AS text")
    topics = {r.doc_id: r.topic for r in m.mix_sources(rows, {"topic": 1.0}, topics=2).collect()}
    assert sum(t == topics[4711] for t in topics.values()) == 1
