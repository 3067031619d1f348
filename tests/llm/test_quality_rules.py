import re
from collections import Counter

import numpy as np

from quarkflow.llm import quality_rules as q

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_stats(text):
    text = text or ""
    words = WORD.findall(text)
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_statistics_match_a_plain_count(docs, texts):
    rows = q.judge_quality(docs, []).collect()
    assert len(rows) == len(texts)
    for row in rows:
        stats = plain_stats(texts[row.doc_id])
        assert tuple(row.quality_stats)[:5] == stats
        assert row.base_failed == (stats[0] < 10 or 100 * stats[4] > 20 * stats[0])
        assert row.kept == (not row.base_failed)


def sample(seed, rows=6000):
    rng = np.random.default_rng(seed)
    x = rng.random((rows, len(q.FEATURES)))
    bad = (x[:, 1] > 0.8) | ((x[:, 0] < 0.3) & (x[:, 4] > 0.6))
    return x, bad


def test_rules_hold_on_rows_they_have_not_seen():
    rules = q.learn_rules(*sample(1))
    x, bad = sample(2)
    caught = np.zeros(len(x), bool)
    for rule in rules:
        caught |= q._holds(x, rule)
    assert (caught == bad).mean() > 0.97
    assert bad[caught].mean() > 0.95


def test_no_rules_without_both_kinds_of_labels():
    x, bad = sample(1, 300)
    assert q.learn_rules(x, np.zeros(300, bool)) == []
    assert q.learn_rules(x, np.ones(300, bool)) == []
    assert q.learn_rules(x[:0], bad[:0]) == []
    assert q.learn_rules(x, np.random.default_rng(0).random(300) < 0.1) == []  # labels that follow no rule


def test_learns_from_labels_in_a_table(spark, docs, no_docs):
    junk = [(10_000 + i, "re$$$ then*** " + " ".join(f"w{i * j}%%%" for j in range(40))) for i in range(150)]
    good = [(20_000 + i, " ".join(f"word{i * j}" for j in range(50))) for i in range(1, 300)]
    more = spark.createDataFrame(junk + good, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i >= 20_000)) for i, _ in junk + good] + [(None, 1), (5, None), (10_000, 0)], "doc_id bigint, quality int")
    rules = q.fit_rules(more, labels)
    kept = {r.doc_id for r in q.judge_quality(more, rules).where("kept").collect()}
    assert kept == {i for i, _ in good}
    assert q.fit_rules(more, labels.limit(0)) == []
    assert q.judge_quality(no_docs, rules).count() == 0
