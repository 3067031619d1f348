import random

import numpy as np
import pytest

from quarkflow.llm import repeated_spans as r


def plain_cut(texts, length):
    seen, out = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - length + 1):
            window = data[at:at + length]
            if window in seen:
                gone[at:at + length] = True
            seen.add(window)
        edges = np.flatnonzero(np.diff(np.r_[False, gone].astype(int))).tolist()
        out[i] = list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(data, gone) if not g)
    return out


@pytest.mark.parametrize(("length", "most"), [(100, 20_000), (40, 20_000), (100, 2)])
def test_matches_a_plain_search(docs, texts, no_docs, length, most):
    out = {x.doc_id: x for x in r.drop_repeated_spans(docs, length=length, most_compared=most).collect()}
    wanted = plain_cut(texts, length)
    assert out.keys() == wanted.keys()
    for i, (spans, kept) in wanted.items():
        assert [tuple(s) for s in out[i].spans] == spans
        assert bytes(out[i].kept) == kept
    assert any(spans for spans, _ in wanted.values())
    assert r.drop_repeated_spans(no_docs).count() == 0


@pytest.mark.parametrize("most", [20_000, 1])
def test_repeated_rows_are_one_document(spark, most):
    rng = random.Random(4)
    a, b, c, d = ("".join(rng.choices("abcdefgh ", k=400)) for _ in range(4))
    rows = [(1, a), (1, a), (2, b + a[:200]), (2, b + a[:200]), (3, c), (3, d + "|" + c[100:300]), (None, d[:150]), (None, d[:150]), (5, None), (5, None)]
    for parts in (1, 7):
        docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(parts)
        out = [(x.doc_id, bytes(x.kept).decode()) for x in r.drop_repeated_spans(docs, most_compared=most).collect()]
        assert len(out) == len(rows)
        assert out.count((1, a)) == out.count((2, b)) == out.count((None, d[:150])) == out.count((5, "")) == 2
        # which of two different texts with one id comes first is open, but one copy of the shared passage stays
        kept = sorted((text for i, text in out if i == 3), key=len)
        assert kept in (sorted([c, d[150:] + "|"], key=len), sorted([c[:100] + c[300:], d[150:] + "|" + c[100:300]], key=len))


@pytest.mark.parametrize("most", [1, 5])
def test_one_passage_in_many_surroundings(spark, most):
    """Made-up texts around one long passage, some sharing more of it than others, and periodic ones."""
    rng = random.Random(6)
    passage, near = ("".join(rng.choices("abcdefgh ", k=n)) for n in (130, 60))
    texts = {}
    for i in range(120):
        left, right = ("".join(rng.choices("xyz", k=rng.randint(0, 90))) for _ in range(2))
        cut = rng.choice([0, 0, 0, 20, 45])
        texts[i] = left + rng.choice(["", near, near[30:]]) + passage[cut:] + rng.choice(["", near, near[:20]]) + right
    texts |= {200 + i: "ab" * (60 + i) + "c" * (i % 3) for i in range(12)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(4)
    wanted = plain_cut(texts, 100)
    found = {x.doc_id: ([tuple(s) for s in x.spans], bytes(x.kept)) for x in r.drop_repeated_spans(docs, most_compared=most).collect()}
    assert found == wanted


def test_runs_cover_every_window_once(monkeypatch):
    monkeypatch.setattr(r, "STRETCH", 500)
    rng = random.Random(0)
    for size in (99, 100, 101, 3000):
        data = bytes(rng.choices(b"ab c", k=size))
        start, count, _ = r.cut_runs(data, 100)
        assert count.sum() == max(0, size - 99)
        assert (np.diff(start) == count[:-1]).all() and (len(start) == 0 or start[0] == 0)


def test_common_prefixes_by_extension():
    rng = random.Random(8)
    for _ in range(30):
        base = bytes(rng.choices(b"ab", k=60))
        runs = [base[rng.randrange(20):][:rng.randint(31, 40)] + bytes(rng.choices(b"ab\0", k=rng.randint(0, 20))) for _ in range(rng.randint(1, 12))]
        data, seen, wanted = b"\xff".join(runs), set(), []
        for at in range(len(data) - 30):
            window = data[at:at + 31]
            if b"\xff" not in window:
                if window in seen:
                    wanted.append(at)
                seen.add(window)
        assert r.later_windows(runs, 31).tolist() == wanted
