import random
from collections import defaultdict
from hashlib import sha256

import pytest

from quarkflow.llm.exact_dedup import OwnerTrie, exact_groups


def folded(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_groups_match_a_plain_table(docs, texts, no_docs, keep, choose):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[folded(text)].append(i)
    rows = exact_groups(docs, keep=keep).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = folded(texts[row.doc_id])
        owner = choose(groups[text])
        assert (row.keep_id, row.group_size, row.kept) == (owner, len(groups[text]), row.doc_id == owner)
        assert bytes(row.text_sha256) == sha256(text.encode()).digest()
    assert exact_groups(no_docs).count() == 0


@pytest.mark.parametrize("memory", [1 << 30, 3000, 1])
def test_trie_with_and_without_spilling(memory):
    rng = random.Random(4)
    items = [b"", b"a" * 5000, b"a" * 4999] + [b"common" + bytes(rng.choices(b"ab", k=rng.randint(0, 12))) for _ in range(3000)]
    trie, wanted = OwnerTrie(min, memory), {}
    for owner, text in enumerate(items):
        trie.add(text, sha256(text).digest(), owner, 2)
        first, copies = wanted.get(text, (owner, 0))
        wanted[text] = first, copies + 2
    assert sorted(trie.owners()) == sorted((sha256(t).digest(), *v) for t, v in wanted.items())


def test_repeated_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "A")], "doc_id bigint, text string")
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_groups(rows).collect()) == [(1, 1, 3, True), (1, 1, 3, True), (2, 1, 3, False)]


def test_long_chain_of_prefixes_spills():
    trie = OwnerTrie(min, 400_000)
    texts = [b"a" * n for n in range(1500)] + [b"b" * 200_000, b"c"]
    for owner, text in enumerate(texts):
        trie.add(text, sha256(text).digest(), owner)
    assert sorted(trie.owners()) == sorted((sha256(text).digest(), owner, 1) for owner, text in enumerate(texts))
