import random

import numpy as np
import xxhash

from quarkflow.llm import simhash as s
from quarkflow.llm.components import connected_components


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c if c not in "\t\n\v\f\r" else " " for c in text or "").split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, most=4):
    group = {i: i for i in prints}
    for a in sorted(prints):
        for b in prints:
            if group[a] != group[b] and (prints[a] ^ prints[b]).bit_count() <= most:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return group


def test_groups_match_all_pairs(docs, texts, no_docs):
    out = {r.doc_id: r for r in s.simhash_groups(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {i: r.fingerprint % 2**64 for i, r in out.items()} == prints
    assert {i: r.component_id for i, r in out.items()} == plain_components(prints)
    assert s.simhash_groups(no_docs).count() == 0


def scattered(seed, size, flips=9):
    """Fingerprints around a few centres, close enough to chain."""
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(4)]
    return sorted({rng.choice(centres) ^ sum(1 << b for b in {rng.randrange(64) for _ in range(rng.randrange(flips))}) for _ in range(size)})


def test_chain_test_never_loses_a_close_pair():
    rng = np.random.default_rng(2)
    for segments in (6, 7, 9):
        masks = s.segment_masks(segments)
        assert sum(masks) == 2**64 - 1
        bits = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 9), replace=False)) for _ in range(4000)], np.uint64)
        viable = s.chain_viable(bits, masks, 4)
        assert viable[np.bitwise_count(bits) <= 4].all()
        assert not viable.all()


def test_large_runs_connect_like_all_pairs():
    for seed in range(6):
        values = scattered(seed, 150)
        links = s.link_run(np.array(values, np.uint64), s.segment_masks(6), 4)
        assert all((values[a] ^ values[b]).bit_count() <= 4 for a, b in links)
        wanted = plain_components(dict(enumerate(values)))
        found = {i: i for i in range(len(values))}
        for a, b in links:
            low, high = sorted((found[a], found[b]))
            found = {k: low if v == high else v for k, v in found.items()}
        assert found == wanted


def test_runs_that_span_batches():
    import pandas as pd

    values = np.array(scattered(9, 90), np.uint64)
    rows = pd.DataFrame({"part": 0, "key": np.repeat([5, 6, 7], [1, len(values) - 4, 3]), "print": values.view(np.int64), "node": range(len(values))})
    def linked(size):
        parts = [rows[i:i + size] for i in range(0, len(rows), size)]
        found = s._links_in_order(iter(parts), s.segment_masks(6), 4)
        return {tuple(sorted(p)) for f in found for p in f.to_numpy().tolist()}
    assert linked(7) == linked(1000) != set()


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 540)] + [(3, 3), (900, 899), (899, 900)]
    out = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    wanted = {i: 100 for i in range(100, 161)} | {i: 500 for i in range(500, 540)} | {899: 899, 900: 899}
    assert {r.node: r.component for r in out} == wanted and len(out) == len(wanted)
