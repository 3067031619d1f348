"""Near-duplicate groups by SimHash fingerprints.

Fingerprints that differ in at most ``max_bits`` bits are linked, and documents
that links connect form a group.  Candidates share enough whole segments of the
fingerprint; a candidate pair must then show, somewhere on the ring of
segments, a chain whose running difference never exceeds its share of
``max_bits`` (pigeonring principle) before all its bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarkflow.llm.components import connected_components
from quarkflow.llm.row_keys import id_of, key_of
from quarkflow.session import checkpoint_root

_LANES = np.uint64(0x0101010101010101)
#: Runs of fingerprints under one key up to this size are compared pair by pair.
SMALL_RUN = 24


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """64-bit SimHash over word shingles, ASCII letters lower-cased; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in zip(*(words[i:] for i in range(size)))], np.uint64)
    counts = np.zeros(64, np.int64)
    for bit in range(8):  # eight one-byte counters per word, emptied before they can overflow
        lanes = np.add.reduceat(hashes >> np.uint64(bit) & _LANES, np.arange(0, len(hashes), 255))
        counts[bit::8] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * counts > len(hashes)).tolist())


def fingerprints(text: Column, shingle_words: int = 4) -> Column:
    """The fingerprint of each text as a signed 64-bit integer."""

    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64))

    return F.arrow_udf(of, "bigint")(text)


def segment_masks(segments: int) -> list[int]:
    """Masks that cut 64 bits into consecutive segments of nearly equal width."""
    cuts = [64 * i // segments for i in range(segments + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]


def chain_viable(difference: np.ndarray, masks: list[int], max_bits: int) -> np.ndarray:
    """Where some chain around the ring of segments stays within its share of ``max_bits`` all the way."""
    bits = np.stack([np.bitwise_count(difference & np.uint64(m)) for m in masks]).astype(np.int64)
    size = len(masks)
    found = np.zeros(len(difference), bool)
    for start in range(size):
        total, fits = 0, np.ones(len(difference), bool)
        for length in range(1, size + 1):
            total = total + bits[(start + length - 1) % size]
            fits &= total * size <= max_bits * length
        found |= fits
    return found


def near(a: np.ndarray, b: np.ndarray, masks: list[int], max_bits: int) -> np.ndarray:
    """Which pairs are within ``max_bits``: the chain test first, the full count for what is left."""
    difference = a ^ b
    out = chain_viable(difference, masks, max_bits)
    out[out] = np.bitwise_count(difference[out]) <= max_bits
    return out


def link_run(values: np.ndarray, masks: list[int], max_bits: int) -> list[tuple[int, int]]:
    """Links that connect a large run of distinct fingerprints exactly as all its close pairs would.

    Pivots gather all values within half the distance; such a core is connected.
    Two cores still apart are compared in full only if their pivots are near
    enough for a link to exist, so a dense run never costs all its pairs.
    """
    parent = list(range(len(values)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    links: list[tuple[int, int]] = []

    def link(i: int, j: int) -> None:
        a, b = root(i), root(j)
        if a != b:
            parent[max(a, b)] = min(a, b)
            links.append((i, j))

    free = np.ones(len(values), bool)
    cores: list[tuple[int, np.ndarray]] = []
    while free.any():
        pivot = int(np.argmax(free))
        close = near(values, np.full_like(values, values[pivot]), masks, max_bits)
        core = np.flatnonzero(free & (np.bitwise_count(values ^ values[pivot]) <= max_bits // 2))
        for i in np.flatnonzero(close).tolist():
            link(pivot, i)
        free[core] = False
        cores.append((pivot, core))
    pivots = np.array([p for p, _ in cores])
    reach = max_bits + 2 * (max_bits // 2)
    for k, (pivot, core) in enumerate(cores):
        for other in np.flatnonzero(np.bitwise_count(values[pivots[:k]] ^ values[pivot]) <= reach).tolist():
            if root(pivot) == root(cores[other][0]):
                continue
            for i in core.tolist():
                hit = np.flatnonzero(near(values[cores[other][1]], np.full(len(cores[other][1]), values[i]), masks, max_bits))
                if len(hit):
                    link(i, int(cores[other][1][hit[0]]))
                    break
    return links


def _links_in_order(batches: Iterator[pd.DataFrame], masks: list[int], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links among rows with equal keys; the rows arrive sorted by key."""
    rest = None
    for batch in _with_end(batches):
        if batch is not None:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if rest is None or not len(rest):
            continue
        table, key, prints, nodes = (rest[c].to_numpy() for c in ("part", "key", "print", "node"))
        prints = prints.view(np.uint64)
        starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (table[1:] != table[:-1])])
        if batch is not None:  # the last run may go on in the next batch
            rest = rest.iloc[starts[-1]:]
            ends, starts = starts[1:], starts[:-1]
        else:
            ends = np.r_[starts[1:], len(key)]
        sizes = ends - starts
        run_end = np.repeat(np.where(sizes <= SMALL_RUN, ends, starts), sizes)
        left, right = [], []
        for step in range(1, min(SMALL_RUN, int(sizes.max(initial=0)))):
            i = np.flatnonzero(np.arange(len(run_end)) + step < run_end)
            i = i[near(prints[i], prints[i + step], masks, max_bits)]
            left.append(nodes[i])
            right.append(nodes[i + step])
        for k in np.flatnonzero(sizes > SMALL_RUN).tolist():
            found = np.array(link_run(prints[starts[k]:ends[k]], masks, max_bits), int).reshape(-1, 2) + starts[k]
            left.append(nodes[found[:, 0]])
            right.append(nodes[found[:, 1]])
        if left:
            yield pd.DataFrame({"a": np.concatenate(left), "b": np.concatenate(right)}).drop_duplicates()


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def segments_for(rows: int, max_bits: int) -> int:
    """Fewest segments whose shared part is wide enough that few unrelated fingerprints meet."""
    segments = max_bits + 2
    while segments < 16 and rows > 4 * 2 ** (64 * (segments - max_bits) // segments):
        segments += 1
    return segments


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4,
) -> DataFrame:
    """Columns ``id_col``, ``fingerprint`` (bigint), ``component_id`` and ``kept``, one row per document.

    ``component_id`` is the smallest id that links reach.  Null and empty texts
    have fingerprint 0 and are linked like any other.  Equal fingerprints count
    once in the search, so copies cost nothing.  Documents without an id are linked
    too and never name a group; ``component_id`` is null if none of theirs has one.
    ``kept`` marks one document of each group: that with the smallest id or, without
    ids, one text.
    """
    checkpoint_root(docs.sparkSession)
    marked = docs.select(
        F.col(id_col).alias("id"), key_of(id_col, text_col).alias("key"), fingerprints(F.col(text_col), shingle_words).alias("print"),
    ).checkpoint()
    distinct = marked.groupBy("print").agg(F.min("key").alias("node")).checkpoint()
    segments = segments_for(distinct.count(), max_bits)
    masks = segment_masks(segments)
    shared = [sum(c) for c in combinations(masks, segments - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in shared]
    keys = F.explode(F.array(*(
        F.struct(F.lit(i).alias("part"), F.col("print").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(signed))))
    links = (
        distinct.select("print", "node", keys.alias("k")).select("k.part", "k.key", "print", "node")
        .repartition("part", "key").sortWithinPartitions("part", "key", "print")
        .mapInPandas(lambda batches: _links_in_order(batches, masks, max_bits), "a bigint, b bigint")
    )
    groups = connected_components(links)
    named = distinct.join(groups, distinct.node == groups.node, "left").select(
        "print", F.coalesce("component", distinct.node).alias("group"))
    return marked.join(named, "print").select(
        F.col("id").alias(id_col), F.col("print").alias("fingerprint"), id_of("group").alias("component_id"), (F.col("key") == F.col("group")).alias("kept"))
