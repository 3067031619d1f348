"""Near-duplicate groups by the similarity of word-shingle sets, with min-max hashing.

Every permutation of the shingles gives a set both its smallest and its largest
value, so a signature costs half as many hash evaluations as one of minima
alone.  Two sets agree in such a value with a chance equal to their Jaccard
similarity.  Sets that agree in a whole band of values fall into one cluster;
inside a cluster the full sets decide which documents are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarkflow.llm.components import connected_components
from quarkflow.llm.row_keys import id_of, key_of
from quarkflow.session import checkpoint_root

#: 28 bands of 6 values: sets with similarity 0.85 miss each other in all bands once in 500,000 pairs.
BANDS, BAND_VALUES = 28, 6
#: A cluster is compared in blocks of about so many documents or shingles.
BLOCK_DOCS, BLOCK_SHINGLES = 1000, 4_000_000
_MEASURED = "struct<n_shingles:bigint, digest:binary, bands:array<bigint>>"


def _odd_numbers(seed: int, size: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**63, size, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, shingle_words: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles, ASCII letters lower-cased.

    A text with fewer words is one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.array([], np.uint64)
    size = min(shingle_words, len(words))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for i, factor in enumerate(_odd_numbers(1, size)):
        mixed += hashes[i:i + len(mixed)] * factor
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed * np.uint64(0xBF58476D1CE4E5B9))


def signature(shingles: np.ndarray, permutations: int = BANDS * BAND_VALUES // 2) -> np.ndarray:
    """Smallest and largest value of a non-empty set under each permutation, side by side."""
    factors, offsets = _odd_numbers(2, permutations)[:, None], _odd_numbers(3, permutations)[:, None]
    low, high = np.full(permutations, 2**64 - 1, np.uint64), np.zeros(permutations, np.uint64)
    for at in range(0, len(shingles), 2048):
        values = shingles[at:at + 2048] * factors + offsets
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    return np.stack([low, high], axis=1).ravel()


def measure(text: Column, shingle_words: int = 5) -> Column:
    """Struct of ``n_shingles``, ``digest`` of the set and a key for each band (none for an empty set)."""
    weights = _odd_numbers(4, BAND_VALUES)
    places = np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def of(texts: pa.Array) -> pa.Array:
        sizes, digests, keys = [], [], []
        for t in texts:
            shingles = shingle_set(t.as_py(), shingle_words)
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            if len(shingles):
                bands = signature(shingles).reshape(BANDS, BAND_VALUES)
                bands = bands ^ (bands >> np.uint64(31))
                keys.append(((bands * weights).sum(axis=1, dtype=np.uint64) + places).view(np.int64))
            else:
                keys.append(np.array([], np.int64))
        ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*keys, np.array([], np.int64)])))],
            ["n_shingles", "digest", "bands"])

    return F.arrow_udf(of, _MEASURED).asNondeterministic()(text)


def shared_counts(sets: list[np.ndarray], width: int = 8192) -> np.ndarray:
    """How many shingles each pair of sets shares, from products of 0/1 tiles of ``width`` shingles."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, columns, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = uses[columns] > 1
    owners, columns = owners[common], (np.cumsum(uses > 1) - 1)[columns[common]]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        part = slice(*np.searchsorted(columns, [first, first + width]))
        tile = np.zeros((len(sets), min(width, int(columns[-1]) + 1 - first)), np.float32)
        tile[owners[part], columns[part] - first] = 1
        shared += tile @ tile.T
    return shared.astype(np.int64)


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that links reach; a link needs ``percent`` % similarity."""
    sizes = np.array([len(s) for s in sets])
    shared = shared_counts(sets)
    linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
    first = np.full(len(sets), -1)
    for start in range(len(sets)):
        if first[start] < 0:
            found = np.zeros(len(sets), bool)
            found[start] = True
            edge = found
            while edge.any():
                edge = linked[edge].any(axis=0) & ~found
                found |= edge
            first[found] = start
    return first


def _clusters(distinct: DataFrame) -> DataFrame:
    """``node`` and ``cluster`` of sets that share a band with another one."""
    bands = distinct.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    links = bands.join(shared, "band").where("node != least").select("node", "least")
    return connected_components(links).withColumnRenamed("component", "cluster")


def _confirmed(docs: DataFrame, clusters: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join what the full sets of each cluster join.

    A large cluster is dealt into blocks, and every two blocks meet in a group of
    their own, so no task holds a whole cluster.
    """
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    sizes = clusters.groupBy("cluster").agg(blocks.alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    meetings = (
        clusters.join(sizes, "cluster").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("node", "cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )

    def link(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        first = nodes[linked_groups([shingle_set(t.as_py(), shingle_words) for t in table["text"]], percent)]
        joined = nodes != first
        return pa.table({"a": nodes[joined], "b": first[joined]})

    return (
        docs.join(meetings.hint("shuffle_hash"), docs["key"] == meetings["node"]).select("node", "text", "cluster", "i", "j")
        .groupBy("cluster", "i", "j").applyInArrow(link, "a bigint, b bigint")
    )


def minhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 85,
) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if the sets of their distinct word shingles have a
    Jaccard similarity of ``percent`` % or more; ``component_id`` is the smallest
    id that links reach, and only that document is kept.  Null texts and texts
    without words have empty sets and stay alone.  Equal sets count once in the
    search.  Rows that share an id are one document.  Documents without an id are
    compared too, give way to those with one, and have a null ``component_id`` if
    their whole group lacks ids.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), key_of(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    measured = rows.select("id", "key", measure(F.col("text"), shingle_words).alias("m")).select("id", "key", "m.*").checkpoint()
    distinct = measured.where("n_shingles > 0").groupBy("digest").agg(
        F.min("key").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")).checkpoint()
    clusters = _clusters(distinct).join(distinct.select("node", "n_shingles"), "node").checkpoint()
    groups = connected_components(_confirmed(rows, clusters, shingle_words, percent))
    named = distinct.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("group"))
    return (
        measured.drop("bands").join(named, "digest", "left").withColumn("group", F.coalesce("group", "key"))
        .select(F.col("id").alias(id_col), "n_shingles", id_of("group").alias("component_id"), (F.col("key") == F.col("group")).alias("kept"))
    )
