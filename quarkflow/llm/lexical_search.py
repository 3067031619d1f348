"""Ranked lexical search: the documents that share the weightiest terms with each query.

Queries and documents meet as matrices.  A tile of query weights, as wide as the
queries' own vocabulary, is multiplied with a tile of document impacts.  Both hold
whole numbers and every product's sum stays below 2**53, so float64 arithmetic is
exact and equal scores are equal.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: ASCII letters in lower case, digits and all bytes of other characters stay; the rest parts terms.
_FOLD = bytes(b if b > 127 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
IMPACT_LIMIT = 1_000_000
#: Documents and terms in a tile of impacts, which takes 8 MB.
TILE_DOCS, TILE_TERMS = 256, 4096
#: Terms of all queries that are searched together; more queries take another pass over the documents.
BATCH_TERMS = 500_000
#: Query lists of one task are first merged in so many groups.
MERGE_GROUPS = 64


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode().translate(_FOLD).split()


class Weights:
    """The vocabulary of some queries, and their term weights in tiles of the vocabulary."""

    def __init__(self, queries: list[tuple[int | None, set[bytes]]]):
        self.ids = [i for i, _ in queries]
        self.place = {t: k for k, t in enumerate(sorted(set().union(*(ts for _, ts in queries))))}
        self._uses = [np.array(sorted(self.place[t] for t in ts), np.int64) for _, ts in queries]

    def weigh(self, documents: int, frequency: np.ndarray) -> None:
        """Set the tiles from the number of documents and how many of them hold each term."""
        weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(f) + 1))) for f in frequency], np.float64)
        width = min(TILE_TERMS, int(2**53 // (IMPACT_LIMIT * max(1, weight.max(initial=0)))))
        full = np.zeros((len(weight), len(self.ids)))
        for column, uses in enumerate(self._uses):
            full[uses, column] = weight[uses]
        self.tiles = [full[at:at + width] for at in range(0, len(weight), width)]

    def scores(self, rows: np.ndarray, places: np.ndarray, impacts: np.ndarray, documents: int) -> np.ndarray:
        """Scores (documents x queries) of documents whose term at ``places`` has an impact; by ascending place."""
        total, first = np.zeros((documents, len(self.ids)), np.int64), 0
        for tile in self.tiles:
            part = slice(*np.searchsorted(places, [first, first + len(tile)]))
            dense = np.zeros((documents, len(tile)))
            dense[rows[part], places[part] - first] = impacts[part]
            total += (dense @ tile).astype(np.int64)
            first += len(tile)
        return total


class Best:
    """The highest-scoring documents of each query; ties go to the smaller id, rows without an id last."""

    def __init__(self, queries: int, top: int):
        self._top = top
        self.rows = np.zeros((0, 4), np.int64)  # query, -score, id is missing, id
        self._floor = np.ones(queries, np.int64)

    def add(self, scores: np.ndarray, missing: np.ndarray, ids: np.ndarray) -> None:
        """Scores of a tile; a tie with a query's last place is a candidate too."""
        doc, query = np.nonzero(scores >= self._floor)
        rows = np.concatenate([self.rows, np.stack([query, -scores[doc, query], missing[doc], ids[doc]], axis=1)])
        rows = rows[np.lexsort(rows.T[::-1])]
        starts = np.searchsorted(rows[:, 0], rows[:, 0])
        self.rows = rows[np.arange(len(rows)) - starts < self._top]
        full, counts = np.unique(self.rows[:, 0], return_counts=True)
        last = np.cumsum(counts) - 1
        self._floor[full[counts == self._top]] = -self.rows[last[counts == self._top], 1]


def _batches(queries: DataFrame) -> Iterator[list[tuple[int | None, set[bytes]]]]:
    """Queries in batches of bounded size."""
    held: list[tuple[int | None, set[bytes]]] = []
    size = 0
    for i, text in queries.toLocalIterator():
        found = set(terms(text))
        if held and size + len(found) > BATCH_TERMS:
            yield held
            held, size = [], 0
        held.append((i, found))
        size += len(found)
    if held:
        yield held


def _count_terms(docs: DataFrame, place: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms with repeats, and how many documents hold each query term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = total = 0
        holders = np.zeros(len(place), np.int64)
        for batch in batches:
            for text in batch["text"]:
                found = terms(text.as_py())
                documents += bool(found)
                total += len(found)
                holders[[place[t] for t in set(found) if t in place]] += 1
        seen = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-2, -1, *seen.tolist()], pa.int64()), pa.array([documents, total, *holders[seen].tolist()], pa.int64())], ["place", "n"])

    sums = dict(map(tuple, docs.select("text").mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n")).collect()))
    return sums.get(-2, 0), sums.get(-1, 0), np.array([sums.get(k, 0) for k in range(len(place))], np.int64)


def _search(docs: DataFrame, weights: Weights, documents: int, total: int, top: int) -> DataFrame:
    """Each task's best documents for each query."""
    place = weights.place

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(weights.ids), top)
        for batch in batches:
            for at in range(0, len(batch), TILE_DOCS):
                part = batch.slice(at, TILE_DOCS)
                rows, places, impacts = [], [], []
                for row, text in enumerate(part["text"]):
                    found = terms(text.as_py())
                    if not found:
                        continue
                    length = 20 * (100 - 50 + 50 * len(found) * documents // total)
                    known = [(place[t], n) for t, n in Counter(found).items() if t in place]
                    rows += [row] * len(known)
                    places += [p for p, _ in known]
                    impacts += [1_000_000_000 * n // (1000 * n + length) for _, n in known]
                order = np.argsort(np.array(places, np.int64), kind="stable")
                scores = weights.scores(*(np.array(x, np.int64)[order] for x in (rows, places, impacts)), len(part))
                best.add(scores, part["id"].is_null().to_numpy(zero_copy_only=False).astype(np.int64), part["id"].fill_null(0).to_numpy())
        query, score, missing, ids = best.rows.T
        yield pa.RecordBatch.from_arrays(
            [pa.array([weights.ids[q] for q in query.tolist()], pa.int64()), pa.array(query), pa.array(ids, mask=missing == 1), pa.array(-score)],
            ["query_id", "query", "id", "score"])

    return docs.mapInArrow(search, "query_id bigint, query bigint, id bigint, score bigint")


def rank_documents(
    docs: DataFrame, queries: DataFrame, query_id_col: str, id_col: str = "doc_id", text_col: str = "text", query_text_col: str = "text",
    top: int = 50,
) -> DataFrame:
    """The ``top`` documents for each query: ``query_id_col``, ``rank``, ``id_col``, ``score``.

    A term weighs more the fewer documents hold it; its impact grows with its
    repeats in the document, less so in long ones.  Only scores above 0 count;
    equal scores are ranked by ascending id, documents without an id last.  Null
    texts have no terms.  Repeated rows are documents or queries of their own.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    found = []
    for number, batch in enumerate(_batches(queries.select(F.col(query_id_col).cast("bigint"), query_text_col))):
        weights = Weights(batch)
        documents, total, frequency = _count_terms(rows, weights.place)
        weights.weigh(documents, frequency)
        found.append(_search(rows, weights, documents, total, top).withColumn("batch", F.lit(number)))
    if not found:
        return rows.limit(0).select(F.lit(0).cast("bigint").alias(query_id_col), F.lit(0).alias("rank"), F.col("id").alias(id_col), F.lit(0).cast("bigint").alias("score"))
    best = found[0]
    for more in found[1:]:
        best = best.unionByName(more)
    order = [F.desc("score"), F.asc_nulls_last("id")]
    # every task sends a list for each query, so lists are merged in groups before the last ranking
    some = Window.partitionBy("batch", "query", F.pmod(F.xxhash64("id"), F.lit(MERGE_GROUPS))).orderBy(*order)
    every = Window.partitionBy("batch", "query").orderBy(*order)
    return (
        best.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
        .withColumn("rank", F.row_number().over(every)).where(F.col("rank") <= top)
        .select(F.col("query_id").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")
    )
