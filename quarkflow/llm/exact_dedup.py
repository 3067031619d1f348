"""Exact duplicates: equal texts found in compressed tries that hold one owner per text.

Texts are dealt out by length and content hash, so equal texts meet.  Each task
inserts the full byte strings into a Patricia trie, whose terminal nodes keep
the owning id and the number of copies.  Copies within a task's input are merged
before the shuffle, so a text that makes up much of the corpus is not a hot key.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Callable, Iterator
from hashlib import sha256
from io import BufferedRandom

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Choose = Callable[[int, int], int]


def shared_length(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix, found by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class _Node:
    """An edge label and what lies below it: branches by first byte, an owner, or a spill file."""

    __slots__ = ("label", "branches", "owner", "copies", "digest", "spill")

    def __init__(self, label: bytes):
        self.label = label
        self.branches: dict[int, _Node] = {}
        self.owner: int | None = None
        self.copies = 0
        self.digest = b""
        self.spill: BufferedRandom | None = None

    def weight(self) -> int:
        """Bytes that this node and those below it take in memory."""
        total, todo = 0, [self]
        while todo:
            node = todo.pop()
            total += len(node.label) + 200
            todo.extend(node.branches.values())
        return total

    def texts(self) -> Iterator[tuple[bytes, bytes, int, int]]:
        """What ends at or below this node: the bytes from here on, digest, owner and copies."""
        todo = [(b"", self)]
        while todo:
            before, node = todo.pop()
            if node.copies:
                yield before, node.digest, node.owner, node.copies
            if node.spill:
                for rest, *entry in _stored(node.spill):
                    yield before + rest, *entry
            todo.extend((before + child.label, child) for child in node.branches.values())


def _stored(file: BufferedRandom) -> Iterator[tuple[bytes, bytes, int, int]]:
    """The entries of a spill file, which is closed and so deleted afterwards."""
    file.seek(0)
    with file:
        while file.peek(1):
            yield pickle.load(file)


class OwnerTrie:
    """Distinct byte strings with their owners; the largest branch moves to disk beyond ``memory`` bytes."""

    def __init__(self, choose: Choose = min, memory: int = 256 << 20):
        self._choose, self._memory = choose, memory
        self._root = _Node(b"")
        self._used = 0

    def add(self, text: bytes, digest: bytes, owner: int, copies: int = 1) -> None:
        node, at = self._root, 0
        while at < len(text):
            child = node.branches.get(text[at])
            if child is None:
                child = node.branches[text[at]] = _Node(text[at:])
                self._used += len(text) - at + 200
            elif text[at:at + len(child.label)] != child.label:
                same = shared_length(text[at:at + len(child.label)], child.label)
                fork = node.branches[text[at]] = _Node(child.label[:same])
                child.label = child.label[same:]
                fork.branches[child.label[0]] = child
                child = fork
            node, at = child, at + len(child.label)
            if node.spill:
                pickle.dump((text[at:], digest, owner, copies), node.spill)
                return
        node.owner = owner if not node.copies else self._choose(node.owner, owner)
        node.copies += copies
        node.digest = digest
        if self._used > self._memory:
            self._spill()

    def _spill(self) -> None:
        """Move the heaviest branch of the first fork to a temporary file."""
        node = self._root
        while len(node.branches) == 1 and not node.copies:
            node = next(iter(node.branches.values()))
        held = [child for child in node.branches.values() if not child.spill]
        if len(node.branches) + bool(node.copies) < 2 or not held:
            self._memory *= 2  # nothing to part here
            return
        child = max(held, key=_Node.weight)
        self._used -= child.weight()
        file = tempfile.TemporaryFile()
        for entry in child.texts():
            pickle.dump(entry, file)
        child.spill, child.branches, child.copies = file, {}, 0

    def owners(self) -> Iterator[tuple[bytes, int, int]]:
        """Digest, owner and number of copies of every distinct text."""
        spilled = []
        todo = [self._root]
        while todo:
            node = todo.pop()
            if node.copies:
                yield node.digest, node.owner, node.copies
            if node.spill:
                spilled.append(node.spill)
            todo.extend(node.branches.values())
        self._root = _Node(b"")
        for file in spilled:
            part = OwnerTrie(self._choose, self._memory)
            for entry in _stored(file):
                part.add(*entry)
            yield from part.owners()


def _folded(text: pa.Scalar) -> bytes:
    """The text's bytes with A-Z in lower case; a null text is empty."""
    return (text.as_py() or b"").lower()


def _digests(texts: pa.Array) -> pa.Array:
    return pa.array([sha256(_folded(t)).digest() for t in texts.cast(pa.binary())], pa.binary())


def exact_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest", memory: int = 256 << 20,
) -> DataFrame:
    """One row per document: id, ``text_sha256`` (binary), ``keep_id``, ``group_size``, ``kept``.

    Texts are equal if their bytes are, with A-Z in lower case; null counts as
    empty.  ``keep`` is ``smallest`` or ``largest``: which id of a group stays.
    Rows that share id and text are all kept if one is.  Rows without an id give way
    to those with one; where none has one, ``keep_id`` is null and all are kept.
    """
    choose: Choose = {"smallest": min, "largest": max}[keep]
    no_id = {"smallest": 2**63 - 1, "largest": -(2**63)}[keep]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Copies within one batch become one row."""
        for batch in batches:
            seen: dict[bytes, list[int]] = {}
            for owner, text in zip(batch["id"].to_pylist(), batch["text"].cast(pa.binary())):
                entry = seen.setdefault(_folded(text), [owner, 0])
                entry[0] = choose(entry[0], owner)
                entry[1] += 1
            yield pa.RecordBatch.from_arrays([
                pa.array(seen, pa.binary()), pa.array([len(t) for t in seen], pa.int64()),
                pa.array([xxhash.xxh3_64_intdigest(t) >> 1 for t in seen], pa.int64()),
                pa.array([e[0] for e in seen.values()], pa.int64()), pa.array([e[1] for e in seen.values()], pa.int64()),
            ], ["text", "bytes", "hash", "owner", "copies"])

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = OwnerTrie(choose, memory)
        for batch in batches:
            for text, owner, copies in zip(batch["text"], batch["owner"].to_pylist(), batch["copies"].to_pylist()):
                data = text.as_py()
                trie.add(data, sha256(data).digest(), owner, copies)
        rows = list(trie.owners())
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.binary()), *(pa.array([r[i] for r in rows], pa.int64()) for i in (1, 2))],
            ["digest", "keep_id", "group_size"])

    rows = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(no_id)).alias("id"), F.col(text_col).alias("text"))
    owners = (
        rows.mapInArrow(merge, "text binary, bytes bigint, hash bigint, owner bigint, copies bigint")
        .repartition("bytes", "hash")
        .mapInArrow(own, "digest binary, keep_id bigint, group_size bigint")
    )
    return (
        rows.select("id", F.arrow_udf(_digests, "binary")("text").alias("digest")).join(owners, "digest")
        .select(F.nullif("id", F.lit(no_id)).alias(id_col), F.col("digest").alias("text_sha256"),
                F.nullif("keep_id", F.lit(no_id)).alias("keep_id"), "group_size",
                (F.col("id") == F.col("keep_id")).alias("kept"))
    )
