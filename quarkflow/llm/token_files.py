"""Token ids on disk as raw arrays, with keyed access through a minimal perfect hash.

A folder holds one payload and one index file for each range of document ids.
A payload is nothing but ids, 16 bits each if the vocabulary allows it, else 32,
in ascending order of document id.  The index gives every key its own entry by a
minimal perfect hash; the entry holds a fingerprint of the key, which tells
unknown keys apart, and where the document's ids begin and how many they are.
"""

from __future__ import annotations

import io
import os
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quarkflow.llm.pieces import PieceEncoder, to_alphabet
from quarkflow.session import checkpoint_root, local_path


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of 64-bit keys."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Gives each of n distinct keys its own number from 0 to n - 1.

    Every level is a row of bits twice as long as the keys left to place.  A key
    alone on its bit stays there; the others go on to the next level.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self._before = np.cumsum([0, *(int(bits.sum()) for bits in levels)])
        self._ranks = [np.cumsum(bits) for bits in levels]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            slots = (_mix(keys, len(levels)) % np.uint64(2 * len(keys) + 1)).astype(np.int64)
            uses = np.bincount(slots, minlength=2 * len(keys) + 1)
            levels.append(uses == 1)
            keys = keys[uses[slots] > 1]
        return cls(levels)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; any number or -1 for a key that was not there at building."""
        out = np.full(len(keys), -1)
        for level, bits in enumerate(self.levels):
            slots = (_mix(keys, level) % np.uint64(len(bits))).astype(np.int64)
            hit = (out < 0) & bits[slots]
            out[hit] = self._before[level] + self._ranks[level][slots[hit]] - 1
        return out


def index_bytes(keys: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> bytes:
    """The index file for distinct ``keys`` whose ids begin at ``starts`` of the payload."""
    hashed = PerfectHash.build(keys)
    order = np.argsort(hashed.numbers(keys))
    out = io.BytesIO()
    np.savez(
        out, sizes=np.array([len(b) for b in hashed.levels], np.int64),
        bits=np.packbits(np.concatenate([*hashed.levels, np.array([], bool)])),
        prints=(_mix(keys, 99) >> np.uint64(32)).astype(np.uint32)[order], starts=starts[order], counts=counts[order])
    return out.getvalue()


class TokenFile:
    """One payload with its index, opened for look-ups."""

    def __init__(self, path: str, width: int):
        store, place = fs.FileSystem.from_uri(path)
        with store.open_input_file(place + ".index") as file:
            index = np.load(io.BytesIO(file.read()))
            sizes = index["sizes"]
            bits = np.unpackbits(index["bits"], count=int(sizes.sum())).astype(bool)
            self._hash = PerfectHash(np.split(bits, np.cumsum(sizes)[:-1]) if len(sizes) else [])
            self._prints, self._starts, self._counts = index["prints"], index["starts"], index["counts"]
        with store.open_input_file(place + ".ids") as file:
            self._ids = np.frombuffer(file.read(), f"<u{width}")

    def find(self, keys: np.ndarray) -> list[tuple[int, np.ndarray] | None]:
        """Start in this file and ids of each key; None for a key without an entry."""
        numbers = self._hash.numbers(keys)
        prints = (_mix(keys, 99) >> np.uint64(32)).astype(np.uint32)
        known = numbers >= 0
        known[known] = self._prints[numbers[known]] == prints[known]
        return [
            (int(self._starts[n]), self._ids[self._starts[n]:self._starts[n] + self._counts[n]]) if k else None
            for n, k in zip(numbers.tolist(), known.tolist())]


@lru_cache(maxsize=1)
def _encoder(path: str) -> tuple[PieceEncoder, int]:
    """Encoder for a byte-level tokenizer file, and the bytes that one of its ids takes.

    Pieces go straight to the tokenizer's splitter and model, which spares the
    bookkeeping of a full encoding; names of special tokens are ordinary text there.
    """
    tokenizer = Tokenizer.from_file(path)
    if tokenizer.normalizer is not None or not isinstance(tokenizer.pre_tokenizer, ByteLevel):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    split, merge = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize

    def encode_word(word: str, simple: bool) -> bytes:
        parts = [to_alphabet(word)] if simple else [part for part, _ in split(word)]
        return array("i", [token.id for part in parts for token in merge(part)]).tobytes()

    return PieceEncoder(lambda words: [encode_word(w, s) for w, s in words], memory=96 << 20), 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Encode every text, end it with ``end_id`` and write all ids in ascending order of id.

    Returns the list of files: ``path``, ``width`` (bytes an id takes),
    ``first_id``, ``last_id``, ``n_tokens``.  Null texts count as empty.  Rows
    that share an id are stored side by side under one entry.  Rows without an
    id come first in the payload and have no entry.  A task that runs again
    writes new files; only those in the list count.
    """
    checkpoint_root(docs.sparkSession)
    place = local_path(folder).rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, width = _encoder(tokenizer_file)
        path = f"{place}/{uuid.uuid4().hex}"
        store, inner = fs.FileSystem.from_uri(path)
        store.create_dir(os.path.dirname(inner), recursive=True)
        keys: list[int | None] = []
        counts: list[int] = []
        with store.open_output_stream(inner + ".ids") as out:
            for batch in batches:
                for key, ids in zip(batch["id"].to_pylist(), encoder.batches(batch["text"])):
                    ids = np.append(ids, end_id)
                    out.write(ids.astype(f"<u{width}").tobytes())
                    keys.append(key)
                    counts.append(len(ids))
        if not keys:
            store.delete_file(inner + ".ids")
            return
        ends = np.cumsum(counts)
        first = [i for i, key in enumerate(keys) if key is not None and (i == 0 or key != keys[i - 1])]
        starts = (ends - counts)[first]
        with store.open_output_stream(inner + ".index") as out:
            out.write(index_bytes(np.array([keys[i] for i in first], np.int64), starts, np.diff(np.append(starts, ends[-1]))))
        yield pa.RecordBatch.from_pylist([{
            "path": path, "width": width, "first_id": keys[first[0]] if first else None, "last_id": keys[-1],
            "n_tokens": int(ends[-1])}], schema=files)

    files = pa.schema([("path", pa.string()), ("width", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64()), ("n_tokens", pa.int64())])
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return (
        rows.repartitionByRange("id").sortWithinPartitions("id", "text")
        .mapInArrow(write, "path string, width int, first_id bigint, last_id bigint, n_tokens bigint").checkpoint()
    )


def read_token_files(files: DataFrame, keys: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Look up documents by id: ``id_col``, ``start`` and ``ids``, one row per distinct id.

    ``start`` counts the ids of all documents before this one; ``ids`` are
    little-endian unsigned 32-bit integers.  Both are null for an id that is not
    in the files.  The driver holds one row per file, not per document.
    """
    listed = files.orderBy(F.col("first_id").asc_nulls_first(), "last_id").collect()
    before = np.cumsum([0, *(row.n_tokens for row in listed)]).tolist()
    last = np.array([-(2**63) if row.last_id is None else row.last_id for row in listed], np.int64)

    def route(ids: pa.Array) -> pa.Array:
        return pa.array(np.minimum(np.searchsorted(last, ids.to_numpy()), len(last) - 1).astype(np.int32))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        opened: tuple[int, TokenFile] | None = None
        for batch in batches:
            for number, part in batch.groupby("file"):
                if opened is None or opened[0] != number:
                    opened = number, TokenFile(listed[number].path, listed[number].width)
                found = opened[1].find(part["id"].to_numpy(np.int64))
                yield pd.DataFrame({
                    "id": part["id"].to_numpy(),
                    "start": pd.array([f and before[number] + f[0] for f in found], "Int64"),
                    "ids": [f and f[1].astype("<u4").tobytes() for f in found]})

    if not listed:
        return keys.select(id_col).where(F.col(id_col).isNotNull()).distinct().withColumns(
            {"start": F.lit(None).cast("bigint"), "ids": F.lit(None).cast("binary")})
    asked = keys.select(F.col(id_col).cast("bigint").alias("id")).where("id is not null").distinct()
    return (
        asked.withColumn("file", F.arrow_udf(route, "int")("id"))
        .repartition("file").sortWithinPartitions("file", "id")
        .mapInPandas(read, "id bigint, start bigint, ids binary").withColumnRenamed("id", id_col)
    )
