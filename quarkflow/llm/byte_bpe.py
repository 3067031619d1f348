"""Byte-level BPE by a SentencePiece model that is written straight from a vocabulary.

Each token's bytes are mapped to printable characters, one character a byte, and
become a piece whose score is its negative rank, so SentencePiece merges in rank
order.  Text is not normalised.  Ids equal ranks; decoding maps pieces back to
bytes.
"""

from __future__ import annotations

import base64
import struct
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarkflow.llm.pieces import BYTE_TO_CHAR, CHAR_TO_BYTE, PieceEncoder, to_alphabet

#: How this vocabulary's texts are split before merging: contractions, words, numbers, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token, space, rank on each line) in rank order."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [base64.b64decode(token) for token, _ in sorted(pairs, key=lambda p: int(p[1]))]
    if [int(rank) for rank in sorted((r for _, r in pairs), key=int)] != list(range(len(tokens))):
        raise ValueError(f"{path}: ranks must run from 0 without a gap")
    return tokens


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes(out) + bytes([n])


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol-buffer message: an integer, a 32-bit float or bytes."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def model_bytes(tokens: list[bytes]) -> bytes:
    """A SentencePiece BPE model whose piece ids are the positions in ``tokens``.

    The unknown piece that SentencePiece asks for comes last; every byte being a
    token, no text needs it.
    """
    pieces = b"".join(
        _field(1, _field(1, "".join(map(BYTE_TO_CHAR.get, token)).encode()) + _field(2, -float(rank)))
        for rank, token in enumerate(tokens))
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(2, _field(3, 2) + _field(4, len(tokens) + 1) + _field(40, len(tokens)))
    plain = _field(3, _field(1, b"identity") + b"".join(_field(n, 0) for n in (3, 4, 5)))
    return pieces + unknown + trainer + plain


class ByteBpe:
    """Encoder for one rank file."""

    def __init__(self, path: str):
        tokens = read_ranks(path)
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(tokens))
        self._split = regex.compile(SPLIT)
        self._pieces = PieceEncoder(self._encode_words, memory=48 << 20, texts=500)

    def _encode_words(self, words: list[tuple[str, bool]]) -> list[bytes]:
        parts = [[word] if simple else self._split.findall(word) for word, simple in words]
        ids = iter(self._model.encode([to_alphabet(w) for ws in parts for w in ws], num_threads=1))
        return [array("i", [i for _ in ws for i in next(ids)]).tobytes() for ws in parts]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        return list(self._pieces.batches(texts))


def piece_bytes(path: str) -> list[bytes]:
    """The bytes of each token id, mapped back from the model's pieces."""
    tokens = read_ranks(path)
    model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(tokens))
    return [bytes(CHAR_TO_BYTE[c] for c in model.id_to_piece(i)) for i in range(len(tokens))]


# encoding and decoding may run in processes of their own, so neither holds what only the other needs
@lru_cache(maxsize=1)
def _encoder(path: str) -> ByteBpe:
    return ByteBpe(path)


@lru_cache(maxsize=1)
def _decoder(path: str) -> list[bytes]:
    return piece_bytes(path)


def _id_lists(texts: pa.Array, rank_file: str) -> pa.ListArray:
    ids = _encoder(rank_file).encode(texts)
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, np.array([], np.int32)])))


def _byte_strings(lists: pa.ListArray, rank_file: str) -> pa.Array:
    token = _decoder(rank_file).__getitem__
    return pa.array([b"".join(map(token, x.values.to_numpy().tolist())) if x.is_valid else None for x in lists], pa.binary())


def encode(text: Column, rank_file: str) -> Column:
    """Token ids of each whole text as array<int>; a null or empty text has none.

    ``rank_file`` must be readable under the same path on every executor.
    """
    return F.arrow_udf(lambda texts: _id_lists(texts, rank_file), "array<int>").asNondeterministic()(text)


def decode(ids: Column, rank_file: str) -> Column:
    """The bytes that each array of token ids stands for; null for null."""
    return F.arrow_udf(lambda lists: _byte_strings(lists, rank_file), "binary")(ids)


def encode_and_decode(text: Column, rank_file: str) -> Column:
    """Struct of the ``ids`` of each text and the bytes ``decoded`` from them, by one process instead of two."""

    def of(texts: pa.Array) -> pa.Array:
        ids = _id_lists(texts, rank_file)
        return pa.StructArray.from_arrays([ids, _byte_strings(ids, rank_file)], ["ids", "decoded"])

    return F.arrow_udf(of, "struct<ids:array<int>, decoded:binary>").asNondeterministic()(text)
