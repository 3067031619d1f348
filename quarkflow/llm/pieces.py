"""Encode texts piece by piece, each distinct piece once."""

from __future__ import annotations

import gc
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: One printable character for each byte: itself where it is visible, else the next free one from U+0100.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_HIDDEN = [b for b in range(256) if b not in _VISIBLE]
BYTE_TO_CHAR = {b: chr(b) for b in _VISIBLE} | {b: chr(256 + i) for i, b in enumerate(_HIDDEN)}
CHAR_TO_BYTE = {c: b for b, c in BYTE_TO_CHAR.items()}
#: White space before a space: such a text is cut with more care.
_ANY_GAP = r"[\s\x0B\x1C-\x1F\x{85}\pZ] "
#: Letters whose kind no Unicode version disputes, common marks, and single line ends before a letter.
_LETTERS = "A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F"
_SIMPLE = re.compile(rf" ?[{_LETTERS}]+|[.,;:!?]+|\n(?=[{_LETTERS}])")
_GAP = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S) ")


def to_alphabet(word: str) -> str:
    """The bytes of a word in the printable characters that byte-level vocabularies use."""
    return word.encode().decode("latin-1").translate(BYTE_TO_CHAR)


class PieceEncoder:
    """Turns texts into token ids.

    Byte-level tokenizers never join characters across a space that follows a
    visible one, so texts are cut there.  Most pieces part further into plain
    words and marks.  ``encode`` takes a list of distinct words, each with whether
    it is plain or still needs the tokenizer's own splitting, and returns their ids
    as the bytes of 32-bit integers.  A piece is encoded once while it is
    remembered; all are forgotten when they take about ``memory`` bytes.  So many
    ``texts`` are taken apart together.
    """

    def __init__(self, encode: Callable[[list[tuple[str, bool]]], list[bytes]], memory: int = 256 << 20, texts: int = 2000):
        self._encode, self._memory, self._texts = encode, memory, texts
        self._known: dict[str, bytes] = {}  # by the piece without its leading space
        self._used = 0

    def ids(self, text: str) -> np.ndarray:
        """Token ids of one text."""
        head, *rest = _CUT.split(text) if _GAP.search(text) else text.split(" ")
        return np.frombuffer(b"".join(self._look_up(rest, [head])), np.int32)

    def batches(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Token ids of each text in turn; null counts as empty."""
        for at in range(0, len(texts), self._texts):
            yield from self._batch(texts.slice(at, self._texts).fill_null(""))

    def _batch(self, texts: pa.Array) -> Iterator[np.ndarray]:
        careful = pc.match_substring_regex(texts, _ANY_GAP).to_pylist()
        pieces = pc.split_pattern(texts.filter(pa.array([not c for c in careful])), " ")
        starts = pieces.offsets.to_numpy()
        coded = pieces.flatten().dictionary_encode()
        heads = pieces.flatten().take(pa.array(starts[:-1])).to_pylist()
        ids = self._look_up(coded.dictionary.to_pylist(), heads)
        # the first piece of a text has no space before it, so its ids come from the heads
        places = coded.indices.to_numpy().copy()
        places[starts[:-1]] = np.arange(len(heads))
        later = np.ones(len(places), bool)
        later[starts[:-1]] = False
        places[later] += len(heads)
        sizes = np.array([len(i) // 4 for i in ids], np.int64)
        flat, begins = np.frombuffer(b"".join(ids), np.int32), np.cumsum(sizes) - sizes
        used = sizes[places]
        ends = np.cumsum(used)
        found = flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins[places] - ends + used, used)]
        cuts = np.append(0, ends)[starts]
        plain = (found[a:b] for a, b in zip(cuts, cuts[1:]))
        for text, slow in zip(texts, careful):
            yield self.ids(text.as_py()) if slow else next(plain)

    def _look_up(self, rest: list[str], heads: list[str]) -> list[bytes]:
        """Ids of ``heads`` as they are and of ``rest`` with a space before each."""
        found = list(map(self._known.get, rest))
        missing = [i for i, ids in enumerate(found) if ids is None]
        new = list({rest[i] for i in missing})
        encoded = self._encode_pieces([*heads, *(" " + piece for piece in new)])
        if self._used > self._memory:
            self._known.clear()
            self._used = 0
        for piece, ids in zip(new, encoded[len(heads):]):
            self._known[piece] = ids
            self._used += 200 + 2 * len(piece) + len(ids)
        for i in missing:
            found[i] = self._known[rest[i]]
        return encoded[:len(heads)] + found

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        collects = gc.isenabled()
        gc.disable()  # no cycles arise here, and looking for them takes a third of the time
        try:
            return self._encode_all(pieces)
        finally:
            if collects:
                gc.enable()

    def _encode_all(self, pieces: list[str]) -> list[bytes]:
        words = [_SIMPLE.findall(piece) for piece in pieces]
        plain = ["".join(ws) == piece for ws, piece in zip(words, pieces)]
        distinct = list({w for ws, p in zip(words, plain) if p for w in ws})
        rest = [piece for piece, p in zip(pieces, plain) if not p]
        encoded = self._encode([*((w, True) for w in distinct), *((piece, False) for piece in rest)])
        ids, others = dict(zip(distinct, encoded)), iter(encoded[len(distinct):])
        return [b"".join(map(ids.__getitem__, ws)) if p else next(others) for ws, p in zip(words, plain)]
