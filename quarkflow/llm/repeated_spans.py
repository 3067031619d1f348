"""Remove passages that occur earlier in the corpus, byte for byte.

A byte goes if some string of ``length`` bytes over it also starts earlier: in a
document with a smaller id, or earlier in the same one.  Rows with equal ids and
equal texts are one document; a digest of the text (twin) tells apart different
texts with one id.

1. Every window of ``length`` bytes belongs to the short string (gram) in it
   with the least hash.  Neighbouring windows with the same gram form a run, so
   equal windows always lie in runs with equal grams, and a shuffle on the gram
   brings them together.  Runs that equal an earlier run are repeats outright.
2. Runs that share a gram but not all their bytes are compared through a
   suffix array: backward extension on the Burrows-Wheeler transform finds
   common prefixes by increasing length and stops at ``length``; rows it has not
   parted by then begin with the same window.
3. Each document's repeated windows are gathered and cut from its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarkflow.session import checkpoint_root

GRAM = 24
#: Window starts cut at a time; bounds the memory of a very long text.
STRETCH = 1 << 18
#: Bytes that one suffix array covers, unless a single gram has more; few enough to stay in a core's cache.
BLOCK = 1 << 18
_POSITION = np.uint64((1 << 20) - 1)


def _words(data: bytes, order: str = "<") -> np.ndarray:
    """The 8 bytes from each position as an integer."""
    return np.ndarray((len(data) - 7,), f"{order}u8", data, strides=(1,))


def cut_runs(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows and gram hash of each run of windows in ``data``."""
    starts, sizes, grams = [], [], []
    for at in range(0, len(data) - length + 1, STRETCH):
        part = data[at:at + STRETCH + length - 1]
        words = _words(part)
        value = np.zeros(len(part) - GRAM + 1, np.uint64)
        for shift, factor in ((0, 0x9E3779B97F4A7C15), (8, 0xC2B2AE3D27D4EB4F), (16, 0x165667B19E3779F9)):
            value = (value ^ words[shift:shift + len(value)]) * np.uint64(factor)
            value ^= value >> np.uint64(32)
        # least hash of each window, the first of equal ones: widen the span under the minimum step by step
        least, span = value & ~_POSITION | np.arange(len(value), dtype=np.uint64), 1
        wanted = length - GRAM + 1
        while span < wanted:
            step = min(span, wanted - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        place = (least & _POSITION).astype(np.int64)
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        starts.append(first + at)
        sizes.append(np.diff(np.append(first, len(place))))
        grams.append(value[place[first]])
    if not starts:
        return np.array([], np.int64), np.array([], np.int64), np.array([], np.uint64)
    return np.concatenate(starts), np.concatenate(sizes), np.concatenate(grams)


def suffix_order(data: bytes) -> np.ndarray:
    """Suffix array by doubling the compared length from 8; ``data`` ends with a byte it marks ends with."""
    key = _words(data + bytes(8), ">")[:len(data)].astype(np.uint64)
    span = 8
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(len(data), np.uint64)
        rank[order] = np.cumsum(np.r_[1, ordered[1:] != ordered[:-1]])
        if rank[order[-1]] == len(data):
            return order
        key = rank << np.uint64(32)
        key[:-span] |= rank[span:]
        span *= 2


def later_windows(runs: list[bytes], length: int) -> np.ndarray:
    """Positions in the joined ``runs`` (one byte apart) of windows that also start at an earlier position."""
    end = b"\xff"  # no byte of UTF-8
    data = end.join(runs) + end
    order = suffix_order(data)
    before = np.frombuffer(data, np.uint8)[order - 1]
    # extending row source[j] of the transform to the left by its character gives row j = extended[source[j]]
    source = np.argsort(before, kind="stable")
    extended = np.empty_like(source)
    extended[source] = np.arange(len(source))
    new = np.flatnonzero(np.r_[True, before[source[1:]] != before[source[:-1]]])
    parted = np.zeros(len(source), bool)  # from the row above, by a prefix in common that is short enough
    parted[new] = True
    follows = np.r_[False, np.diff(source) == 1] & ~parted  # parts one step after the row it extends
    apart = np.flatnonzero(~follows & ~parted)
    for _ in range(1, length):
        seen = np.cumsum(parted)
        now = seen[source[apart]] > seen[source[apart - 1]]
        pushed = extended[new]
        new = np.concatenate([apart[now], pushed[follows[pushed]]])
        if not len(new):
            break
        parted[new] = True
        apart = apart[~now]
    sizes = np.array([len(r) for r in runs])
    inside = np.zeros(len(data) + 1, np.int64)  # windows must not reach into the next run
    offsets = np.cumsum(sizes + 1) - sizes - 1
    np.add.at(inside, offsets, 1)
    np.add.at(inside, offsets + sizes - length + 1, -1)
    fits = np.cumsum(inside)[order] > 0
    group, place = np.cumsum(parted)[fits], order[fits]
    heads = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    first = np.repeat(np.minimum.reduceat(place, heads), np.diff(np.append(heads, len(place))))
    return np.sort(place[place > first])


def _ranges(owner: np.ndarray, twin: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join ranges of one document that follow each other directly."""
    apart = (owner[1:] != owner[:-1]) | (twin[1:] != twin[:-1]) | (start[1:] != start[:-1] + size[:-1])
    heads = np.flatnonzero(np.r_[True, apart][:len(owner)])
    return owner[heads], twin[heads], start[heads], np.add.reduceat(size, heads) if len(heads) else size


def _in_order(gram: np.ndarray, content: np.ndarray, owner: np.ndarray, twin: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Order of runs by gram, content and place, each place once however often its row occurs."""
    order = np.lexsort((start, twin, owner, content, gram))
    places = [x[order] for x in (start, owner, twin)]
    return order[np.r_[True, np.any([x[1:] != x[:-1] for x in places], axis=0)][:len(order)]]


def _batch(schema: pa.Schema, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_RUNS = pa.schema([(n, pa.int64()) for n in ("deal", "gram", "content", "id", "twin", "start", "size")])
_NOTES = pa.schema([(n, pa.int64()) for n in ("kind", "gram", "id", "twin", "start", "size")])
_SHARED = pa.schema([("gram", pa.int64()), ("id", pa.int64()), ("twin", pa.int64()), ("start", pa.int64()), ("data", pa.binary())])
_REPEATS = pa.schema([(n, pa.int64()) for n in ("id", "twin", "start", "size")])
REPEAT, COMPARE, COMPARE_SPREAD = 0, 1, 2


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'binary' if f.type == pa.binary() else 'bigint'}" for f in schema)


def _list_runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The runs of every text; those equal to an earlier one of the batch are marked by content 0 and gram 0."""
    for batch in batches:
        parts = []
        for owner, twin, text in zip(batch["id"].to_pylist(), batch["twin"].to_pylist(), batch["text"].cast(pa.binary())):
            data = text.as_py() or b""
            if len(data) < length:
                continue
            start, size, gram = cut_runs(data, length)
            ends = (start + size + length - 1).tolist()
            content = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(start.tolist(), ends)]
            parts.append((np.full(len(start), owner), np.full(len(start), twin), start, size, gram.view(np.int64), np.array(content, np.uint64).view(np.int64)))
        if not parts:
            continue
        owner, twin, start, size, gram, content = map(np.concatenate, zip(*parts))
        order = _in_order(gram, content, owner, twin, start)
        new, repeat = np.zeros((2, len(gram)), bool)
        same = (gram[order[1:]] == gram[order[:-1]]) & (content[order[1:]] == content[order[:-1]])
        repeat[order[1:][same]] = True
        new[order] = ~repeat[order]
        yield _batch(_RUNS, gram[new], gram[new], content[new], owner[new], twin[new], start[new], size[new])
        owner, twin, start, size = _ranges(owner[repeat], twin[repeat], start[repeat], size[repeat])
        none = np.zeros(len(owner), np.int64)
        yield _batch(_RUNS, owner ^ twin, none, none, owner, twin, start, size)


def _settle_runs(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Tell repeats from runs that must be compared; runs whose gram occurs once are done with."""
    table = pa.Table.from_batches(batches, _RUNS)
    gram, content, owner, twin, start, size = (table[n].to_numpy() for n in _RUNS.names[1:])
    known = (gram == 0) & (content == 0)
    yield _batch(_NOTES, np.full(known.sum(), REPEAT), gram[known], owner[known], twin[known], start[known], size[known])
    gram, content, owner, twin, start, size = (x[~known] for x in (gram, content, owner, twin, start, size))
    if not len(gram):
        return
    order = _in_order(gram, content, owner, twin, start)
    gram, content, owner, twin, start, size = (x[order] for x in (gram, content, owner, twin, start, size))
    new_gram = np.r_[True, gram[1:] != gram[:-1]]
    new = new_gram | np.r_[True, content[1:] != content[:-1]]
    kinds = np.add.reduceat(new, np.flatnonzero(new_gram), dtype=np.int64)[np.cumsum(new_gram) - 1]
    kind = np.where(new, np.where(kinds > most, COMPARE_SPREAD, COMPARE), REPEAT)
    told = ~new | (kinds > 1)
    yield _batch(_NOTES, kind[told], gram[told], owner[told], twin[told], start[told], size[told])


def _fetch_runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the runs listed beside each text."""
    for batch in batches:
        rows = []
        for owner, twin, text, runs in zip(batch["id"].to_pylist(), batch["twin"].to_pylist(), batch["text"].cast(pa.binary()), batch["runs"]):
            if runs.is_valid:
                data = text.as_py()
                rows += [
                    (gram, owner, twin, start, data[start:start + size + length - 1])
                    for gram, start, size in zip(*(runs.values.field(n).to_pylist() for n in ("gram", "start", "size")))]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(_SHARED), _SHARED)], schema=_SHARED)


def _compare_runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated windows among runs with equal grams; rows arrive sorted by gram."""

    def settled(rows: list[tuple[int, int, int, int, bytes]]) -> pa.RecordBatch:
        places = {r[1:4]: r[4] for r in rows}  # repeated rows bring the same run again
        owners, twins, starts = zip(*sorted(places))
        runs = [places[place] for place in zip(owners, twins, starts)]
        offsets = np.cumsum([0, *(len(r) + 1 for r in runs)])
        found = later_windows(runs, length)
        run = np.searchsorted(offsets, found, "right") - 1
        return _batch(_REPEATS, *_ranges(
            np.array(owners)[run], np.array(twins)[run], np.array(starts)[run] + found - offsets[run], np.ones(len(run), np.int64)))

    rows: list[tuple[int, int, int, int, bytes]] = []
    held = 0
    for batch in batches:
        for row in zip(*(batch[n].to_pylist() for n in _SHARED.names)):
            if held > BLOCK and row[0] != rows[-1][0]:
                yield settled(rows)
                rows, held = [], 0
            rows.append(row)
            held += len(row[4])
    if rows:
        yield settled(rows)


def _cut(texts: pa.Array, repeats: pa.Array, length: int) -> pa.Array:
    spans, kept = [], []
    for text, found in zip(texts.cast(pa.binary()), repeats):
        data = text.as_py() or b""
        gone: list[dict[str, int]] = []
        if found.is_valid:
            for start, size in sorted(zip(*(found.values.field(n).to_pylist() for n in ("start", "size")))):
                end = start + size + length - 1
                if gone and start <= gone[-1]["end"]:
                    gone[-1]["end"] = max(end, gone[-1]["end"])
                else:
                    gone.append({"start": start, "end": end})
        edges = [0, *(e for g in gone for e in g.values()), len(data)]
        spans.append(gone)
        kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
    return pa.StructArray.from_arrays([
        pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
        ["spans", "kept"])


def drop_repeated_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100, most_compared: int = 20_000,
) -> DataFrame:
    """One row per row of ``docs``: id, removed ``spans`` (byte offsets, end excluded) and ``kept`` bytes.

    Spans that touch are one.  Null texts count as empty; texts under ``length``
    bytes stay whole.  A row that repeats another's id and text is the same
    document again and gets the same result; it does not count as an earlier
    passage.  Different texts may share an id, and null ids come first.
    ``length`` is 31 at least.  Grams with over ``most_compared`` different runs are too many for
    one task; their windows are compared one by one in a shuffle of their own.
    """
    if length < GRAM + 7:
        raise ValueError(f"length must be {GRAM + 7} at least")
    checkpoint_root(docs.sparkSession)
    given = F.col(id_col).cast("bigint")
    texts = docs.select(
        F.coalesce(given, F.lit(-1 << 63)).alias("id"), F.xxhash64(given.isNull(), text_col).alias("twin"),
        given.isNull().alias("unnamed"), F.col(text_col).alias("text"))
    document = ["id", "twin"]
    notes = (
        texts.mapInArrow(lambda b: _list_runs(b, length), _ddl(_RUNS)).repartition("deal")
        .mapInArrow(lambda b: _settle_runs(b, most_compared), _ddl(_NOTES)).checkpoint()
    )

    def fetch(kind: int) -> DataFrame:
        wanted = notes.where(F.col("kind") == kind).groupBy(document).agg(F.collect_list(F.struct("gram", "start", "size")).alias("runs"))
        # left joins keep the shuffle of the texts the same each time, so that Spark reuses it
        return texts.join(wanted.hint("shuffle_hash"), document, "left").mapInArrow(lambda b: _fetch_runs(b, length), _ddl(_SHARED))

    repeats = notes.where(F.col("kind") == REPEAT).select(*document, "start", "size").unionByName(
        fetch(COMPARE).repartition("gram").sortWithinPartitions("gram")
        .mapInArrow(lambda b: _compare_runs(b, length), _ddl(_REPEATS)))
    if not notes.where(F.col("kind") == COMPARE_SPREAD).isEmpty():
        windows = fetch(COMPARE_SPREAD).select(
            *document, "start", "data", F.explode(F.sequence(F.lit(0), F.length("data") - length)).alias("shift"),
        ).select(*document, (F.col("start") + F.col("shift")).alias("start"), F.md5(F.substring("data", F.col("shift") + 1, F.lit(length))).alias("window"))
        first = windows.groupBy("window").agg(F.min(F.struct(*document, "start")).alias("first"))
        repeats = repeats.unionByName(
            windows.join(first, "window").where(F.struct(*document, "start") > F.col("first")).select(*document, "start", F.lit(1).cast("bigint").alias("size")))
    found = repeats.groupBy(document).agg(F.collect_list(F.struct("start", "size")).alias("repeats"))
    cut = F.arrow_udf(lambda t, r: _cut(t, r, length), "struct<spans:array<struct<start:bigint,end:bigint>>,kept:binary>")
    return texts.join(found.hint("shuffle_hash"), document, "left").select(
        F.when(~F.col("unnamed"), F.col("id")).alias(id_col), cut.asNondeterministic()("text", "repeats").alias("cut")).select(id_col, "cut.*")
