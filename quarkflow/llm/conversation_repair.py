"""Repair the turn structure of conversations at the least cost.

A good conversation is an optional system turn and then pairs of user and
assistant turns.  Keeping, changing the role of, deleting and inserting turns have
costs, and a weighted grammar describes what each edit leads to.  Its symbols are
pairs of positions in the good pattern ("from after a user turn to after an
assistant turn"), its rules join two such stretches that meet.  Spans of turns are
parsed bottom-up, each length from two spans of half that length, and a cell keeps
the cheapest cost and the edits that reach it.  A stretch can be cut at any turn,
so one cut for each span is enough and time grows with the number of turns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarkflow.session import checkpoint_root

#: Positions in the pattern: at the start, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = POSITIONS = range(4)
#: The role initials that lead from one position to the next.
STEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
LEGAL = {"su", "ua", "au"}
#: Spans of up to so many turns are remembered, as most conversations are built from the same ones.
SHORT = 4

#: Cost and edits of each stretch (from, to), a cell each; None where no edits lead there.
Span = tuple[tuple[int, str] | None, ...]


def join_spans(left: Span, right: Span) -> Span:
    """The span of two neighbours: the cheapest way over any position where their stretches meet; ties by edits."""
    return tuple(
        min((
            (a[0] + b[0], a[1] + b[1])
            for a, b in ((left[4 * start + middle], right[4 * middle + end]) for middle in POSITIONS) if a and b
        ), default=None)
        for start in POSITIONS for end in POSITIONS)


_join_short = lru_cache(maxsize=1 << 14)(join_spans)


def _cells(steps: dict[tuple[int, int], tuple[int, str]]) -> Span:
    return tuple(steps.get((start, end)) for start in POSITIONS for end in POSITIONS)


@lru_cache(maxsize=1)
def insertions() -> Span:
    """The span of no turns: what inserted user and assistant turns alone lead to."""
    one = _cells({(p, p): (0, "") for p in POSITIONS} | {(p, q): (INSERT, "I") for (p, role), q in STEPS.items() if role != "s"})
    return join_spans(one, one)  # more than two insertions in a row never help


@lru_cache(maxsize=64)
def turn_span(initial: str, fault: str) -> Span:
    """The span of one turn, insertions on either side included.

    ``fault`` is ``blank``, ``duplicate``, ``truncated`` or empty; blank and
    duplicate turns must go.
    """
    steps = {(p, p): (DELETE, "D") for p in POSITIONS}
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault else 0
        for (start, role), end in STEPS.items():
            if role == initial:
                steps[start, end] = (extra, "K")
            elif role != "s":
                steps.setdefault((start, end), (extra + REROLE, "R"))
    return join_spans(insertions(), join_spans(_cells(steps), insertions()))


def parse_turns(turns: Iterable[Span]) -> Span:
    """The span of all turns; only spans of ever greater length are held, so memory follows the edits alone."""
    held: list[tuple[int, Span]] = []
    for span in turns:
        length = 1
        while held and held[-1][0] == length:
            span = (_join_short if length <= SHORT else join_spans)(held.pop()[1], span)
            length *= 2
        held.append((length, span))
    out = held.pop()[1] if held else insertions()
    while held:
        out = join_spans(held.pop()[1], out)
    return out


class Part(NamedTuple):
    """What is known of some neighbouring turns of a conversation."""

    conv_id: int | None
    part: int
    first: str
    last: str
    illegal: int
    blank: int
    duplicate: int
    truncated: int
    low: int | None
    high: int | None
    turns: int
    costs: list[int | None]
    edits: list[str | None]

    @property
    def span(self) -> Span:
        return tuple(None if c is None else (c, e) for c, e in zip(self.costs, self.edits))


_PART = pa.schema([
    ("conv_id", pa.int64()), ("part", pa.int32()), ("first", pa.string()), ("last", pa.string()),
    *((n, pa.int64()) for n in ("illegal", "blank", "duplicate", "truncated", "low", "high", "turns")),
    ("costs", pa.list_(pa.int64())), ("edits", pa.list_(pa.string()))])
_PART_DDL = (
    "conv_id bigint, part int, first string, last string, illegal bigint, blank bigint, duplicate bigint, truncated bigint, "
    "low bigint, high bigint, turns bigint, costs array<bigint>, edits array<string>")
_VERDICT = pa.schema([
    ("conv_id", pa.int64()), *((n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])
_VERDICT_DDL = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _packed(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def _parse_part(conv_id: int | None, rows: Iterator[tuple], part: int) -> Part:
    """Parse neighbouring turns, given as (conv_id, turn, initial, fault, copies) in order."""
    first = last = None
    illegal = distinct = 0
    low = high = None
    faults = {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}

    def spans() -> Iterator[Span]:
        nonlocal first, last, illegal, distinct, low, high
        for _, turn, initial, fault, copies in rows:
            illegal += copies - 1 + (last is not None and last + initial not in LEGAL)
            first, last = initial if first is None else first, initial
            if turn is not None:
                distinct += turn != high
                low, high = turn if low is None else low, turn
            for fault in (fault, *[fault if fault == "blank" else "duplicate"] * (copies - 1)):
                faults[fault] += 1
                yield turn_span(initial, fault)

    span = parse_turns(spans())
    return Part(
        conv_id, part, first, last, illegal, faults["blank"], faults["duplicate"], faults["truncated"], low, high, distinct,
        [c and c[0] for c in span], [c and c[1] for c in span])


def _join_parts(parts: list[Part]) -> tuple:
    """One conversation's verdict from its parts in order."""
    whole = parse_turns(p.span for p in parts)
    cost, audit = min(c for c in (whole[4 * START + START], whole[4 * START + ASSISTANT]) if c)
    gaps, high = 0, None
    for p in parts:
        if p.turns:
            gaps += p.high - p.low + 1 - p.turns if high is None else p.high - high - p.turns + (p.low == high)
            high = p.high
    borders = sum(a.last + b.first not in LEGAL for a, b in zip(parts, parts[1:]))
    return (
        parts[0].conv_id, gaps, sum(p.blank for p in parts), sum(p.duplicate for p in parts), sum(p.truncated for p in parts),
        borders + sum(p.illegal for p in parts), cost, audit)


def _plain(turns: DataFrame) -> DataFrame:
    """The turns with ``place``, which orders equal turn numbers and roles; null roles and texts become empty."""
    text = F.coalesce("text", F.lit(""))
    return turns.select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
        F.xxhash64(text).alias("place"))


def _own_fault(text: Column) -> Column:
    return (
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").otherwise(""))


def judge_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: counts of faults, the least ``cost`` of a repair and its ``audit``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are taken by
    turn number, nulls first; equal numbers by role and then by a hash of the text.
    A turn's first fault counts: ``blank`` (nothing visible), ``duplicate`` (role and
    text seen earlier in the conversation), ``truncated`` (no closing mark at the
    end).  ``illegal`` counts neighbours whose roles do not follow each other,
    ``gaps`` missing turn numbers.  ``audit`` has an initial for every edit, in
    order: keep, rerole, delete, insert; of equally cheap repairs the one whose
    audit comes first.  Null ids form a conversation, and null roles and texts are
    empty.  A conversation may span many tasks; repeated turns are counted before
    they are moved.
    """
    checkpoint_root(turns.sparkSession)
    same = ["conv_id", "role", "place"]
    rows = _plain(turns).withColumn("fault", _own_fault(F.col("text"))).groupBy(*same, "turn", "fault").agg(F.count("*").alias("copies"))
    repeated = rows.groupBy(*same).agg(
        F.min("turn").alias("earliest"), F.max(F.col("turn").isNull()).alias("unnumbered"), F.count("*").alias("times"),
    ).where("times > 1").select(*(F.col(c).alias(f"same_{c}") for c in same), "earliest", "unnumbered")
    later = F.col("turn").isNotNull() & (F.col("unnumbered") | (F.col("turn") > F.col("earliest")))
    judged = (
        rows.join(repeated, [F.col(c).eqNullSafe(F.col(f"same_{c}")) for c in same], "left")
        .withColumn("fault", F.when(later & (F.col("fault") != "blank"), "duplicate").otherwise(F.col("fault")))
        .select("conv_id", "turn", "role", "place", F.substring("role", 1, 1).alias("initial"), "fault", "copies").checkpoint()
    )
    order = ["conv_id", "turn", "role", "place"]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        return _packed((_parse_part(c, rows, part) for c, rows in groupby(_rows(batches), lambda r: r[0])), _PART)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _packed((_join_parts([Part(*r) for r in rows]) for _, rows in groupby(_rows(batches), lambda r: r[0])), _VERDICT)

    return (
        judged.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "turn", "initial", "fault", "copies")
        .mapInArrow(parse, _PART_DDL).repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(join, _VERDICT_DDL)
    )


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Apply edits to rows (conv_id, audit, role, text), each conversation's audit coming before its turns."""
    for conv_id, turns in groupby(rows, lambda r: r[0]):
        audit = next(turns)[1]
        system = (len(audit) - audit.count("D")) % 2
        position = 0
        for edit in audit:
            _, _, role, text = (None, None, None, "") if edit == "I" else next(turns)
            if edit == "D":
                continue
            if edit != "K":
                role = "assistant" if (position - system) % 2 else "user"
            yield conv_id, position, edit, role, text
            position += 1


def repair_conversations(turns: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The turns that a repair leaves: ``conv_id``, ``position`` (from 0), ``edit``, ``role``, ``text``.

    ``verdicts`` comes from :func:`judge_conversations` on the same turns.  The
    turns of a conversation leave one task together and in order.  They stream
    through it, so its memory holds the edits of one conversation, not its texts.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
    heads = verdicts.select("conv_id", F.lit(0).alias("kind"), "audit")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _packed(_edited(_rows(batches)), schema)

    return (
        heads.unionByName(_plain(turns).withColumn("kind", F.lit(1)), allowMissingColumns=True)
        .repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "place").select("conv_id", "audit", "role", "text")
        .mapInArrow(apply, "conv_id bigint, position bigint, edit string, role string, text string")
    )


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, the digest of ``role:text`` lines, straight from :func:`repair_conversations`.

    A conversation without turns has no row.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])

    def digest(conv_id: int | None, rows: Iterator[tuple]) -> tuple[int | None, str]:
        out = sha256()
        for _, position, role, text in rows:
            out.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        return conv_id, out.hexdigest()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _packed((digest(c, rows) for c, rows in groupby(_rows(batches), lambda r: r[0])), schema)

    return repaired.select("conv_id", "position", "role", "text").mapInArrow(digests, "conv_id bigint, repaired_sha256 string")
