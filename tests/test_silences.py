"""Silence reports of a stream against a plain scan of all records, over batches, restarts and repeats."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from quarkflow.streaming.silences import start_silence_reports

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
SCHEMA = "run_number long, event_id long, reco_version int, ingested_at timestamp"
GAP = dt.timedelta(hours=6)
TICK = dt.timedelta(microseconds=1)


def plain_silences(rows: list[tuple]) -> set[tuple]:
    now, out = max(r[3] for r in rows), set()
    for run in {r[0] for r in rows}:
        times = sorted((t, e, v) for r, e, v, t in set(rows) if r == run)
        since = 0
        for i, (t, _, _) in enumerate(times):
            if (times[i + 1][0] if i + 1 < len(times) else now) - t >= GAP:
                out.add((run, t, times[since][0], i + 1 - since))
                since = i + 1
    return out


def stream(spark, scratch, batches: list[list[tuple]]) -> list[list[tuple]]:
    """All silences on file after each batch, the query being stopped and restarted between them."""
    seen = []
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, SCHEMA).write.parquet(f"{scratch}/in/b{i:03d}")
        rows = spark.readStream.schema(SCHEMA).parquet(f"{scratch}/in/*")
        start_silence_reports(rows, "run_number", ["event_id", "reco_version"], "ingested_at", f"{scratch}/out", f"{scratch}/cp").awaitTermination()
        found = spark.read.parquet(f"{scratch}/out").collect()
        seen.append([(r.run_number, r.silent_since.astimezone(dt.timezone.utc), r.delivering_since.astimezone(dt.timezone.utc), r.n_records)
                     for r in found])
    return seen


def test_a_gap_of_exactly_six_hours_is_a_silence(spark, scratch):
    rows = [(1, 1, 1, START), (1, 1, 1, START), (1, 2, 1, START + GAP), (1, 3, 1, START + 2 * GAP - TICK), (2, 4, 1, START + TICK),
            (3, 5, 1, START + 2 * GAP), (3, 6, 1, START + 2 * GAP + TICK)]
    first, second = stream(spark, scratch, [rows[:1] + rows[4:5], rows])
    assert first == []
    assert sorted(second) == [(1, START, START, 1), (2, START + TICK, START + TICK, 1)] and set(second) == plain_silences(rows)


def test_reports_before_the_run_resumes(spark, scratch):
    rows = [(1, 1, 1, START), (2, 2, 1, START + GAP), (1, 3, 1, START + 2 * GAP), (1, 4, 1, START + 2 * GAP)]
    seen = stream(spark, scratch, [rows[:2], rows[2:3], rows[3:]])  # the last two have the same time
    assert seen[0] == [(1, START, START, 1)]
    assert len(seen[-1]) == 2 and set(seen[-1]) == plain_silences(rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_scan_of_all_records(spark, scratch, seed):
    draw = random.Random(seed)
    rows, now = [], START
    for i in range(400):
        now += dt.timedelta(seconds=int(draw.expovariate(1 / 2400)))
        rows += [(draw.choice([1, 1, 1, 2, 3, 4]), i, draw.choice([1, 2]), now)] * draw.choice([1, 1, 2])
    cuts = [0, *sorted(draw.sample(range(1, len(rows)), 3)), len(rows)]
    batches = [rows[a:b] for a, b in zip(cuts, cuts[1:])]
    final = stream(spark, scratch, [*batches, batches[0]])[-1]  # the first batch lands twice
    assert len(final) == len(set(final)) and set(final) == plain_silences(rows) and len(final) > 5
