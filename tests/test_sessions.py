"""Taxi sessions from a stream, against a walk over the same visits one by one."""

import datetime as dt
import random

import pytest

from routeprivacy.sources.visits import RAW_VISIT_SCHEMA
from routeprivacy.streaming.sessions import SessionRules, current_sessions, start_sessions

MONDAY = dt.datetime(2026, 3, 2)
HOUR = dt.timedelta(hours=1)


def _visit(taxi, day, time, logged):
    return (taxi, str(day), str(time), None, "1111", None, None, None, None, logged)


def _visits():
    """Made-up visits: a busy taxi, late ones, ones logged before they happen, and rows that name no slot."""
    rng, rows = random.Random(8), []
    for _ in range(400):
        taxi, day, time = rng.choice(["A", "A", "B", "C", " c"]), rng.randint(1, 7), rng.randint(0, 47)
        happened = MONDAY + dt.timedelta(days=day - 1, minutes=30 * time)
        rows.append(_visit(taxi, day, time, happened + rng.choice([-2, 0, 0, 1, 20, 24, 25, 60]) * HOUR))
    rows += [_visit(*odd, MONDAY) for odd in ((None, 1, 1), ("A", 8, 1), ("A", 1, 48), ("A", "x", 1), ("A", "", 1))]
    return sorted(rows * 2, key=lambda r: r[-1])


def _expected(rows, gap, delay):
    sessions, late = [], 0
    times = {}
    for taxi, day, time, *_, logged in rows:
        if taxi is not None and day in "1234567" and day and int(time) < 48:
            happened = MONDAY + dt.timedelta(days=int(day) - 1, minutes=30 * int(time))
            if logged > happened + delay * HOUR:
                late += 1
            else:
                times.setdefault(taxi, []).append(happened)
    for taxi, own in times.items():
        own.sort()
        first, last, n = own[0], own[0], 0
        for t in own:
            if t - last > gap * HOUR / 2:
                sessions.append((taxi, first, last, n))
                first, n = t, 0
            last, n = t, n + 1
        sessions.append((taxi, first, last, n))
    return sorted(sessions), late


@pytest.mark.parametrize("cuts", [1, 5])
def test_sessions_match_a_walk_over_the_visits(spark, scratch, cuts):
    rows, gap = _visits(), 3
    size = -(-len(rows) // cuts)
    for k in range(cuts):  # every batch is a run of its own, restarted from the same checkpoint
        spark.createDataFrame(rows[k * size : (k + 1) * size], RAW_VISIT_SCHEMA).write.mode("append").parquet(f"{scratch}/landing")
        stream = spark.readStream.schema(RAW_VISIT_SCHEMA).parquet(f"{scratch}/landing")
        start_sessions(stream, f"{scratch}/out", f"{scratch}/late", f"{scratch}/ck", SessionRules(max_gap=gap)).awaitTermination()
    expected, late = _expected(rows, gap, 24)
    assert sorted(map(tuple, current_sessions(spark, f"{scratch}/out").collect())) == expected
    assert spark.read.parquet(f"{scratch}/late").count() == late
    if cuts > 1:  # closed sessions are not carried along
        assert spark.read.parquet(f"{scratch}/out").where(f"batch_id = {cuts - 1}").count() < len(expected)


def test_an_empty_stream_has_no_sessions(spark, scratch):
    spark.createDataFrame([_visit(None, 1, 1, MONDAY)], RAW_VISIT_SCHEMA).write.parquet(f"{scratch}/landing")
    stream = spark.readStream.schema(RAW_VISIT_SCHEMA).parquet(f"{scratch}/landing")
    start_sessions(stream, f"{scratch}/out", f"{scratch}/late", f"{scratch}/ck").awaitTermination()
    assert current_sessions(spark, f"{scratch}/out").count() == 0
