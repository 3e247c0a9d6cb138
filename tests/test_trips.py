import random

import duckdb
import pandas as pd

from routeprivacy.operators.trips import EXPAND_CHUNK, expand, trips, weighted_trips
from routeprivacy.sources.districts import load_domain
from routeprivacy.sources.visits import typed_visits
from tests.fixtures import F1_TRIPS, F1_VISITS, districts, raw_visits


def _trips(spark, rows, size=3):
    domain = load_domain(districts(spark), size)
    return trips(typed_visits(raw_visits(spark, rows)), domain)


def test_worked_example(spark):
    got = sorted(tuple(r) for r in _trips(spark, F1_VISITS).collect())
    assert got == sorted(F1_TRIPS)


def test_repeated_and_tied_visits(spark):
    rows = [
        ("A", "1", "0", None, "1111", None, None, None, None),
        ("A", "1", "0", None, "1111", None, None, None, None),
        ("A", "1", "0", None, "1111", None, None, None, None),
        ("A", "1", "0", None, "1114", None, None, None, None),
        ("A", "1", "1", None, "1111", None, None, None, None),
        ("a", "1", "2", None, "1117", None, None, None, None),
        ("A ", "1", "3", None, "1117", None, None, None, None),
    ]
    got = sorted(tuple(r) for r in _trips(spark, rows).collect())
    assert got == sorted(
        [
            ("A", 1, 0, "1111", "1111"),
            ("A", 1, 0, "1111", "1111"),
            ("A", 1, 0, "1111", "1114"),
            ("A", 1, 0, "1114", "1111"),
        ]
    )


def _naive(rows, codes):
    df = pd.DataFrame(rows, columns=["T_Link_ID", "Day", "Time", "Dest"])
    return duckdb.sql(
        f"""
        WITH k AS (SELECT * FROM df WHERE Dest IN ({",".join(repr(c) for c in codes)})),
        l AS (SELECT T_Link_ID, Day, Time, Dest AS start,
              lead(Dest) OVER (PARTITION BY T_Link_ID ORDER BY Day NULLS FIRST, Time NULLS FIRST, Dest) AS "end" FROM k)
        SELECT * FROM l WHERE T_Link_ID IS NOT NULL AND Day IS NOT NULL AND Time IS NOT NULL AND "end" IS NOT NULL
        """
    ).fetchall()


def test_matches_row_at_a_time_lead(spark):
    rng = random.Random(7)
    taxis = ["hot"] * 30 + ["t1", "t2", "t3", None]
    dests = ["1111", "1114", "1117", "1120", None, "", " 1111"]
    rows = []
    for _ in range(600):
        day = rng.choice([None, "1", "2", "3"])
        time = rng.choice([None, "0", "1", "2"])
        rows.append((rng.choice(taxis), day, time, None, rng.choice(dests), None, None, None, None))
    got = sorted(tuple(r) for r in _trips(spark, rows).collect())
    typed = [
        (r[0], None if r[1] is None else int(r[1]), None if r[2] is None else int(r[2]), r[4]) for r in rows
    ]
    expected = sorted(tuple(r) for r in _naive(typed, ["1111", "1114", "1117"]))
    assert got == expected


def test_expand_splits_large_weights(spark):
    n = EXPAND_CHUNK * 2 + 17
    df = spark.createDataFrame([("x", n), ("y", 1), ("z", EXPAND_CHUNK)], "k string, weight long")
    counts = {r.k: r["count"] for r in expand(df).groupBy("k").count().collect()}
    assert counts == {"x": n, "y": 1, "z": EXPAND_CHUNK}


def test_weights_sum_to_trip_count(spark, odd):
    raw = spark.read.parquet(f"{odd}/taxi_visits.parquet")
    domain = load_domain(spark.read.parquet(f"{odd}/districts.parquet"), 15)
    typed = typed_visits(raw)
    weighted = weighted_trips(typed, domain)
    total = weighted.agg({"weight": "sum"}).first()[0]
    assert total == trips(typed, domain).count()
