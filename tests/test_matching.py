"""Exact quantiles, report delays and the last visit before a report, against row-by-row versions."""

import datetime as dt
import random

import pytest

from routeprivacy.operators.matching import delay_summary, match_last_visit, report_delays
from routeprivacy.operators.quantiles import exact_quantiles
from tests.fixtures import districts

WEEK = dt.datetime(2026, 3, 2)


def test_quantiles_of_large_ties_and_wide_ranges(spark):
    rng = random.Random(1)
    groups = {
        ("a", 1): [rng.randrange(-(10**12), 10**12) for _ in range(500)],
        ("a", None): [5] * 99 + [7],
        ("b", 1): [3, 3, 4, 4],
        ("one", 0): [-9],
    }
    rows = [(*key, v) for key, own in groups.items() for v in own] + [("a", 1, None)]
    df = spark.createDataFrame(rows, "name string, kind int, v long").repartition(5)
    got = {(r.name, r.kind, r.percent): r.v for r in exact_quantiles(df, ("name", "kind"), "v", (1, 50, 95, 100)).collect()}
    expected = {(*key, p): sorted(own)[(p * len(own) + 99) // 100 - 1] for key, own in groups.items() for p in (1, 50, 95, 100)}
    assert got == expected
    assert exact_quantiles(df.limit(0), ("name",), "v", (50,)).collect() == []


def test_delays_by_version(spark):
    # Made-up reports: (campaign, version, Day, Time, minutes until arrival)
    sent = [(1, "v1", 1, 0, 5), (1, "v1", 2, 47, 1.5), (1, "v1", 7, 10, -3), (1, None, 1, 0, 60), (2, "v1", 3, 3, 7), (1, "v1", 8, 0, 1), (1, "v1", None, 0, 1)]
    rows = [
        (c, v, day, time, WEEK + dt.timedelta(days=(day or 1) - 1, minutes=30 * time + late)) for c, v, day, time, late in sent
    ]
    df = spark.createDataFrame(rows, "campaign_id long, app_version string, Day int, Time int, received_at timestamp")
    got = {(r.campaign_id, r.app_version): tuple(r)[2:] for r in delay_summary(report_delays(df)).collect()}
    assert got == {(1, "v1"): (3, 1.5, 5.0, 5.0), (1, None): (1, 60.0, 60.0, 60.0), (2, "v1"): (1, 7.0, 7.0, 7.0)}


def test_last_visit_before_each_report(spark):
    rng = random.Random(2)
    places = districts(spark)
    codes = [r.code for r in places.orderBy("position").collect()]
    taxis, slots = ["hot"] * 6 + ["B", "b", None], [None, -5, *range(1, 8)]
    visits = [(rng.choice(taxis), rng.choice(slots), rng.choice([None, 0, 5, 47]), rng.choice([*codes[:3], "zz", None])) for _ in range(120)]
    reports = [(k, rng.choice([1, 2]), rng.choice([*taxis, "none"]), rng.choice(slots), rng.choice([None, 0, 6, 47])) for k in range(80)]
    size = {1: 2, 2: 3}
    reports = [(*r, "".join(rng.choice("01") for _ in range(size[r[1]]))) for r in reports]
    got = match_last_visit(
        spark.createDataFrame(reports, "report_id long, campaign_id long, T_Link_ID string, Day int, Time int, noise_start string"),
        spark.createDataFrame(visits, "T_Link_ID string, Day int, Time int, Dest string").repartition(4),
        spark.createDataFrame(list(size.items()), "campaign_id long, domain_size int"),
        places,
    )
    rows = {r.report_id: tuple(r)[1:] for r in got.collect()}
    assert len(rows) == got.count() == len(reports)
    for k, campaign, taxi, day, time, bits in reports:
        before = [] if None in (taxi, day, time) else [v[1:] for v in visits if v[0] == taxi and None not in v and v[1:3] <= (day, time)]
        expected = (None,) * 5
        if before:
            d, t, dest = max(before)
            known = dest in codes[: size[campaign]]
            expected = (d, t, dest, 48 * (day - d) + time - t, int(bits[codes.index(dest)]) if known else None)
        assert rows[k] == (campaign, *expected)


@pytest.mark.parametrize("run", ["report_delay_by_app_version", "reports_matched_to_visits", "consistent_route_shares"])
def test_runs_over_a_folder(spark, data_dir, run):
    from routeprivacy import runs

    assert getattr(runs, run)(spark, f"{data_dir}/sf0.001").count() > 0
