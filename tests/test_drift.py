"""The permutation test of route drift, against plain Python over made-up reports."""

import hashlib
import random

import numpy as np
import pytest

from routeprivacy.plans.drift import day_limits, route_drift
from tests.fixtures import districts
from tests.test_campaign_estimates import CAMPAIGNS, P, Q, SENT, T0, _tables
from tests.test_reports import CAMPAIGN_SCHEMA, REPORT_SCHEMA


def _statistic(reports):
    """T of (Day, start bits, end bits), one report at a time."""
    x = np.array([[[(int(y) - Q) * (int(z) - Q) / (P - Q) ** 2 for z in end] for y in start] for _, start, end in reports])
    days = np.array([r[0] for r in reports])
    return sum((days == d).sum() * ((x[days == d].mean(axis=0) - x.mean(axis=0)) ** 2).sum() for d in set(days.tolist()))


def _expected(reports, permutations, seed):
    """``reports`` are (report_id, Day, start bits, end bits)."""
    true, days = _statistic([r[1:] for r in reports]), sorted(r[1] for r in reports)
    as_far = 0
    for b in range(1, permutations + 1):
        order = sorted(reports, key=lambda r: hashlib.md5(f"{seed}|{b}|{r[0]}".encode()).hexdigest())
        as_far += _statistic([(d, *r[2:]) for d, r in zip(days, order, strict=True)]) >= true * (1 - 1e-9)
    return len(reports), len(set(days)), pytest.approx(true), (1 + as_far) / (permutations + 1)


def test_drift_matches_plain_python(spark):
    got = {r["campaign_id"]: tuple(r)[1:] for r in route_drift(*_tables(spark), permutations=19, seed=5).collect()}
    own = {c: [(k, day, a, b) for k, (at, _, day, a, b) in enumerate(SENT) if at == c and day is not None] for c in (1, 2)}
    # All reports of the second campaign are from one Day, so there is nothing to compare.
    assert got == {1: _expected(own[1], 19, 5)}


def test_a_shift_is_found_and_none_where_days_are_alike(spark):
    rng = random.Random(6)

    def bits(at):
        return "".join(str(int(rng.random() < (P if k == at else Q))) for k in range(3))

    sent = [(k, 2 + k % 2, rng.randint(1, 7)) for k in range(3000)]
    # In campaign 3 the routes of Days 6 and 7 end elsewhere; in campaign 2 they don't.
    rows = [(k, c, "A", day, 0, bits(0), bits(2 if c == 3 and day > 5 else 1), "v", T0) for k, c, day in sent]
    tables = spark.createDataFrame(rows, REPORT_SCHEMA).repartition(4), spark.createDataFrame(CAMPAIGNS, CAMPAIGN_SCHEMA), districts(spark)
    got = {r["campaign_id"]: tuple(r)[1:] for r in route_drift(*tables, permutations=19).collect()}
    assert got == {c: _expected([(r[0], r[3], r[5], r[6]) for r in rows if r[1] == c], 19, 42) for c in (2, 3)}
    assert got[3][3] == 0.05 and got[2][3] > 0.05


def test_no_reports_no_rows(spark):
    reports, campaigns, places = _tables(spark)
    assert route_drift(reports.limit(0), campaigns, places).count() == 0
    with pytest.raises(ValueError, match="permutations"):
        route_drift(reports, campaigns, places, permutations=0)


def test_day_limits_outside_the_expected_stretch_are_found(spark):
    reports = spark.range(400).selectExpr("1L AS campaign_id", "concat('|', id) AS tail").repartition(3)
    ends = np.array([100, 130, 400])
    got = day_limits(reports, {1: ends}, permutations=5, seed=42, spread=0.2)[1]
    order = [sorted(int(hashlib.md5(f"42|{b}|{k}".encode()).hexdigest()[:15], 16) for k in range(400)) for b in range(1, 6)]
    assert got.tolist() == [[own[n - 1] for n in ends] for own in order]
