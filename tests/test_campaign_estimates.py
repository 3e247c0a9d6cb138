"""Campaign estimates against plain NumPy over the same few reports."""

import datetime as dt

import numpy as np
import pytest

from routeprivacy.operators.histogram import taxi_privacy_spend
from routeprivacy.operators.trips import trips
from routeprivacy.plans import campaigns as camp
from routeprivacy.sources.districts import load_domain
from routeprivacy.sources.visits import typed_visits
from tests.fixtures import F1_VISITS, districts, raw_visits
from tests.test_reports import CAMPAIGN_SCHEMA, REPORT_SCHEMA

T0 = dt.datetime(2026, 3, 2)
P, Q = 0.8, 0.2
CAMPAIGNS = [
    (1, "two codes", 2, 1.0, P, Q, 0.001, 100, T0, None),
    (2, "three codes", 3, 1.0, P, Q, 0.001, 100, T0, None),
    (3, "no reports", 3, 1.0, P, Q, 0.001, 100, T0, None),
    (4, "says nothing", 2, 1.0, 0.5, 0.5, 0.001, 100, T0, None),
]
# Made-up device reports (campaign, taxi, Day, start bits, end bits); the last has no Day, the one before a useless campaign.
SENT = [(1, "A", 1, "10", "01")] * 5 + [(1, "B", 2, "11", "01"), (1, "A", 2, "01", "10"), (2, "A", 1, "100", "010")] + [
    (2, "B", 1, "110", "001"), (4, "C", 1, "10", "10"), (1, "B", None, "10", "11")
]


def _tables(spark):
    rows = [(k, c, taxi, day, 0, a, b, "v", T0) for k, (c, taxi, day, a, b) in enumerate(SENT)]
    rows.append(rows[0])  # a resend counts once
    return spark.createDataFrame(rows, REPORT_SCHEMA), spark.createDataFrame(CAMPAIGNS, CAMPAIGN_SCHEMA), districts(spark)


def _fit(sent):
    """Theta and iterations under the likelihood rule, one report and route at a time."""
    d = len(sent[0][3])
    like = np.array([
        [[np.prod([(P if y == "1" else 1 - P) if k == at else (Q if y == "1" else 1 - Q) for k, y in enumerate(bits)]) for at in range(d)]
         for bits in r[3:5]] for r in sent
    ])
    joint = like[:, 0, :, None] * like[:, 1, None, :]
    theta, before, n = np.full((d, d), 1 / d**2), None, 0
    while n < 1000:
        weighted = theta * joint
        total = weighted.sum(axis=(1, 2), keepdims=True)
        if before is None:
            before = np.log(total).mean()
        theta, n = (weighted / total).mean(axis=0), n + 1
        now = np.log((theta * joint).sum(axis=(1, 2))).mean()
        if now - before < 1e-5:
            break
        before = now
    return theta, n


def _grid(rows, value):
    return {(r["origin_start"].index("1"), r["origin_end"].index("1")): r[value] for r in rows}


@pytest.mark.parametrize("campaign", [1, 2])
def test_likelihood_rule(spark, campaign):
    rows = [r for r in camp.estimate_all(*_tables(spark), camp.LIKELIHOOD).collect() if r["campaign_id"] == campaign]
    theta, n = _fit([r for r in SENT if r[0] == campaign])
    assert {r["iterations"] for r in rows} == {n}
    assert _grid(rows, "theta") == pytest.approx(dict(np.ndenumerate(theta)), abs=1e-9)


def test_days_are_fitted_apart(spark):
    rows = camp.estimate_days(*_tables(spark)).collect()
    assert {(r["campaign_id"], r["Day"], r["reports"]) for r in rows} == {(1, 1, 5), (1, 2, 2), (2, 1, 2)}
    theta, _ = _fit([r for r in SENT if r[0] == 1 and r[2] == 2])
    mine = [r for r in rows if (r["campaign_id"], r["Day"]) == (1, 2)]
    assert _grid(mine, "theta") == pytest.approx(dict(np.ndenumerate(theta)), abs=1e-9)


def test_unbiased_shares(spark):
    rows = [r for r in camp.unbiased_estimates(*_tables(spark)).collect() if r["campaign_id"] == 1]
    bits = np.array([[[int(b) for b in side] for side in r[3:5]] for r in SENT if r[0] == 1])
    x = (bits[:, 0, :, None] - Q) * (bits[:, 1, None, :] - Q) / (P - Q) ** 2
    assert _grid(rows, "share") == pytest.approx(dict(np.ndenumerate(x.mean(axis=0))))
    assert _grid(rows, "std_error") == pytest.approx(dict(np.ndenumerate(x.std(axis=0, ddof=1) / np.sqrt(len(x)))))


def test_estimate_beside_reported_trips(spark):
    # Made-up true trips: report 5 runs outside its campaign's two codes, report 6 has no end, 7 is in another campaign.
    true = [(k, "1111", "1114") for k in range(5)] + [(5, "1111", "1117"), (6, "1114", None), (7, "1111", "1117")]
    reported = spark.createDataFrame(true, "report_id long, start string, end string")
    rows = camp.estimate_beside_reported_trips(*_tables(spark), reported).collect()
    first = [r for r in rows if r["campaign_id"] == 1]
    assert len(rows) == 4 + 9
    assert _grid(first, "origin_prob") == {(0, 0): 0, (0, 1): 1, (1, 0): 0, (1, 1): 0}
    assert _grid(first, "noise_prob") == pytest.approx(dict(np.ndenumerate(_fit(SENT[:5])[0])), abs=1e-9)
    other = _grid([r for r in rows if r["campaign_id"] == 2], "origin_prob")
    assert other[0, 2] == 1 and sum(other.values()) == 1


def test_privacy_spend(spark):
    reports, campaigns, _ = _tables(spark)
    campaigns = campaigns.unionByName(spark.createDataFrame([(5, "certain", 2, 1.0, 1.0, Q, 0.001, 100, T0, None)], CAMPAIGN_SCHEMA))
    extra = spark.createDataFrame([(99, 5, "C", 1, 0, "10", "10", "v", T0)], REPORT_SCHEMA)
    got = {r["T_Link_ID"]: r for r in taxi_privacy_spend(reports.unionByName(extra), campaigns).collect()}
    each = 2 * np.log(P * (1 - Q) / (Q * (1 - P)))
    assert (got["A"]["reports"], got["A"]["campaigns"]) == (7, 2)
    assert got["A"]["total_loss"] == pytest.approx(7 * each)
    assert got["C"]["total_loss"] is None


def test_trips_within_a_gap(spark):
    visits, domain = typed_visits(raw_visits(spark, F1_VISITS)), load_domain(districts(spark), 3)
    assert sorted(map(tuple, trips(visits, domain, 2).collect())) == [("A", 1, 0, "1111", "1114"), ("A", 1, 2, "1114", "1117")]
    # 44 half hours lie between the taxi's visits of two days; a visit without a Time is never near.
    assert ("A", 1, 4, "1117", "1117") in set(map(tuple, trips(visits, domain, 44).collect()))
    with pytest.raises(ValueError):
        trips(visits, domain, -1)
