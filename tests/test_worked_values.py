"""Operators of the study on a few rows, with values worked out by hand or one at a time."""

import numpy as np
import pytest

from routeprivacy.operators.histogram import distinct_pairs
from routeprivacy.operators.likelihood import route_posterior
from routeprivacy.operators.trips import domain_visits
from routeprivacy.plans.evaluate import estimate_error, estimate_vs_truth, with_ranks
from routeprivacy.plans.pipeline import run_route_study
from routeprivacy.plans.study import estimate_beside_truth, noisy_trips
from routeprivacy.settings import Estimation, Noise
from routeprivacy.sources.districts import load_domain
from routeprivacy.sources.visits import typed_visits
from tests.fixtures import F1_TRIPS, F1_VISITS, districts, raw_visits

ROUTE = "origin_start string, origin_end string"
CODES = ["1111", "1114", "1117"]
NOISE = Noise(p=0.8, q=0.1)


def _key(row):
    return tuple((v is not None, v) for v in row)


def test_visits_of_the_domain(spark):
    raw = raw_visits(spark, [*F1_VISITS, F1_VISITS[0], ("E", "1", "1", None, " 1111", None, None, None, None)])
    got = domain_visits(typed_visits(raw), load_domain(districts(spark), 3))
    assert got.columns == ["T_Link_ID", "Day", "Time", "start"]
    # Rows without a taxi or Time stay; so does the repeated first one.
    expected = [
        ("A", 1, 2, "1114"), ("A", 1, 2, "1114"), ("A", 1, 0, "1111"), ("A", 1, 4, "1117"), ("A", 2, 0, "1117"), ("B", 1, 5, "1111"),
        ("B", 7, 47, "1114"), ("C", 3, 10, "1111"), ("D", 1, 1, "1114"), ("D", 2, None, "1111"), ("D", 2, 5, "1117"),
        (None, 1, 1, "1111"), (None, 1, 2, "1114"),
    ]
    assert sorted(map(tuple, got.collect()), key=_key) == sorted(expected, key=_key)


def test_distinct_report_pairs(spark):
    rows = [("10", "01", 1), ("10", "01", 2), ("01", "10", 3), ("10", "10", 4)]
    got = distinct_pairs(spark.createDataFrame(rows, "noise_start string, noise_end string, report_id long"))
    assert sorted(map(tuple, got.collect())) == [("01", "10"), ("10", "01"), ("10", "10")]


def test_posterior_under_a_prior_that_leaves_routes_out(spark):
    likelihoods = [("x", "y", "10", "10", 0.4), ("x", "y", "10", "01", 0.1), ("x", "y", "01", "01", 0.3), ("z", "y", "10", "10", 0.0)]
    df = spark.createDataFrame(likelihoods, f"noise_start string, noise_end string, {ROUTE}, prob double")
    theta = spark.createDataFrame([("10", "10", 0.25), ("10", "01", 0.5), ("01", "10", 0.25)], f"{ROUTE}, theta double")
    got = {tuple(r)[:4]: r["e_step_result"] for r in route_posterior(df, theta).collect()}
    # Weights 0.25 * 0.4 and 0.5 * 0.1; no route explains the pair (z, y).
    expected = {("x", "y", "10", "10"): 2 / 3, ("x", "y", "10", "01"): 1 / 3, ("z", "y", "10", "10"): None}
    assert got == {k: v if v is None else pytest.approx(v) for k, v in expected.items()}


def test_estimate_beside_truth_and_its_error(spark):
    truth = spark.createDataFrame([("a", "a", 0.5), ("a", "b", 0.3), ("b", "a", 0.2)], f"{ROUTE}, prob double")
    estimate = spark.createDataFrame([("a", "b", 0.4), ("a", "a", 0.4), ("b", "b", 0.2)], f"{ROUTE}, theta double")
    known = [("a", "a", 0.5, 0.4), ("a", "b", 0.3, 0.4), ("b", "a", 0.2, 0.0)]
    assert sorted(map(tuple, estimate_vs_truth(estimate, truth).collect())) == known
    both = estimate_vs_truth(estimate, truth, full=True)
    assert sorted(map(tuple, both.collect())) == [*known, ("b", "b", 0.0, 0.2)]
    ranks = {tuple(r)[:2]: tuple(r)[2:] for r in with_ranks(both).collect()}
    assert ranks == {("a", "a"): (1, 1), ("a", "b"): (2, 2), ("b", "a"): (3, 4), ("b", "b"): (4, 3)}
    for k, shared in ((1, 1), (3, 2), (4, 4)):
        assert tuple(estimate_error(both, k).first()) == (pytest.approx(0.3), pytest.approx(0.2), shared)


def _estimate(reports, noise, estimation):
    """Expectation-maximisation over (start bits, end bits), one report and route at a time."""
    d, theta = len(CODES), np.full((len(CODES),) * 2, 1 / len(CODES) ** 2)

    def chance(bits, at):
        ones = [noise.p if k == at else noise.flip for k in range(d)]
        return np.prod([one if bit == "1" else 1 - one for bit, one in zip(bits, ones, strict=True)])

    for _ in range(estimation.max_iterations):
        new = np.zeros_like(theta)
        for start, end in reports:
            weight = np.array([[theta[i, j] * chance(start, i) * chance(end, j) for j in range(d)] for i in range(d)])
            new += weight / weight.sum() / len(reports)
        change, theta = np.abs(new - theta).max(), new
        if change < estimation.threshold:
            break
    return theta / theta.sum()


def test_the_fourth_job_matches_plain_python(spark, scratch):
    raw, places = raw_visits(spark, F1_VISITS), districts(spark)
    estimation = Estimation(threshold=0.01, max_iterations=40)
    reports = [(r["noise_start"], r["noise_end"]) for r in noisy_trips(raw, places, 3, NOISE).collect()]
    assert len(reports) == len(F1_TRIPS)
    theta = _estimate(reports, NOISE, estimation)
    expected = {}
    for *_, start, end in F1_TRIPS:
        at = CODES.index(start), CODES.index(end)
        route = tuple("".join(str(int(k == i)) for k in range(3)) for i in at)
        share = expected.get(route, (0, 0))[0] + 1 / len(F1_TRIPS)
        expected[route] = (share, pytest.approx(theta[at], abs=1e-9))
    result, _ = estimate_beside_truth(raw, places, 3, NOISE, estimation)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in result.collect()} == {k: (pytest.approx(s), t) for k, (s, t) in expected.items()}
    for fmt in ("parquet", "csv"):
        rows = run_route_study(raw, places, 3, f"{scratch}/{fmt}", NOISE, estimation, fmt).collect()
        assert {tuple(r)[:2]: tuple(r)[2:] for r in rows} == {k: (pytest.approx(s), t) for k, (s, t) in expected.items()}
    assert spark.read.option("header", True).csv(f"{scratch}/csv/noisy").count() == len(F1_TRIPS)
