"""Edge cases: one location, tiny domains, saturated reports, k beyond the routes."""

import numpy as np
import pytest

from routeprivacy.operators.routes import route_distribution
from routeprivacy.operators.trips import trips, weighted_trips
from routeprivacy.plans import em
from routeprivacy.plans.evaluate import top_routes
from routeprivacy.settings import FIXED, Estimation, Noise
from routeprivacy.sources.districts import load_domain
from routeprivacy.sources.visits import typed_visits
from tests.fixtures import F1_VISITS, districts, histogram, raw_visits


def test_single_location_domain(spark):
    domain = load_domain(districts(spark), 1)
    rows = [("A", "1", str(t), None, "1111", None, None, None, None) for t in range(4)]
    typed = typed_visits(raw_visits(spark, rows))
    assert trips(typed, domain).count() == 3
    dist = route_distribution(weighted_trips(typed, domain), domain).collect()
    assert [(r.origin_start, r.origin_end, r.prob) for r in dist] == [("1", "1", 1.0)]
    fit = em.fit(histogram(spark, [("1", "0", 3)]), em.Problem(0, 1, Noise(), Estimation(0.001, 10)))
    assert np.allclose(fit.normalised(), [[1.0]])


def test_k_above_route_count_returns_every_route(spark):
    domain = load_domain(districts(spark), 3)
    dist = route_distribution(weighted_trips(typed_visits(raw_visits(spark, F1_VISITS)), domain), domain)
    ranked = top_routes(dist, domain, k=50, prob="prob").orderBy("rank").collect()
    assert [r.rank for r in ranked] == [1, 2, 3, 4]
    with pytest.raises(ValueError):
        top_routes(dist, domain, k=0, prob="prob")


def test_saturated_reports_keep_theta_a_distribution(spark):
    h = histogram(spark, [("000", "000", 5), ("111", "111", 3), ("100", "111", 1)])
    fit = em.fit(h, em.Problem(0, 3, Noise(p=0.6, q=0.3), Estimation(0.0, 25, FIXED)), track_likelihood=True)
    assert np.all(fit.theta >= 0) and abs(fit.theta.sum() - 1) < 1e-12
    assert all(b >= a - 1e-9 for a, b in zip(fit.log_likelihoods, fit.log_likelihoods[1:]))


def test_all_reports_identical_routes_nothing_apart(spark):
    h = histogram(spark, [("00", "00", 10)])
    fit = em.fit(h, em.Problem(0, 2, Noise(p=0.5, q=0.25), Estimation(0.0, 5, FIXED)))
    assert np.allclose(fit.theta, 0.25)


def test_null_and_blank_locations_are_bridged(spark):
    domain = load_domain(districts(spark), 2)
    rows = [
        ("A", "1", "1", None, "1111", None, None, None, None),
        ("A", "1", "2", None, "", None, None, None, None),
        ("A", "1", "3", None, None, None, None, None, None),
        ("A", "1", "4", None, " 1114", None, None, None, None),
        ("A", "1", "5", None, "1114", None, None, None, None),
    ]
    got = [tuple(r) for r in trips(typed_visits(raw_visits(spark, rows)), domain).collect()]
    assert got == [("A", 1, 1, "1111", "1114")]
