import pytest

from routeprivacy.operators import routes
from routeprivacy.operators.trips import weighted_trips
from routeprivacy.plans.evaluate import top_routes
from routeprivacy.sources.districts import load_domain, location_domain, route_grid
from routeprivacy.settings import SettingsError
from routeprivacy.sources.visits import typed_visits
from tests.fixtures import F1_VISITS, districts, raw_visits


def _weighted(spark, size=3):
    domain = load_domain(districts(spark), size)
    return weighted_trips(typed_visits(raw_visits(spark, F1_VISITS)), domain), domain


def test_distribution_and_ids(spark):
    trips, domain = _weighted(spark)
    dist = routes.route_ids(routes.route_distribution(trips, domain))
    got = sorted((r.id, r.origin_start, r.origin_end, round(r.prob, 12)) for r in dist.collect())
    assert got == [(1, "001", "001", 0.2), (2, "010", "001", 0.2), (3, "010", "100", 0.2), (4, "100", "010", 0.4)]
    counts = {(r.origin_start, r.origin_end): r["count"] for r in routes.route_counts(trips, domain).collect()}
    assert counts[("100", "010")] == 2 and sum(counts.values()) == 5


def test_top_two_routes_break_ties_by_bit_string(spark):
    trips, domain = _weighted(spark)
    dist = routes.route_distribution(trips, domain)
    top = top_routes(dist, domain, k=2, prob="prob").orderBy("rank").collect()
    assert [(r.rank, r.start_code, r.end_code) for r in top] == [(1, "1111", "1114"), (2, "1117", "1117")]


def test_conditional_and_by_day_sum_to_one(spark, odd):
    raw = spark.read.parquet(f"{odd}/taxi_visits.parquet")
    domain = load_domain(spark.read.parquet(f"{odd}/districts.parquet"), 15)
    trips = weighted_trips(typed_visits(raw), domain)
    cond = routes.conditional_route_distribution(trips, domain).groupBy("origin_start").sum("prob").collect()
    assert all(abs(r[1] - 1) < 1e-9 for r in cond)
    day = routes.route_distribution_by_day(trips, domain).groupBy("Day").sum("prob").collect()
    assert all(abs(r[1] - 1) < 1e-9 for r in day)


def test_empty_trips_give_no_rows(spark):
    domain = load_domain(districts(spark), 3)
    trips = weighted_trips(typed_visits(raw_visits(spark, [("A", "1", "1", None, "1111", None, None, None, None)])), domain)
    assert routes.route_distribution(trips, domain).count() == 0


def test_domain_bounds(spark):
    d = districts(spark)
    assert location_domain(d, 99).count() == 5
    rows = location_domain(d, 2).orderBy("position").collect()
    assert [(r.position, r.code, r.one_hot) for r in rows] == [(0, "1111", "10"), (1, "1114", "01")]
    assert route_grid(d, 3).count() == 9
    with pytest.raises(SettingsError):
        load_domain(d, 0)


def test_entity_trip_counts(spark):
    trips, _ = _weighted(spark)
    got = {r.T_Link_ID: (r.trips, r.routes) for r in routes.entity_trip_counts(trips).collect()}
    assert got == {"A": (3, 3), "B": (1, 1), "D": (1, 1)}
