"""Physical plans: filters reach the scan, no Python in the row operators, bounded collects."""

import contextlib
import io

from routeprivacy.operators.privacy import privatise
from routeprivacy.operators.routes import route_distribution
from routeprivacy.operators.trips import weighted_trips
from routeprivacy.settings import Noise
from routeprivacy.sources.districts import load_domain
from routeprivacy.sources.visits import typed_visits


def _plan(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _study(spark, folder, size=5):
    raw = spark.read.parquet(f"{folder}/taxi_visits.parquet")
    domain = load_domain(spark.read.parquet(f"{folder}/districts.parquet"), size)
    return weighted_trips(typed_visits(raw), domain), domain


def test_domain_filter_and_pruning_reach_the_scan(spark, sf001):
    trips, domain = _study(spark, sf001)
    plan = _plan(route_distribution(trips, domain))
    assert "PushedFilters: [" in plan and "In(Dest" in plan
    assert "Weather" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_row_operators_stay_in_the_jvm(spark, sf001):
    from routeprivacy.operators.likelihood import likelihood_table

    trips, domain = _study(spark, sf001)
    noisy = privatise(trips, domain, Noise())
    for df in (trips, noisy, route_distribution(trips, domain), likelihood_table(noisy, domain.size, Noise())):
        plan = _plan(df)
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
            assert python_node not in plan


def test_trips_window_runs_on_pre_aggregated_slots(spark, sf001):
    trips, _ = _study(spark, sf001)
    plan = _plan(trips)
    window_at = plan.index("Window [")
    assert "HashAggregate" in plan[window_at:]


def test_no_cross_joins_in_candidate_tables(spark, sf001):
    from routeprivacy.operators.likelihood import endpoint_likelihood, likelihood_table, route_posterior
    from routeprivacy.settings import Noise
    from routeprivacy.sources.districts import route_grid

    reports = spark.read.parquet(f"{sf001}/location_reports.parquet").where("campaign_id = 4102")
    pairs = reports.select("noise_start", "noise_end").dropna()
    plans = [
        _plan(route_posterior(likelihood_table(pairs, 5, Noise()))),
        _plan(endpoint_likelihood(pairs.select(pairs.noise_start.alias("report")), 5, Noise())),
        _plan(route_grid(spark.read.parquet(f"{sf001}/districts.parquet"), 5)),
    ]
    for plan in plans:
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    below_window = plans[0][plans[0].index("Window ["):]
    assert below_window.index("HashAggregate") < below_window.index("Exchange")
