"""Each run compared with its plain SQL statement over the same tables."""

import pytest

from routeprivacy import runs
from routeprivacy import sql_definitions as sql
from tests.support import duck, same_rows

D, SMALL, C, SMALL_C = runs.TRIP_D, runs.SMALL_D, runs.CAMPAIGN, runs.SMALL_CAMPAIGN

CASES = {
    "visit_ingest": (runs.visit_ingest, sql.visit_ingest()),
    "visit_quarantine": (runs.visit_quarantine, sql.visit_quarantine()),
    "location_domain": (runs.location_domain, sql.location_domain(D)),
    "domain_coverage": (runs.domain_coverage, sql.domain_coverage(D)),
    "trip_extraction": (runs.trip_extraction, sql.trip_extraction(D)),
    "one_hot_trips": (runs.one_hot_trips, sql.one_hot_trips(D)),
    "true_route_distribution": (runs.true_route_distribution, sql.true_route_distribution(D)),
    "conditional_route_distribution": (runs.conditional_route_distribution, sql.conditional_route_distribution(D)),
    "route_distribution_by_day": (runs.route_distribution_by_day, sql.route_distribution_by_day(D)),
    "route_ids": (runs.route_ids, sql.route_ids(D)),
    "entity_trip_counts": (runs.entity_trip_counts, sql.entity_trip_counts(D)),
    "late_visit_impact": (runs.late_visit_impact, sql.late_visit_impact(D, runs.LATE_CUTOFF)),
    "top_true_routes_by_day": (runs.top_true_routes_by_day, sql.top_true_routes_by_day(D)),
    "report_coverage": (runs.report_coverage, sql.report_coverage()),
    "trip_privatisation": (runs.trip_privatisation, sql.trip_privatisation(D)),
    "randomiser_calibration": (runs.randomiser_calibration, sql.randomiser_calibration(D)),
    "likelihood_table": (runs.likelihood_table, sql.likelihood_table(SMALL)),
    "route_study_end_to_end": (runs.route_study_end_to_end, sql.route_estimation_vs_truth(SMALL)),
    "report_ingest": (runs.report_ingest, sql.report_ingest()),
    "report_quarantine": (runs.report_quarantine, sql.report_quarantine()),
    "report_summary": (runs.report_summary, sql.report_summary()),
    "campaign_report_histogram": (runs.campaign_report_histogram, sql.campaign_report_histogram()),
    "report_bit_rates": (runs.report_bit_rates, sql.report_bit_rates()),
    "report_ones_check": (runs.report_ones_check, sql.report_ones_check()),
    "late_reports": (runs.late_reports, sql.late_reports()),
    "campaign_checks": (runs.campaign_checks, sql.campaign_checks()),
    "campaign_privacy_loss": (runs.campaign_privacy_loss, sql.campaign_privacy_loss()),
    "endpoint_likelihood": (runs.endpoint_likelihood, sql.endpoint_likelihood(SMALL_C)),
    "route_posterior": (runs.route_posterior, sql.route_posterior(SMALL_C)),
    "uniform_prior": (runs.uniform_prior, sql.uniform_prior(C)),
    "em_fixed_iterations_small": (
        lambda s, f: runs.em_fixed_iterations(s, f, campaign_id=SMALL_C, k=5),
        sql.em_fixed_iterations(SMALL_C, 5),
    ),
    "em_estimate_small": (lambda s, f: runs.em_estimate(s, f, campaign_id=SMALL_C), sql.em_estimate(SMALL_C)),
    "em_trace_small": (lambda s, f: runs.em_trace(s, f, campaign_id=SMALL_C), sql.em_trace(SMALL_C)),
    "top_routes_small": (lambda s, f: runs.top_routes(s, f, campaign_id=SMALL_C, k=4), sql.top_routes(SMALL_C, 4)),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_run_matches_statement(spark, sf001, name):
    run, statement = CASES[name]
    got = run(spark, sf001).toPandas()
    expected = duck(sf001).execute(statement).df()
    assert same_rows(got, expected) is None, same_rows(got, expected)
