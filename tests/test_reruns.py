"""Runs with other inputs or parameters in the same session leave each other alone."""

import os

from routeprivacy import runs
from routeprivacy.sources.visits import RAW_VISIT_SCHEMA, ingest_visits, read_typed_visits


def test_resume_after_a_run_on_other_input(spark, data_dir, sf001):
    runs.em_resume(spark, os.path.join(data_dir, "sf0.001"), campaign_id=4105).collect()
    resumed = {(r["origin_start"], r["origin_end"]): r["theta"] for r in runs.em_resume(spark, sf001, campaign_id=4105).collect()}
    whole = {(r["origin_start"], r["origin_end"]): r["theta"] for r in runs.em_estimate(spark, sf001, campaign_id=4105).collect()}
    assert resumed.keys() == whole.keys()
    assert max(abs(resumed[k] - whole[k]) for k in whole) < 1e-9


def test_results_with_other_parameters_stay_readable(spark, sf001):
    small = runs.true_route_distribution(spark, sf001, size=5)
    runs.true_route_distribution(spark, sf001, size=15)
    assert 0 < small.count() <= 25


def test_ingest_counts_what_it_reads(spark, scratch):
    row = ("a", "1", "2", None, "2202", None, None, None, None, None)
    raw = spark.createDataFrame([row, (*row[:1], "x", *row[2:]), (*row[:2], "3.0", *row[3:])], RAW_VISIT_SCHEMA)
    assert ingest_visits(raw, f"{scratch}/visits") == {"read": 3, "kept": 1, "quarantined": 2}
    assert [(r["Day"], r["Time"]) for r in read_typed_visits(spark, f"{scratch}/visits").collect()] == [(1, 2)]
    assert ingest_visits(raw.limit(0), f"{scratch}/empty")["kept"] == 0
