import datetime as dt
import os

from routeprivacy.operators.histogram import late_reports, report_histogram, report_summary
from routeprivacy.sources.campaigns import campaign_checks, campaign_privacy_loss
from routeprivacy.sources.reports import ingest_reports, read_clean_reports, report_quarantine, valid_reports
from tests.fixtures import districts

T0 = dt.datetime(2026, 3, 3, 12, 0)

# Invented device reports: resends, unknown campaigns, bad widths and characters.
REPORTS = [
    (1, 10, "A", 1, 0, "101", "010", "v1", T0),
    (1, 10, "A", 1, 0, "101", "010", "v1", T0),
    (2, 10, "B", 1, 1, "101", "010", "v1", T0 + dt.timedelta(days=9)),
    (3, 10, "C", 1, 2, "10", "010", "v1", T0),
    (4, 10, "C", 1, 2, "1a1", "010", "v1", T0),
    (5, 10, "C", 1, 2, "1 1", "0101", "v1", T0),
    (6, 99, "C", 1, 2, "101", "010", "v1", T0),
    (7, None, "C", 1, 2, "101", "010", "v1", T0),
    (8, 10, "C", 1, 2, None, "010", "v1", T0),
    (9, 10, "C", 1, 2, "1١" + "1", "010", "v1", T0),
    (10, 11, "D", 1, 3, "00000", "11111", "v2", T0),
]

CAMPAIGNS = [
    (10, "three", 3, 1.0, 0.5, None, 0.001, 100, T0 - dt.timedelta(days=1), T0 + dt.timedelta(days=5)),
    (11, "five", 5, 0.6931471805599453, 0.5, None, 0.001, 100, T0 - dt.timedelta(days=1), None),
    (12, "bad p", 5, 1.0, 1.0, None, 0.001, 100, T0, None),
    (13, "too wide", 99, 1.0, 0.5, 0.2, 0.001, 100, T0, None),
    (14, "negative", 3, 1.0, 0.5, 0.2, -1.0, 100, T0, None),
]

REPORT_SCHEMA = (
    "report_id bigint, campaign_id bigint, T_Link_ID string, Day int, Time int, noise_start string, "
    "noise_end string, app_version string, received_at timestamp"
)
CAMPAIGN_SCHEMA = (
    "campaign_id bigint, name string, domain_size int, epsilon double, keep_prob double, flip_prob double, "
    "threshold double, max_iterations int, starts_at timestamp, ends_at timestamp"
)


def _inputs(spark):
    return spark.createDataFrame(REPORTS, REPORT_SCHEMA), spark.createDataFrame(CAMPAIGNS, CAMPAIGN_SCHEMA)


def test_validation_and_quarantine(spark):
    reports, campaigns = _inputs(spark)
    valid = sorted(r.report_id for r in valid_reports(reports, campaigns).collect())
    assert valid == [1, 2, 10]
    reasons = {r.report_id: r.reason for r in report_quarantine(reports, campaigns).collect()}
    assert reasons == {
        3: "wrong_width",
        4: "bad_character",
        5: "wrong_width",
        6: "unknown_campaign",
        7: "unknown_campaign",
        8: "missing_report",
        9: "bad_character",
    }
    assert len(valid) + len(reasons) == reports.select("report_id").distinct().count()


def test_histogram_counts_resends_once(spark):
    reports, campaigns = _inputs(spark)
    hist = report_histogram(valid_reports(reports, campaigns), by_campaign=True).collect()
    assert sorted(tuple(r) for r in hist) == [(10, "101", "010", 2), (11, "00000", "11111", 1)]


def test_ingest_writes_partitioned_clean_reports(spark, scratch):
    reports, campaigns = _inputs(spark)
    counts = ingest_reports(reports, campaigns, f"{scratch}/ingest")
    assert counts == {"clean": 3, "quarantined": 7}
    again = ingest_reports(reports, campaigns, f"{scratch}/ingest")
    assert again == counts
    clean = read_clean_reports(spark, f"{scratch}/ingest")
    assert clean.columns[:2] == ["report_id", "campaign_id"] and clean.count() == 3
    assert sorted(os.listdir(f"{scratch}/ingest/outcome=clean")) == ["campaign_id=10", "campaign_id=11"]


def test_summary_and_late_reports(spark):
    reports, campaigns = _inputs(spark)
    summary = {r.campaign_id: r for r in report_summary(reports, campaigns).collect()}
    assert (summary[10].n_reports, summary[10].min_width, summary[10].max_width, summary[10].width_ok) == (2, 2, 4, False)
    assert summary[11].width_ok and summary[12].min_width is None and not summary[12].width_ok
    late = {r.campaign_id: r for r in late_reports(reports, campaigns).collect()}
    assert set(late) == {10}
    assert (late[10].on_time, late[10].late) == (1, 1)
    assert abs(late[10].max_late_hours - 4 * 24) < 1e-9


def test_campaign_checks(spark):
    _, campaigns = _inputs(spark)
    checks = {r.campaign_id: r for r in campaign_checks(campaigns, districts(spark)).collect()}
    assert checks[10].valid and checks[10].reason is None
    assert abs(checks[10].q - 0.36787944117144233) < 1e-15
    assert (checks[11].reason, checks[12].reason, checks[13].reason, checks[14].reason) == (
        "p_equals_q",
        "p_range",
        "domain_size",
        "limits",
    )
    loss = {r.campaign_id: r for r in campaign_privacy_loss(campaigns).collect()}
    assert abs(loss[10].per_endpoint_loss - 0.5413) < 1e-4 and abs(loss[10].per_trip_loss - 2 * loss[10].per_endpoint_loss) < 1e-12
    assert loss[12].per_endpoint_loss is None
