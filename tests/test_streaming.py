"""Streaming jobs fed batch by batch from a landing folder the test writes."""

import datetime as dt

from pyspark.sql import functions as F

from routeprivacy.operators.trips import trips
from routeprivacy.settings import Noise
from routeprivacy.sources.campaigns import usable_campaigns
from routeprivacy.sources.districts import load_domain
from routeprivacy.sources.visits import RAW_VISIT_SCHEMA, typed_visits
from routeprivacy.streaming import reports as report_streams
from routeprivacy.streaming import visits as visit_streams
from tests.fixtures import F1_VISITS, districts, raw_visits

T0 = dt.datetime(2026, 3, 2)


def _visit_rows(rows):
    return [tuple(r) + (T0 + dt.timedelta(minutes=i),) for i, r in enumerate(rows)]


def _land_and_run(spark, root, batches, start, schema):
    landing = f"{root}/landing"
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        start(stream).awaitTermination()


def test_late_visit_replaces_trips(spark, scratch):
    domain = load_domain(districts(spark), 3)
    rows = _visit_rows(F1_VISITS)
    # The visit at slot (1, 2) arrives last, after the trip 1111 -> 1117 it splits was emitted.
    late = [r for r in rows if r[0] == "A" and r[2] == "2"]
    early = [r for r in rows if r not in late]
    batches = [early[:6], early[6:], late]

    def start(stream):
        return visit_streams.start_noisy_trips(stream, domain, Noise(), f"{scratch}/changes", f"{scratch}/ck")

    _land_and_run(spark, scratch, batches, start, RAW_VISIT_SCHEMA)
    got = visit_streams.current_noisy_trips(spark, f"{scratch}/changes")
    batch = trips(typed_visits(raw_visits(spark, F1_VISITS)), domain)
    assert sorted(map(tuple, got.select("T_Link_ID", "Day", "Time", "start", "end").collect())) == sorted(
        map(tuple, batch.collect())
    )
    withdrawn = spark.read.parquet(f"{scratch}/changes").where(F.col("delta") < 0).collect()
    assert [(r.T_Link_ID, r.start, r.end) for r in withdrawn] == [("A", "1111", "1117")]
    counts = visit_streams.current_route_counts(spark, f"{scratch}/changes", domain)
    assert counts.agg(F.sum("count")).first()[0] == 5


def test_visit_ingest_keeps_repeats_and_resumes(spark, scratch):
    rows = _visit_rows(F1_VISITS)
    rows = rows + [rows[0], ("E", "x", "1", None, "1111", None, None, None, None, T0)]

    def start(stream):
        return visit_streams.start_visit_ingest(stream, f"{scratch}/typed", f"{scratch}/quarantine", f"{scratch}/ck")

    _land_and_run(spark, scratch, [rows[:5], rows[5:]], start, RAW_VISIT_SCHEMA)
    typed = visit_streams.read_batches(spark, f"{scratch}/typed")
    quarantine = visit_streams.read_batches(spark, f"{scratch}/quarantine")
    assert typed.count() == len(rows) - 1 and quarantine.count() == 1


REPORT_SCHEMA = (
    "report_id bigint, campaign_id bigint, T_Link_ID string, Day int, Time int, noise_start string, "
    "noise_end string, app_version string, received_at timestamp"
)
CAMPAIGN_SCHEMA = (
    "campaign_id bigint, name string, domain_size int, epsilon double, keep_prob double, flip_prob double, "
    "threshold double, max_iterations int, starts_at timestamp, ends_at timestamp"
)


def test_resends_count_once_across_batches(spark, scratch):
    # Invented device reports; report 1 is resent in a later batch.
    first = [(1, 7, "A", 1, 0, "10", "01", "v", T0), (2, 7, "B", 1, 0, "10", "01", "v", T0)]
    second = [(1, 7, "A", 1, 0, "10", "01", "v", T0), (3, 7, "B", 1, 1, "1x", "01", "v", T0), (4, 8, "C", 1, 1, "11", "00", "v", T0)]
    campaigns = spark.createDataFrame([(7, "c", 2, 1.0, 0.5, 0.25, 0.001, 100, T0, None)], CAMPAIGN_SCHEMA)

    def start(stream):
        return report_streams.start_report_histogram(stream, campaigns, f"{scratch}/updates", f"{scratch}/ck")

    _land_and_run(spark, scratch, [first, second], start, REPORT_SCHEMA)
    hist = report_streams.current_histogram(spark, f"{scratch}/updates").collect()
    assert [tuple(r) for r in hist] == [(7, "10", "01", 2)]


def test_histogram_snapshots_give_the_same_counts(spark, scratch, monkeypatch):
    monkeypatch.setattr(report_streams, "SNAPSHOT_EVERY", 2)
    campaigns = spark.createDataFrame([(7, "c", 2, 1.0, 0.5, 0.25, 0.001, 100, T0, None)], CAMPAIGN_SCHEMA)
    # Invented device reports spread over five micro-batches, with a resend in the last.
    batches = [[(i * 10 + j, 7, "A", 1, j, ["10", "01", "11"][j % 3], "01", "v", T0) for j in range(3)] for i in range(5)]
    batches[-1].append(batches[0][0])

    def start(stream):
        return report_streams.start_report_histogram(stream, campaigns, f"{scratch}/updates", f"{scratch}/ck")

    _land_and_run(spark, scratch, batches, start, REPORT_SCHEMA)
    assert spark.read.parquet(f"{scratch}/updates/_snapshots").select("batch_id").distinct().count() >= 1
    hist = {(r.noise_start, r.noise_end): r["count"] for r in report_streams.current_histogram(spark, f"{scratch}/updates").collect()}
    assert hist == {("10", "01"): 5, ("01", "01"): 5, ("11", "01"): 5}


def test_trip_snapshots_give_the_same_trips(spark, scratch, monkeypatch):
    monkeypatch.setattr(visit_streams, "SNAPSHOT_EVERY", 2)
    domain = load_domain(districts(spark), 3)
    rows = _visit_rows(F1_VISITS)
    batches = [rows[i : i + 3] for i in range(0, len(rows), 3)]

    def start(stream):
        return visit_streams.start_noisy_trips(stream, domain, Noise(), f"{scratch}/changes", f"{scratch}/ck")

    _land_and_run(spark, scratch, batches, start, RAW_VISIT_SCHEMA)
    assert spark.read.parquet(f"{scratch}/changes/_snapshots").select("batch_id").distinct().count() >= 1
    got = visit_streams.current_noisy_trips(spark, f"{scratch}/changes").select("T_Link_ID", "Day", "Time", "start", "end")
    batch = trips(typed_visits(raw_visits(spark, F1_VISITS)), domain)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))


def _only_ids_on_disk(spark, scratch, start):
    """Run ``start(stream, campaigns)`` over invented reports; its state must be their ids alone, kept in RocksDB."""
    campaigns = spark.createDataFrame([(7, "c", 2, 1.0, 0.5, 0.25, 0.001, 100, T0, None)], CAMPAIGN_SCHEMA)
    rows = [(i, 7, "A", 1, 0, "10", "01", "v", T0) for i in range(5)]
    spark.createDataFrame([*rows, rows[0]], REPORT_SCHEMA).write.parquet(f"{scratch}/landing")
    query = start(spark.readStream.schema(REPORT_SCHEMA).parquet(f"{scratch}/landing"), campaigns)
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert state.numRowsTotal == 5
    assert any(name.startswith("rocksdb") for name in state.customMetrics)
    assert spark.conf.get(report_streams.STATE_STORE, None) is None


def test_histogram_stream_remembers_only_ids(spark, scratch):
    def start(stream, campaigns):
        return report_streams.start_report_histogram(stream, campaigns, f"{scratch}/updates", f"{scratch}/ck")

    _only_ids_on_disk(spark, scratch, start)


def test_estimate_stream_remembers_only_ids(spark, scratch):
    def start(stream, campaigns):
        settings = usable_campaigns(campaigns, districts(spark))
        return report_streams.start_estimate_refresh(
            stream, campaigns, settings, f"{scratch}/updates", f"{scratch}/estimates", f"{scratch}/ck"
        )

    _only_ids_on_disk(spark, scratch, start)
    estimate = report_streams.current_estimates(spark, f"{scratch}/estimates")
    assert estimate.count() == 4 and abs(estimate.agg(F.sum("theta")).first()[0] - 1) < 1e-9


def test_ingest_stream_remembers_only_ids(spark, scratch):
    def start(stream, campaigns):
        return report_streams.start_report_ingest(stream, campaigns, f"{scratch}/clean", f"{scratch}/bad", f"{scratch}/ck")

    _only_ids_on_disk(spark, scratch, start)
    assert report_streams.read_clean(spark, f"{scratch}/clean").count() == 5
