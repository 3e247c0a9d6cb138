"""Streaming jobs over device reports: ingest, live histograms and refreshed estimates.

Resends are removed with ``dropDuplicates("report_id")``, whose state in the
checkpoint remembers every report_id of the run, so a copy arriving much later
writes nothing.  That is the only state: it grows with the ids, so RocksDB keeps it
on disk.  Validation joins each micro-batch with the static campaigns table, and
each micro-batch's own counts are written, to be added up by readers.  Outputs are written per micro-batch into ``batch_id=<n>`` folders,
replacing that folder, so a batch replayed after a failure does not write
twice; with the checkpoint, a restart resumes without loss or repeats.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from routeprivacy.operators.histogram import HISTOGRAM_COLUMNS, report_histogram
from routeprivacy.plans import em
from routeprivacy.sources.campaigns import Campaign
from routeprivacy.sources.reports import REPORT_COLUMNS, with_reason

HISTOGRAM_KEY = ("campaign_id", "noise_start", "noise_end")

# Every this many micro-batches the current histogram is written as a snapshot,
# so readers combine one snapshot with the updates after it instead of the whole log.
SNAPSHOT_EVERY = 20


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(fresh: DataFrame, write, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Run ``write`` on every micro-batch of ``fresh``, with its state in RocksDB unless the session names a store."""
    conf = fresh.sparkSession.conf
    writer = fresh.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if conf.get(STATE_STORE, None) is not None:
        return writer.start()
    # A query keeps the settings that it started with.
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        conf.unset(STATE_STORE)


def _overwrite_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple = ()) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch_id={int(batch_id)}")


def start_report_ingest(
    report_stream: DataFrame,
    campaigns: DataFrame,
    clean_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append clean reports (partitioned by campaign) and quarantined ones, each report_id once."""
    fresh = report_stream.dropDuplicates(["report_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = with_reason(batch, campaigns).persist()
        _overwrite_batch(
            classified.where(F.col("reason").isNull()).select(*REPORT_COLUMNS), clean_path, batch_id, ("campaign_id",)
        )
        _overwrite_batch(
            classified.where(F.col("reason").isNotNull()).select(
                "report_id", "campaign_id", "noise_start", "noise_end", "reason"
            ),
            quarantine_path,
            batch_id,
        )
        classified.unpersist()

    return _start(fresh, write, checkpoint, trigger)


def read_clean(spark: SparkSession, clean_path: str) -> DataFrame:
    """Clean reports written by :func:`start_report_ingest`, in their usual columns."""
    clean = spark.read.parquet(clean_path)
    return clean.withColumn("campaign_id", F.col("campaign_id").cast("long")).select(*REPORT_COLUMNS)


def _fresh_reports(report_stream: DataFrame) -> DataFrame:
    """What histograms need of every report, each report_id once in the whole run."""
    return report_stream.select(*HISTOGRAM_COLUMNS).dropDuplicates(["report_id"])


def _snapshots(path: str) -> str:
    return f"{path.rstrip('/')}/_snapshots"


def _record_counts(batch: DataFrame, campaigns: DataFrame, updates_path: str, batch_id: int) -> None:
    """Write one micro-batch's counts of valid reports, and a snapshot every ``SNAPSHOT_EVERY`` batches."""
    valid = with_reason(batch, campaigns).where(F.col("reason").isNull())
    _overwrite_batch(report_histogram(valid, by_campaign=True), updates_path, batch_id)
    if batch_id > 0 and batch_id % SNAPSHOT_EVERY == 0:
        current = current_histogram(batch.sparkSession, updates_path, upto=batch_id)
        _overwrite_batch(current, _snapshots(updates_path), batch_id)


def start_report_histogram(
    report_stream: DataFrame, campaigns: DataFrame, updates_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each micro-batch's counts per pair; their sum is a pair's current count."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _record_counts(batch, campaigns, updates_path, batch_id)

    return _start(_fresh_reports(report_stream), write, checkpoint, trigger)


def current_histogram(spark: SparkSession, updates_path: str, upto: int | None = None) -> DataFrame:
    """(campaign_id, noise_start, noise_end, count): every pair's reports so far.

    Reads the newest snapshot (if any) and only the batch folders after it;
    ``upto`` limits the result to batches up to that id.
    """
    updates = spark.read.parquet(updates_path)
    if upto is not None:
        updates = updates.where(F.col("batch_id") <= upto)
    snapshot_at = None
    try:
        snaps = spark.read.parquet(_snapshots(updates_path))
        if upto is not None:
            snaps = snaps.where(F.col("batch_id") < upto)
        snapshot_at = snaps.agg(F.max("batch_id")).first()[0]
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
    if snapshot_at is not None:
        base = snaps.where(F.col("batch_id") == snapshot_at).select(*HISTOGRAM_KEY, "count")
        updates = base.unionByName(updates.where(F.col("batch_id") > snapshot_at).select(*HISTOGRAM_KEY, "count"))
    return updates.groupBy(*HISTOGRAM_KEY).agg(F.sum("count").alias("count"))


def start_estimate_refresh(
    report_stream: DataFrame,
    campaigns: DataFrame,
    settings: list[Campaign],
    updates_path: str,
    estimates_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep histograms current and re-estimate every campaign whose counts changed.

    Each refresh starts from the campaign's previous estimate (or the uniform
    prior the first time) and runs the campaign's own stop rule over its whole
    current histogram.  Estimates are written per micro-batch as
    (campaign_id, origin_start, origin_end, theta, iterations); the latest
    batch of a campaign is its current estimate.
    """
    by_id = {c.campaign_id: c for c in settings}

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _record_counts(batch, campaigns, updates_path, batch_id)
        written = spark.read.parquet(updates_path).where(F.col("batch_id") == batch_id)
        changed = [r["campaign_id"] for r in written.select("campaign_id").distinct().collect()]
        changed = [k for k in changed if k in by_id]
        if not changed:
            return
        hist = current_histogram(spark, updates_path).where(F.col("campaign_id").isin(changed))
        previous = {}
        try:
            last = current_estimates(spark, estimates_path).where(F.col("campaign_id").isin(changed)).collect()
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
            last = []
        for r in last:
            d = len(r["origin_start"])
            th = previous.setdefault(r["campaign_id"], np.zeros((d, d)))
            th[r["origin_start"].index("1"), r["origin_end"].index("1")] = r["theta"]
        problems = [
            em.Problem(
                key=k,
                size=by_id[k].domain_size,
                noise=by_id[k].noise,
                estimation=by_id[k].estimation,
                theta=previous.get(k),
            )
            for k in changed
        ]
        fits = em.fit_many(hist, problems, key="campaign_id")
        table = em.theta_table(spark, list(fits.values()), key="campaign_id")
        _overwrite_batch(table, estimates_path, batch_id)

    return _start(_fresh_reports(report_stream), write, checkpoint, trigger)


def current_estimates(spark: SparkSession, estimates_path: str) -> DataFrame:
    """The latest estimate of every campaign."""
    est = spark.read.parquet(estimates_path)
    latest = Window.partitionBy("campaign_id")
    return (
        est.withColumn("_last", F.max("batch_id").over(latest))
        .where(F.col("batch_id") == F.col("_last"))
        .select("campaign_id", "origin_start", "origin_end", "theta", "iterations")
    )
