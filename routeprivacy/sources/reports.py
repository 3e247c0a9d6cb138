"""Device reports: validation against their campaigns, resend removal and quarantine.

A report is valid when its campaign exists and both noisy strings are present,
exactly the campaign's domain size long and made only of '0' and '1'.  Resends
repeat a report_id with identical values; each report_id counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeprivacy.functions.bits import is_bit_string
from routeprivacy.sources.tables import bounded_broadcast

REPORT_COLUMNS = (
    "report_id",
    "campaign_id",
    "T_Link_ID",
    "Day",
    "Time",
    "noise_start",
    "noise_end",
    "app_version",
    "received_at",
)

REASONS = ("unknown_campaign", "missing_report", "wrong_width", "bad_character")


def distinct_report_ids(reports: DataFrame, columns=REPORT_COLUMNS) -> DataFrame:
    """One row per report_id, keeping ``columns``.

    Rows sharing a report_id are exact copies, so a distinct over the needed
    columns is the same as keeping one copy per id.  It plans as a hash
    aggregation whose map-side step merges copies before the shuffle, so a
    report resent many times does not concentrate in one task, and only the
    needed columns are read.
    """
    return reports.select(*columns).distinct()


def _needed(columns) -> list[str]:
    return list(dict.fromkeys(["report_id", "campaign_id", "noise_start", "noise_end", *columns]))


def classify_reports(reports: DataFrame, campaigns: DataFrame, columns=REPORT_COLUMNS) -> DataFrame:
    """Distinct reports with ``domain_size`` of their campaign and ``reason`` (null when valid)."""
    return with_reason(distinct_report_ids(reports, _needed(columns)), campaigns)


def with_reason(reports: DataFrame, campaigns: DataFrame) -> DataFrame:
    """``reports`` as given, with ``domain_size`` of their campaign and ``reason`` (null when valid)."""
    sizes = bounded_broadcast(campaigns.select("campaign_id", "domain_size"))
    width = F.col("domain_size")
    ns, ne = F.col("noise_start"), F.col("noise_end")
    reason = (
        F.when(width.isNull(), F.lit("unknown_campaign"))
        .when(ns.isNull() | ne.isNull(), F.lit("missing_report"))
        .when((F.length(ns) != width) | (F.length(ne) != width), F.lit("wrong_width"))
        .when(~is_bit_string(ns) | ~is_bit_string(ne), F.lit("bad_character"))
    )
    return reports.join(sizes, "campaign_id", "left").withColumn("reason", reason)


def valid_reports(reports: DataFrame, campaigns: DataFrame, columns=REPORT_COLUMNS) -> DataFrame:
    """One row per distinct valid report_id with ``columns`` (all of them by default) unchanged."""
    return classify_reports(reports, campaigns, columns).where(F.col("reason").isNull()).select(*columns)


def report_quarantine(reports: DataFrame, campaigns: DataFrame) -> DataFrame:
    """One row per distinct rejected report_id with its strings and the first reason that applies."""
    return (
        classify_reports(reports, campaigns, ("report_id", "campaign_id", "noise_start", "noise_end"))
        .where(F.col("reason").isNotNull())
        .select("report_id", "campaign_id", "noise_start", "noise_end", "reason")
    )


def campaign_reports(reports: DataFrame, campaigns: DataFrame, campaign_id: int, columns=REPORT_COLUMNS) -> DataFrame:
    """Valid reports of one campaign; the campaign filter reaches the scan."""
    mine = reports.where(F.col("campaign_id") == campaign_id)
    return valid_reports(mine, campaigns.where(F.col("campaign_id") == campaign_id), columns)


def ingest_reports(reports: DataFrame, campaigns: DataFrame, root: str) -> dict:
    """Write clean and quarantined reports in one pass, replacing earlier content under ``root``.

    The de-duplicated, classified reports are written once, partitioned by
    ``outcome`` ('clean' or 'quarantine') and campaign_id, so clean reports
    land in ``<root>/outcome=clean/campaign_id=<id>`` and the quarantine in
    ``<root>/outcome=quarantine``.  Returns the counts read back.
    """
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    (
        classify_reports(reports, campaigns)
        .select(*REPORT_COLUMNS, "reason", outcome.alias("outcome"))
        .write.mode("overwrite")
        .partitionBy("outcome", "campaign_id")
        .parquet(root)
    )
    spark = reports.sparkSession
    return {
        "clean": read_clean_reports(spark, root).count(),
        "quarantined": read_ingest_quarantine(spark, root).count(),
    }


def read_clean_reports(spark, root: str) -> DataFrame:
    """Clean reports written by :func:`ingest_reports`, columns in their usual order."""
    clean = spark.read.parquet(root).where(F.col("outcome") == "clean")
    return clean.withColumn("campaign_id", F.col("campaign_id").cast("long")).select(*REPORT_COLUMNS)


def read_ingest_quarantine(spark, root: str) -> DataFrame:
    """Quarantined reports written by :func:`ingest_reports`, with their reason."""
    return (
        spark.read.parquet(root)
        .where(F.col("outcome") == "quarantine")
        .select("report_id", F.col("campaign_id").cast("long"), "noise_start", "noise_end", "reason")
    )
