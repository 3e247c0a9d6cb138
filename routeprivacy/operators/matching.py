"""Reports beside visits: where a taxi was when it sent a report, and how long reports take to arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeprivacy.functions.bits import bit_at
from routeprivacy.operators.quantiles import exact_quantiles
from routeprivacy.sources.tables import bounded_broadcast

# The instant at which slot 0 of day 1 begins.
WEEK_START = "2026-03-02 00:00:00+00:00"
SLOT = ("T_Link_ID", "Day", "Time")


def match_last_visit(reports: DataFrame, visits: DataFrame, campaigns: DataFrame, districts: DataFrame) -> DataFrame:
    """Every valid report beside its taxi's last visit at or before the start of its trip.

    ``reports`` are valid ones, each once, and ``visits`` typed ones.  Of several visits in
    that slot the greatest Dest counts.  ``gap`` tells how many half hours lie between,
    ``start_bit`` what the report says about the place of the visit, where the campaign
    covers it.  Reports without a match, taxi, Day or Time stay, with nulls.

    Visits and reports are reduced to distinct slots per taxi before they are put in
    order, so a taxi with very many rows is no larger than the week has slots; the reports
    then look up their own slot.
    """
    seen = visits.dropna(subset=[*SLOT, "Dest"]).select(*SLOT, "Dest", F.lit(False).alias("asked"))
    asked = reports.dropna(subset=list(SLOT)).select(*SLOT, F.lit(None).cast("string").alias("Dest"), F.lit(True).alias("asked"))
    slots = seen.unionByName(asked).groupBy(*SLOT).agg(F.max("Dest").alias("Dest"), F.max("asked").alias("asked"))
    visit = F.when(F.col("Dest").isNotNull(), F.struct("Day", "Time", "Dest"))
    so_far = Window.partitionBy("T_Link_ID").orderBy("Day", "Time").rowsBetween(Window.unboundedPreceding, 0)
    matches = slots.select(*SLOT, "asked", F.last(visit, ignorenulls=True).over(so_far).alias("visit")).where("asked")
    places = bounded_broadcast(districts.select(F.col("code").alias("visit_dest"), "position"))
    sizes = bounded_broadcast(campaigns.select("campaign_id", "domain_size"))
    day, time = (F.col(c).cast("long") - F.col(f"visit.{c}") for c in ("Day", "Time"))
    return (
        reports.join(matches.drop("asked"), list(SLOT), "left")
        .withColumn("visit_dest", F.col("visit.Dest"))
        .join(places, "visit_dest", "left")
        .join(sizes, "campaign_id", "left")
        .select(
            "report_id",
            "campaign_id",
            F.col("visit.Day").alias("visit_day"),
            F.col("visit.Time").alias("visit_time"),
            "visit_dest",
            (48 * day + time).alias("gap"),
            F.when(F.col("position") < F.col("domain_size"), bit_at("noise_start", F.col("position"))).cast("int").alias("start_bit"),
        )
    )


def _slot_start(week_start: str) -> Column:
    """Microseconds since 1970 at which the slot of Day and Time begins."""
    slots = 48 * (F.col("Day").cast("long") - 1) + F.col("Time")
    return F.unix_micros(F.lit(week_start).cast("timestamp")) + slots * 1_800_000_000


def report_delays(reports: DataFrame, week_start: str = WEEK_START) -> DataFrame:
    """(campaign_id, app_version, delay): microseconds from a trip's start to the arrival of its valid report.

    Reports without a Day from 1 to 7 and a Time from 0 to 47 are left out; negative delays stay.
    """
    timed = reports.where("Day BETWEEN 1 AND 7 AND Time BETWEEN 0 AND 47")
    return timed.select("campaign_id", "app_version", (F.unix_micros("received_at") - _slot_start(week_start)).alias("delay"))


def delay_summary(delays: DataFrame) -> DataFrame:
    """Reports, exact median, 95th percentile and maximum of the delays in minutes, per campaign and app version.

    Null is a version of its own.  ``delays`` is read several times and should be a table.
    """
    by = ("campaign_id", "app_version")
    minutes = F.col("delay") / 60_000_000
    ranked = exact_quantiles(delays, by, "delay", (50, 95)).groupBy(*by).agg(
        *(F.max(F.when(F.col("percent") == p, minutes)).alias(name) for p, name in ((50, "median_minutes"), (95, "p95_minutes")))
    )
    counted = delays.groupBy(*by).agg(F.count("*").alias("reports"), F.max(minutes).alias("max_minutes"))
    a, b = counted.alias("a"), ranked.alias("b")
    same = (F.col("a.campaign_id") == F.col("b.campaign_id")) & F.col("a.app_version").eqNullSafe(F.col("b.app_version"))
    return a.join(b, same).select("a.campaign_id", "a.app_version", "reports", "median_minutes", "p95_minutes", "max_minutes")
