"""Report histograms and per-campaign audits of valid device reports.

Histograms count distinct report_ids: reports are de-duplicated on report_id
first (copies merge map-side, see
:func:`routeprivacy.sources.reports.distinct_report_ids`), then counted per pair
with a partial aggregation, so neither a hot report pair nor a much-resent
report lands in one task.  Each audit reads only the report columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeprivacy.functions.bits import count_ones
from routeprivacy.sources.campaigns import campaign_privacy_loss, flip_probability
from routeprivacy.sources.reports import valid_reports
from routeprivacy.sources.tables import bounded_broadcast

PAIR = ("noise_start", "noise_end")
HISTOGRAM_COLUMNS = ("report_id", "campaign_id", "noise_start", "noise_end")


def report_histogram(valid: DataFrame, by_campaign: bool = False) -> DataFrame:
    """(campaign_id?, noise_start, noise_end, count) of valid reports, one row per report_id as given."""
    keys = (("campaign_id",) if by_campaign else ()) + PAIR
    return valid.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def distinct_pairs(valid: DataFrame) -> DataFrame:
    """Distinct (noise_start, noise_end) pairs."""
    return valid.select(*PAIR).distinct()


def report_summary(reports: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign: domain_size, valid report count, and the raw min/max width of its strings."""
    widths = (
        reports.select("campaign_id", F.explode(F.array(F.length("noise_start"), F.length("noise_end"))).alias("w"))
        .groupBy("campaign_id")
        .agg(F.min("w").cast("int").alias("min_width"), F.max("w").cast("int").alias("max_width"))
    )
    counts = (
        valid_reports(reports, campaigns, ("report_id", "campaign_id"))
        .groupBy("campaign_id")
        .agg(F.count(F.lit(1)).alias("n_reports"))
    )
    return (
        campaigns.select("campaign_id", "domain_size")
        .join(counts, "campaign_id", "left")
        .join(widths, "campaign_id", "left")
        .select(
            "campaign_id",
            "domain_size",
            F.coalesce(F.col("n_reports"), F.lit(0)).cast("long").alias("n_reports"),
            "min_width",
            "max_width",
            F.coalesce(
                (F.col("min_width") == F.col("domain_size")) & (F.col("max_width") == F.col("domain_size")),
                F.lit(False),
            ).alias("width_ok"),
        )
    )


def report_bit_rates(reports: DataFrame, campaigns: DataFrame, max_width: int) -> DataFrame:
    """Per campaign, side and bit position: ones, valid reports and their ratio.

    One pass with one sum per (side, position) up to ``max_width``; the small
    result is then unpivoted and cut to each campaign's domain size.
    """
    valid = valid_reports(reports, campaigns, HISTOGRAM_COLUMNS)
    sums = []
    for side, column in (("start", "noise_start"), ("end", "noise_end")):
        for k in range(max_width):
            hit = F.when(F.substring(F.col(column), k + 1, 1) == "1", 1).otherwise(0)
            sums.append(F.sum(hit).alias(f"{side}_{k}"))
    per = valid.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("reports"), *sums)
    cells = F.array(
        *[
            F.struct(F.lit(side).alias("side"), F.lit(k).alias("position"), F.col(f"{side}_{k}").alias("ones"))
            for side in ("start", "end")
            for k in range(max_width)
        ]
    )
    sizes = bounded_broadcast(campaigns.select("campaign_id", "domain_size"))
    return (
        per.select("campaign_id", "reports", F.inline(cells))
        .join(sizes, "campaign_id")
        .where(F.col("position") < F.col("domain_size"))
        .select(
            "campaign_id",
            "side",
            F.col("position").cast("int").alias("position"),
            F.col("ones").cast("long").alias("ones"),
            F.col("reports").cast("long").alias("reports"),
            (F.col("ones") / F.col("reports")).alias("rate"),
        )
    )


def report_ones_check(reports: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign: mean ones per report string against p + (D-1)q, within 4 standard errors."""
    valid = valid_reports(reports, campaigns, HISTOGRAM_COLUMNS)
    per = valid.groupBy("campaign_id").agg(
        (F.count(F.lit(1)) * 2).alias("strings"),
        F.sum(count_ones("noise_start") + count_ones("noise_end")).alias("ones"),
    )
    settings = bounded_broadcast(
        campaigns.select(
            "campaign_id",
            F.col("keep_prob").alias("p"),
            flip_probability().alias("q"),
            F.col("domain_size").alias("d"),
        )
    )
    p, q, d, n = F.col("p"), F.col("q"), F.col("d"), F.col("strings")
    expected = p + (d - 1) * q
    mean = F.col("ones") / n
    bound = 4 * F.sqrt((p * (1 - p) + (d - 1) * q * (1 - q)) / n)
    return per.join(settings, "campaign_id").select(
        "campaign_id",
        F.col("strings").cast("long").alias("strings"),
        mean.alias("mean_ones"),
        expected.alias("expected"),
        (F.abs(mean - expected) <= bound).alias("consistent"),
    )


def late_reports(reports: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign with a closing time: reports on time, reports late and the largest delay in hours."""
    closing = campaigns.where(F.col("ends_at").isNotNull()).select("campaign_id", "ends_at")
    mine = reports.join(closing.select("campaign_id"), "campaign_id", "left_semi")
    valid = valid_reports(mine, campaigns, ("report_id", "campaign_id", "received_at"))
    delay = (F.unix_micros("received_at") - F.unix_micros("ends_at")) / F.lit(3_600_000_000.0)
    late = F.col("received_at") > F.col("ends_at")
    counts = (
        valid.join(bounded_broadcast(closing), "campaign_id")
        .groupBy("campaign_id")
        .agg(
            F.sum(F.when(~late, 1).otherwise(0)).alias("on_time"),
            F.sum(F.when(late, 1).otherwise(0)).alias("late"),
            F.max(F.when(late, delay)).alias("max_late_hours"),
        )
    )
    return closing.select("campaign_id").join(counts, "campaign_id", "left").select(
        "campaign_id",
        F.coalesce(F.col("on_time"), F.lit(0)).cast("long").alias("on_time"),
        F.coalesce(F.col("late"), F.lit(0)).cast("long").alias("late"),
        "max_late_hours",
    )


def report_coverage(reports: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign with valid reports: how far the report histogram compresses them.

    (campaign_id, reports, distinct_pairs, top_pair_share, possible_pairs):
    valid reports, distinct (noise_start, noise_end) pairs among them, the
    share of reports on the most common pair, and 4^D, the number of pairs
    that could occur.  An estimation pass scans distinct_pairs rows, so this
    sizes its cost.
    """
    hist = report_histogram(valid_reports(reports, campaigns, HISTOGRAM_COLUMNS), by_campaign=True)
    per = hist.groupBy("campaign_id").agg(
        F.sum("count").alias("reports"),
        F.count(F.lit(1)).alias("distinct_pairs"),
        F.max("count").alias("top"),
    )
    sizes = bounded_broadcast(campaigns.select("campaign_id", "domain_size"))
    return per.join(sizes, "campaign_id").select(
        "campaign_id",
        F.col("reports").cast("long"),
        F.col("distinct_pairs").cast("long"),
        (F.col("top") / F.col("reports")).alias("top_pair_share"),
        F.pow(F.lit(4.0), F.col("domain_size")).alias("possible_pairs"),
    )


def taxi_privacy_spend(reports: DataFrame, campaigns: DataFrame) -> DataFrame:
    """(T_Link_ID, reports, campaigns, total_loss): what each taxi's valid reports gave away together.

    The loss is null when a campaign's loss has no bound.  Reports are counted per taxi
    and campaign first, so a busy taxi's reports merge before the shuffle.
    """
    counts = (
        valid_reports(reports, campaigns, ("report_id", "campaign_id", "T_Link_ID", "noise_start", "noise_end"))
        .where(F.col("T_Link_ID").isNotNull())
        .groupBy("T_Link_ID", "campaign_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    losses = bounded_broadcast(campaign_privacy_loss(campaigns).select("campaign_id", "per_trip_loss"))
    cost = F.col("n") * F.col("per_trip_loss")
    return (
        counts.join(losses, "campaign_id")
        .groupBy("T_Link_ID")
        .agg(
            F.sum("n").alias("reports"),
            F.count(F.lit(1)).alias("campaigns"),
            F.when(F.count("per_trip_loss") == F.count(F.lit(1)), F.sum(cost)).alias("total_loss"),
        )
    )
