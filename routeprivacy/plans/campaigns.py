"""Estimation from device reports, per campaign and for all campaigns at once.

Each campaign brings its own domain size and randomisation settings.  The
valid reports are counted into one histogram keyed by campaign, and every
usable campaign is fitted in the same scans of it (see
:func:`routeprivacy.plans.em.fit_many`), so a run over many campaigns costs one
Spark job per iteration rather than one per campaign and iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeprivacy.functions.bits import one_hot
from routeprivacy.operators.histogram import HISTOGRAM_COLUMNS, report_histogram
from routeprivacy.plans import em
from routeprivacy.plans.evaluate import estimate_vs_truth, ranking, top_routes
from routeprivacy.settings import FIRST_LARGE_CHANGE, FIXED, SMALL_GAIN, Estimation
from routeprivacy.sources.campaigns import Campaign, campaign_settings, usable_campaigns
from routeprivacy.sources.districts import load_domain
from routeprivacy.sources.reports import campaign_reports, valid_reports
from routeprivacy.sources.tables import bounded_broadcast

# Iterate until the reports' likelihood stops improving, whatever a campaign's own limits.
LIKELIHOOD = Estimation(threshold=1e-5, max_iterations=1000, stop=SMALL_GAIN)


def campaign_histogram(reports: DataFrame, campaigns: DataFrame, campaign_id: int) -> DataFrame:
    """(noise_start, noise_end, count) of one campaign's distinct valid reports."""
    return report_histogram(campaign_reports(reports, campaigns, campaign_id, HISTOGRAM_COLUMNS))


def all_campaign_histogram(reports: DataFrame, campaigns: DataFrame) -> DataFrame:
    """(campaign_id, noise_start, noise_end, count) for every campaign at once."""
    return report_histogram(valid_reports(reports, campaigns, HISTOGRAM_COLUMNS), by_campaign=True)


def campaign_problem(c: Campaign, estimation: Estimation | None = None, **kw) -> em.Problem:
    return em.Problem(key=c.campaign_id, size=c.domain_size, noise=c.noise, estimation=estimation or c.estimation, **kw)


def estimate_campaign(
    reports: DataFrame,
    campaigns: DataFrame,
    campaign_id: int,
    estimation: Estimation | None = None,
    support: np.ndarray | None = None,
    track_likelihood: bool = False,
    state: em.StateStore | None = None,
    resume: bool = False,
) -> em.Fit:
    """Fit one campaign with its own settings, or with ``estimation`` in their place.

    With ``state`` every iteration is saved; with ``resume`` the run continues
    from the last saved iteration and reaches the estimate of an uninterrupted run.
    """
    c = campaign_settings(campaigns, campaign_id)
    c.noise.check()
    est = estimation or c.estimation
    kw = {}
    if resume and state is not None:
        saved = state.load(campaign_id, c.domain_size)
        if saved is not None:
            kw = {"iteration": saved[0], "last_delta": saved[1], "theta": saved[2]}
    problem = campaign_problem(c, est, support=support, **kw)
    hist = campaign_histogram(reports, campaigns, campaign_id)
    return em.fit(hist, problem, track_likelihood=track_likelihood, state=state)


def estimate_table(reports: DataFrame, campaigns: DataFrame, campaign_id: int, **kwargs) -> DataFrame:
    """(origin_start, origin_end, theta): the normalised estimate of one campaign."""
    f = estimate_campaign(reports, campaigns, campaign_id, **kwargs)
    return em.theta_table(reports.sparkSession, [f])


def first_large_change(reports: DataFrame, campaigns: DataFrame, campaign_id: int) -> DataFrame:
    """The estimate under the stop rule that ends on the first change at or above the threshold."""
    c = campaign_settings(campaigns, campaign_id)
    est = Estimation(c.estimation.threshold, c.estimation.max_iterations, FIRST_LARGE_CHANGE)
    return estimate_table(reports, campaigns, campaign_id, estimation=est)


def fixed_iterations(reports: DataFrame, campaigns: DataFrame, campaign_id: int, k: int, normalise: bool = True):
    """The estimate after exactly ``k`` iterations (0 gives the uniform prior)."""
    if k < 0:
        raise ValueError("the number of iterations must be at least 0")
    c = campaign_settings(campaigns, campaign_id)
    est = Estimation(c.estimation.threshold, k, FIXED)
    f = estimate_campaign(reports, campaigns, campaign_id, estimation=est)
    return em.theta_table(reports.sparkSession, [f], normalise=normalise), f


def uniform_prior(campaigns: DataFrame, districts: DataFrame, campaign_id: int) -> DataFrame:
    """(origin_start, origin_end, theta = 1/D^2) over the campaign's D*D routes."""
    from routeprivacy.sources.districts import route_grid

    c = campaign_settings(campaigns, campaign_id)
    d = load_domain(districts, c.domain_size).size
    return route_grid(districts, d).withColumn("theta", F.lit(1.0 / (d * d)))


def usable_reports(reports: DataFrame, campaigns: DataFrame, districts: DataFrame, columns=HISTOGRAM_COLUMNS):
    """Settings of the usable campaigns by id, and those campaigns' valid reports."""
    usable = {c.campaign_id: c for c in usable_campaigns(campaigns, districts)}
    mine = F.col("campaign_id").isin(list(usable) or [None])
    return usable, valid_reports(reports.where(mine), campaigns.where(mine), columns)


def estimate_all(
    reports: DataFrame, campaigns: DataFrame, districts: DataFrame, estimation: Estimation | None = None
) -> DataFrame:
    """(campaign_id, origin_start, origin_end, theta, iterations) for every usable campaign with reports.

    Campaigns failing their checks or without valid reports are left out; the
    others are fitted together, each with its own settings or with ``estimation``.
    """
    usable, valid = usable_reports(reports, campaigns, districts)
    return _estimates(valid, usable, estimation)


def _estimates(valid: DataFrame, usable: dict[int, Campaign], estimation: Estimation | None) -> DataFrame:
    problems = [campaign_problem(c, estimation) for _, c in sorted(usable.items())]
    fits = em.fit_many(report_histogram(valid, by_campaign=True), problems, key="campaign_id", skip_empty=True)
    return em.theta_table(valid.sparkSession, list(fits.values()), key="campaign_id")


def estimate_days(
    reports: DataFrame, campaigns: DataFrame, districts: DataFrame, estimation: Estimation = LIKELIHOOD
) -> DataFrame:
    """(campaign_id, Day, origin_start, origin_end, reports, theta): every usable campaign's estimate per day.

    Each day starts from the uniform distribution.  Reports without a Day take no part.
    """
    spark = reports.sparkSession
    usable, valid = usable_reports(reports, campaigns, districts, (*HISTOGRAM_COLUMNS, "Day"))
    hist = valid.where("Day IS NOT NULL").groupBy("campaign_id", "Day", "noise_start", "noise_end").agg(F.count("*").alias("count"))
    hist = hist.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = hist.groupBy("campaign_id", "Day").agg(F.sum("count").alias("reports")).orderBy("campaign_id", "Day").collect()
        listed = spark.createDataFrame([(k, *r) for k, r in enumerate(days)], "part long, campaign_id long, Day int, reports long")
        problems = [replace(campaign_problem(usable[r["campaign_id"]], estimation), key=k) for k, r in enumerate(days)]
        fits = em.fit_many(hist.join(listed.drop("reports"), ["campaign_id", "Day"]), problems, key="part")
    finally:
        hist.unpersist()
    routes = em.theta_table(spark, list(fits.values()), key="part")
    return routes.join(listed, "part").select("campaign_id", "Day", "origin_start", "origin_end", "reports", "theta")


def estimate_beside_reported_trips(
    reports: DataFrame,
    campaigns: DataFrame,
    districts: DataFrame,
    reported_trips: DataFrame,
    estimation: Estimation = LIKELIHOOD,
) -> DataFrame:
    """(campaign_id, origin_start, origin_end, origin_prob, noise_prob) from reports whose true trip is known.

    Both shares rest on the same reports: those whose trip runs between two codes of the campaign's domain.
    """
    usable, valid = usable_reports(reports, campaigns, districts)
    sizes = campaigns.select("campaign_id", "domain_size")
    ends = [districts.select(F.col("code").alias(c), F.col("position").alias(f"{c}_at")) for c in ("start", "end")]
    placed = reported_trips.join(F.broadcast(ends[0]), "start").join(F.broadcast(ends[1]), "end")
    known = (
        valid.join(placed.select("report_id", "start_at", "end_at"), "report_id")
        .join(bounded_broadcast(sizes), "campaign_id")
        .where("start_at < domain_size AND end_at < domain_size")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        estimate = _estimates(known, usable, estimation).withColumnRenamed("theta", "noise_prob")
        route = [one_hot(F.col(f"{c}_at"), F.col("domain_size")).alias(f"origin_{c}") for c in ("start", "end")]
        counts = known.groupBy("campaign_id", *route).agg(F.count("*").alias("n"))
        # At most one row per campaign and route.
        counts = reports.sparkSession.createDataFrame(counts.collect(), counts.schema)
    finally:
        known.unpersist()
    share = F.coalesce("n", F.lit(0)) / F.sum("n").over(Window.partitionBy("campaign_id"))
    return estimate.join(counts, ["campaign_id", "origin_start", "origin_end"], "left").select(
        "campaign_id", "origin_start", "origin_end", share.alias("origin_prob"), "noise_prob"
    )


def bits_with_one(reports: pa.Array) -> np.ndarray:
    """Equally wide reports as rows of booleans, each after a first one that is always true."""
    text = "".join("1" + bits for bits in reports.to_pylist())
    return np.frombuffer(text.encode(), dtype=np.uint8).reshape(len(reports), -1) == 49


def _ones_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per campaign, in how many reports a start bit and an end bit are both 1; cell 0 of each side is always 1."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        ids = batch.column("campaign_id").to_numpy()
        for key in np.unique(ids):
            rows = batch.filter(pa.array(ids == key))
            sides = [bits_with_one(rows.column(name)).astype(float) for name in ("noise_start", "noise_end")]
            found = (sides[0] * rows.column("count").to_numpy()[:, None]).T @ sides[1]
            sums[key] = sums.get(key, 0) + found
    if sums:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums)), pa.array([s.ravel() for s in sums.values()], pa.list_(pa.float64()))], ["campaign_id", "ones"]
        )


def ones_together(histogram: DataFrame) -> DataFrame:
    """(campaign_id, cell, n) of a report ``histogram``: (D + 1)^2 counts per campaign, row by row, of bits that are 1 together."""
    parts = histogram.mapInArrow(_ones_together, "campaign_id long, ones array<double>")
    return parts.select("campaign_id", F.posexplode("ones").alias("cell", "n")).groupBy("campaign_id", "cell").agg(F.sum("n").alias("n"))


def unbiased_estimates(reports: DataFrame, campaigns: DataFrame, districts: DataFrame) -> DataFrame:
    """(campaign_id, origin_start, origin_end, share, std_error) in closed form, for every usable campaign with reports.

    With bits y and z, (y - q)(z - q) / (p - q)^2 averages to a route's true share.  It has
    four possible values, so counts of bits that are 1 together give its mean and deviation.
    """
    usable, valid = usable_reports(reports, campaigns, districts)
    cells = ones_together(report_histogram(valid, by_campaign=True))
    tables: dict[int, np.ndarray] = {}
    for r in cells.collect():  # (D + 1)^2 numbers per campaign
        size = usable[r["campaign_id"]].domain_size + 1
        tables.setdefault(r["campaign_id"], np.zeros(size * size))[r["cell"]] = r["n"]
    rows = []
    for key, flat in sorted(tables.items()):
        c = usable[key]
        p, q, d = c.noise.p, c.noise.flip, c.domain_size
        table = flat.reshape(d + 1, d + 1)
        total, both, start, end = table[0, 0], table[1:, 1:], table[1:, :1], table[:1, 1:]
        counts = np.stack([both, start - both, end - both, total - start - end + both])
        values = np.array([(1 - q) ** 2, -q * (1 - q), -q * (1 - q), q * q])[:, None, None] / (p - q) ** 2
        mean = (counts * values).sum(axis=0) / total
        spread = (counts * (values - mean) ** 2).sum(axis=0)
        for i, j in np.ndindex(d, d):
            error = float(np.sqrt(spread[i, j] / (total - 1) / total)) if total > 1 else None
            rows.append((key, i, j, d, float(mean[i, j]), error))
    table = reports.sparkSession.createDataFrame(rows, "campaign_id long, i int, j int, d int, share double, std_error double")
    route = [one_hot(F.col(c), F.col("d")).alias(name) for c, name in (("i", "origin_start"), ("j", "origin_end"))]
    return table.select("campaign_id", *route, "share", "std_error")


def write_estimates(estimates: DataFrame, path: str) -> None:
    """Write per-campaign estimates partitioned by campaign_id, replacing earlier content."""
    estimates.write.mode("overwrite").partitionBy("campaign_id").parquet(path)


def top_routes_all(estimates: DataFrame, districts: DataFrame, k: int = 5) -> DataFrame:
    """(campaign_id, rank, start_code, end_code, prob): the k most probable routes of each campaign.

    Each window partition is one campaign's D*D routes, a fixed bound.
    """
    max_d = estimates.agg(F.max(F.length("origin_start"))).first()[0] or 1
    domain = load_domain(districts, max_d)
    return top_routes(estimates, domain, k=k, by=("campaign_id",))


def agreement(reports: DataFrame, campaigns: DataFrame, campaign_a: int, campaign_b: int) -> DataFrame:
    """(campaign_a, campaign_b, total_variation, top_route_same) of two campaigns over one domain."""
    a = campaign_settings(campaigns, campaign_a)
    b = campaign_settings(campaigns, campaign_b)
    if a.domain_size != b.domain_size:
        raise ValueError(f"campaigns {campaign_a} and {campaign_b} cover different domain sizes")
    for c in (a, b):
        c.noise.check()
    ids = [campaign_a, campaign_b]
    hist = all_campaign_histogram(reports.where(F.col("campaign_id").isin(ids)), campaigns.where(F.col("campaign_id").isin(ids)))
    fits = em.fit_many(hist, [campaign_problem(a), campaign_problem(b)], key="campaign_id")
    spark = reports.sparkSession
    est = em.theta_table(spark, [fits[campaign_a], fits[campaign_b]], key="campaign_id")
    ranked = est.withColumn("_r", F.row_number().over(ranking("theta", ("campaign_id",))))
    ea = ranked.where(F.col("campaign_id") == campaign_a).select("origin_start", "origin_end", F.col("theta").alias("ta"), F.col("_r").alias("ra"))
    eb = ranked.where(F.col("campaign_id") == campaign_b).select("origin_start", "origin_end", F.col("theta").alias("tb"), F.col("_r").alias("rb"))
    both = ea.join(eb, ["origin_start", "origin_end"], "full")
    diff = F.abs(F.coalesce(F.col("ta"), F.lit(0.0)) - F.coalesce(F.col("tb"), F.lit(0.0)))
    return both.agg(
        F.lit(campaign_a).cast("long").alias("campaign_a"),
        F.lit(campaign_b).cast("long").alias("campaign_b"),
        (F.sum(diff) / 2).alias("total_variation"),
        (F.sum(F.when((F.col("ra") == 1) & (F.col("rb") == 1), 1).otherwise(0)) == 1).alias("top_route_same"),
    )


def truth_vs_estimate(estimate: DataFrame, truth: DataFrame) -> DataFrame:
    """(origin_start, origin_end, origin_prob, noise_prob, abs_error) over routes of either side."""
    both = estimate_vs_truth(estimate, truth, full=True)
    return both.withColumn("abs_error", F.abs(F.col("noise_prob") - F.col("origin_prob")))
