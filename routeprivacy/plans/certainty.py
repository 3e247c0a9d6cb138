"""How far campaign estimates can be trusted: bootstrap intervals, and shares that form a distribution."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeprivacy.functions.bits import one_hot
from routeprivacy.functions.digests import headed_digests
from routeprivacy.plans import em
from routeprivacy.plans.campaigns import campaign_problem, usable_reports
from routeprivacy.settings import Estimation


def _weight_cuts() -> np.ndarray:
    """Draws of 32 bits from which a report counts once, twice and so on: Poisson-distributed with mean 1.

    A draw over 2^32 is a uniform u; the weight is the number of k whose chance
    P(X <= k) is not above u.
    """
    cuts, chance, k = [], math.exp(-1), 0
    while math.ceil(chance * 2**32) < 2**32:
        cuts.append(math.ceil(chance * 2**32))
        k += 1
        chance += math.exp(-1) / math.factorial(k)
    return np.array(cuts)


def resampled_reports(reports: DataFrame, resamples: int, seed: int) -> DataFrame:
    """(campaign_id, noise_start, noise_end, count): every report with one byte per resample, how often it counts there.

    Byte 0 is the reports as they are.  A draw is the first 8 hex digits of a digest.
    """
    heads = [f"{seed}|{b}" for b in range(1, resamples + 1)]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = _weight_cuts()
        for batch in batches:
            weights = np.ones((batch.num_rows, resamples + 1), dtype=np.uint8)
            weights[:, 1:] = np.searchsorted(cuts, headed_digests(heads, batch.column("tail")) >> 28, side="right")
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * (resamples + 1)
            counts = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(weights)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], counts], ["campaign_id", "noise_start", "noise_end", "count"])

    tail = F.concat_ws("|", F.lit(""), F.col("report_id").cast("string")).alias("tail")
    return reports.select("campaign_id", "noise_start", "noise_end", tail).mapInArrow(
        weigh, "campaign_id long, noise_start string, noise_end string, count binary"
    )


def route_intervals(
    reports: DataFrame,
    campaigns: DataFrame,
    districts: DataFrame,
    resamples: int = 39,
    seed: int = 42,
    estimation: Estimation | None = None,
) -> DataFrame:
    """(campaign_id, origin_start, origin_end, theta, low, high) for every usable campaign with reports.

    ``low`` and ``high`` are a route's smallest and largest share among the resamples.  A
    report's weight in a resample depends on its id alone, so reruns and other partitions
    draw the same.  Resamples are estimated like the campaign itself, with its own settings
    or ``estimation``, and all of them share each scan.  Those without any report are left
    out; low and high are null if all are.
    """
    if resamples < 1:
        raise ValueError("the number of resamples must be at least 1")
    spark = reports.sparkSession
    usable, valid = usable_reports(reports, campaigns, districts)
    ids = sorted(usable)
    problems = [
        replace(campaign_problem(usable[c], estimation), key=place * (resamples + 1) + b, rows=c, draw=b)
        for place, c in enumerate(ids) for b in range(resamples + 1)
    ]
    fits = em.fit_many(resampled_reports(valid, resamples, seed), problems, key="campaign_id", skip_empty=True)
    rows = []
    for place, c in enumerate(ids):
        own = [fits.get(place * (resamples + 1) + b) for b in range(resamples + 1)]
        if own[0] is None:
            continue
        theta, d = own[0].normalised(), usable[c].domain_size
        drawn = np.stack([f.normalised() for f in own[1:] if f is not None] or [np.full((d, d), np.nan)])
        low, high = drawn.min(axis=0), drawn.max(axis=0)
        for i, j in np.ndindex(d, d):
            ends = (None, None) if np.isnan(low[i, j]) else (float(low[i, j]), float(high[i, j]))
            rows.append((c, i, j, d, float(theta[i, j]), *ends))
    table = spark.createDataFrame(rows, "campaign_id long, i int, j int, d int, theta double, low double, high double")
    route = [one_hot(F.col(c), F.col("d")).alias(name) for c, name in (("i", "origin_start"), ("j", "origin_end"))]
    return table.select("campaign_id", *route, "theta", "low", "high")


def nearest_distribution(shares: DataFrame) -> DataFrame:
    """``shares`` (campaign_id, origin_start, origin_end, share) with the nearest valid distribution as ``consistent_share``.

    All routes of a campaign lose the same amount, and those that would fall below zero get
    nothing.  With shares in falling order, that amount is the largest of
    (sum of the first k - 1) / k.  Windows hold one campaign's D*D routes.
    """
    falling = Window.partitionBy("campaign_id").orderBy(F.desc("share"), "origin_start", "origin_end")
    first = falling.rowsBetween(Window.unboundedPreceding, 0)
    over = (F.sum("share").over(first) - 1) / F.row_number().over(falling)
    lost = F.max("over").over(Window.partitionBy("campaign_id"))
    return (
        shares.select("campaign_id", "origin_start", "origin_end", "share")
        .withColumn("over", over)
        .withColumn("consistent_share", F.greatest(F.col("share") - lost, F.lit(0.0)))
        .drop("over")
    )
