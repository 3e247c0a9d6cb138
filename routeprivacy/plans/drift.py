"""Whether a campaign's routes really differ between days of the week, or only by chance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeprivacy.functions.digests import headed_digests
from routeprivacy.operators.histogram import HISTOGRAM_COLUMNS
from routeprivacy.plans.campaigns import bits_with_one, usable_reports

# A Day's last report in a shuffle is looked for this many standard deviations around its expected digest.
SPREAD = 6.0
TASKS_PER_CORE = 3
# Digests are numbers below this.
TOP = 1 << 60
# Statistics this close to each other count as equal.
SAME = 1e-9


def _windows(ends: np.ndarray, spread: float) -> np.ndarray:
    """First and last digests of the stretches that should hold the reports at the places ``ends``, in order and apart."""
    share = ends / ends[-1]
    wide = spread * np.sqrt(share * (1 - share) / ends[-1]) + spread**2 / ends[-1]
    edges: list[int] = []
    for low, high in zip(np.maximum(share - wide, 0), np.minimum(share + wide, 1), strict=True):
        if edges and int(low * TOP) <= edges[-1]:
            edges[-1] = int(high * TOP)
        else:
            edges += [int(low * TOP), int(high * TOP)]
    return np.array(edges)


def day_limits(reports: DataFrame, ends: dict[int, np.ndarray], permutations: int, seed: int, spread: float = SPREAD) -> dict[int, np.ndarray]:
    """Per campaign, the digest of each Day's last report in every permutation: one row per permutation.

    ``ends`` tells how many reports the Days have up to each one.  Digests are spread
    evenly, so only those near a Day's expected end are sorted; the others are counted.
    Where an end lies among the counted ones after all, the search is made wider.
    """
    windows = {c: _windows(e, spread) for c, e in ends.items()}
    heads = [f"{seed}|{b}" for b in range(1, permutations + 1)]

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: dict[int, np.ndarray] = {}
        for batch in batches:
            ids = batch.column("campaign_id").to_numpy()
            for key in np.unique(ids).tolist():
                edges = windows[key]
                digest = headed_digests(heads, batch.column("tail").filter(pa.array(ids == key)))
                part = np.searchsorted(edges, digest, side="right")
                row, b = np.nonzero(part % 2)
                yield _marks(key, b, digest[row, b], np.ones(len(b), dtype=np.int64), True)
                apart = np.arange(permutations) * (len(edges) + 1) + part
                held = np.bincount(apart[part % 2 == 0], minlength=permutations * (len(edges) + 1))
                counted[key] = counted.get(key, 0) + held
        for key, held in counted.items():
            b, part = np.divmod(np.flatnonzero(held), len(windows[key]) + 1)
            # Counted digests stand before the window that follows them.
            yield _marks(key, b, np.append(windows[key], TOP + 1)[part] - 1, held[held > 0], False)

    marks = reports.select("campaign_id", "tail").mapInArrow(near, "campaign_id long, b int, digest long, held long, exact boolean")
    marks = marks.groupBy("campaign_id", "b", "digest", "exact").agg(F.sum("held").alias("held"))
    order = Window.partitionBy("campaign_id", "b").orderBy("digest", "exact")
    reached = marks.withColumn("reached", F.sum("held").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    spark = reports.sparkSession
    listed = [(c, at, int(n)) for c, e in ends.items() for at, n in enumerate(e)]
    places = F.broadcast(spark.createDataFrame(listed, "campaign_id long, place int, end long"))
    found = reached.join(places, "campaign_id").where("end <= reached AND end > reached - held")
    limits = {c: np.zeros((permutations, len(e)), dtype=np.int64) for c, e in ends.items()}
    for r in found.select("campaign_id", "b", "place", "digest", "exact").collect():  # at most one per Day and permutation
        if not r["exact"]:
            return day_limits(reports, ends, permutations, seed, spread * 4)
        limits[r["campaign_id"]][r["b"], r["place"]] = r["digest"]
    return limits


def _marks(key: int, b: np.ndarray, digest: np.ndarray, held: np.ndarray, exact: bool) -> pa.RecordBatch:
    columns = [np.full(len(b), key), b.astype(np.int32), digest, held, np.full(len(b), exact)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["campaign_id", "b", "digest", "held", "exact"])


def shuffled_ones(reports: DataFrame, days: dict[int, list[int]], limits: dict[int, np.ndarray], seed: int) -> DataFrame:
    """(campaign_id, b, Day, ones): per shuffle and Day, (D + 1)^2 counts of bits that are 1 together; b = 0 is the true Days.

    Each partition has rows of its own, to be added up.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            ids = batch.column("campaign_id").to_numpy()
            for key in np.unique(ids).tolist():
                rows = batch.filter(pa.array(ids == key))
                starts, ends = (bits_with_one(rows.column(c)).astype(np.float32) for c in ("noise_start", "noise_end"))
                last = limits[key]
                digest = headed_digests([f"{seed}|{b}" for b in range(1, len(last) + 1)], rows.column("tail"))
                dealt = [np.searchsorted(days[key], rows.column("Day").to_numpy())]
                dealt += [np.searchsorted(last[b], digest[:, b]) for b in range(len(last))]
                if key not in sums:
                    sums[key] = np.zeros((len(dealt), len(days[key]), starts.shape[1], ends.shape[1]))
                for b, day in enumerate(dealt):
                    for at in range(len(days[key])):
                        own = np.flatnonzero(day == at)
                        sums[key][b, at] += starts[own].T @ ends[own]
        for key, found in sums.items():
            b, at = (x.ravel() for x in np.indices(found.shape[:2]))
            columns = [np.full(len(b), key), b.astype(np.int32), np.array(days[key], dtype=np.int32)[at]]
            ones = pa.array(list(found.reshape(len(b), -1)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), ones], ["campaign_id", "b", "Day", "ones"])

    return reports.mapInArrow(count, "campaign_id long, b int, Day int, ones array<double>")


def route_drift(reports: DataFrame, campaigns: DataFrame, districts: DataFrame, permutations: int = 99, seed: int = 42) -> DataFrame:
    """(campaign_id, reports, days, drift, p_value) for every usable campaign with reports from two or more Days.

    ``drift`` adds up how far each Day's unbiased route shares lie from those of all Days,
    squared and weighted by the Day's reports.  ``p_value`` is the share of shuffles, the
    true one included, that drift at least as much when Days are dealt out anew among the
    same reports.  A report's place in a shuffle depends on its id alone.  Reports without
    a Day take no part.

    Shuffles are never written out or sorted as a whole: a few digests per shuffle tell
    which Day a report receives, and only counts of bits that are 1 together leave the tasks.
    """
    if permutations < 1:
        raise ValueError("the number of permutations must be at least 1")
    usable, valid = usable_reports(reports, campaigns, districts, (*HISTOGRAM_COLUMNS, "Day"))
    spark = reports.sparkSession
    tail = F.concat_ws("|", F.lit(""), F.col("report_id").cast("string")).alias("tail")
    known = valid.where("Day IS NOT NULL").select("campaign_id", F.col("Day").cast("int").alias("Day"), "noise_start", "noise_end", tail)
    # Every task returns counts for all shuffles, so there are no more tasks than keep the machines busy.
    known = known.repartition(TASKS_PER_CORE * spark.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counted = pd.DataFrame(known.groupBy("campaign_id", "Day").agg(F.count("*").alias("n")).collect(), columns=["campaign_id", "Day", "n"])
        compared = {int(c): own.sort_values("Day") for c, own in counted.groupby("campaign_id") if len(own) > 1}
        taking_part = known.where(F.col("campaign_id").isin(list(compared) or [None]))
        ends = {c: own["n"].to_numpy().cumsum() for c, own in compared.items()}
        limits = day_limits(taking_part, ends, permutations, seed) if compared else {}
        ones = shuffled_ones(taking_part, {c: own["Day"].tolist() for c, own in compared.items()}, limits, seed)
        noise = spark.createDataFrame([(c, s.noise.p, s.noise.flip) for c, s in usable.items()], "campaign_id long, p double, q double")
        tables = ones.join(F.broadcast(noise), "campaign_id")
        drifts = tables.groupBy("campaign_id", "b").applyInPandas(_drift, "campaign_id long, b int, reports long, days long, drift double")
        rows = drifts.collect()  # one per campaign and shuffle
    finally:
        known.unpersist()
    out = []
    for true in sorted((r for r in rows if r["b"] == 0), key=lambda r: r["campaign_id"]):
        others = [r["drift"] for r in rows if r["campaign_id"] == true["campaign_id"] and r["b"] > 0]
        as_far = sum(t >= true["drift"] * (1 - SAME) for t in others)
        out.append((true["campaign_id"], true["reports"], true["days"], true["drift"], (1 + as_far) / (permutations + 1)))
    return spark.createDataFrame(out, "campaign_id long, reports long, days long, drift double, p_value double")


def _drift(parts: pd.DataFrame) -> pd.DataFrame:
    """The statistic of one shuffle, from its (D + 1)^2 counts per Day and partition."""
    first = parts.iloc[0]
    table = np.stack([np.sum(own.to_list(), axis=0) for _, own in parts.groupby("Day")["ones"]])
    size = int(round(table.shape[1] ** 0.5))
    table = table.reshape(len(table), size, size)
    reports = table[:, :1, :1]

    def shares(t: np.ndarray, n: np.ndarray) -> np.ndarray:
        p, q = first["p"], first["q"]
        return (t[:, 1:, 1:] - q * (t[:, 1:, :1] + t[:, :1, 1:]) + q * q * n) / (p - q) ** 2 / n

    apart = shares(table, reports) - shares(table.sum(axis=0, keepdims=True), reports.sum(axis=0, keepdims=True))
    drift = float((reports * apart**2).sum())
    return pd.DataFrame([(first["campaign_id"], first["b"], int(reports.sum()), len(table), drift)], columns=["campaign_id", "b", "reports", "days", "drift"])
