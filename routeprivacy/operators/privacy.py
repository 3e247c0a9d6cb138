"""Randomised one-hot reports of trip endpoints (unary encoding with local
differential privacy).

Each bit of a report comes from its own deterministic draw, keyed by the seed,
the trip, the side and the bit index (see
:func:`routeprivacy.functions.bits.uniform_draw`).  A report therefore
depends only on its trip and the seed: reruns, task retries and repartitioning
change no bit, and identical trips share their report, which lets weighted
trips be randomised once per distinct trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeprivacy.functions.bits import randomised_one_hot
from routeprivacy.operators.trips import TRIP_COLUMNS, trip_weight
from routeprivacy.settings import Noise
from routeprivacy.sources.districts import Domain


def trip_key() -> Column:
    """T_Link_ID, Day, Time, start and end joined by '-', integers in decimal."""
    return F.concat_ws(
        "-",
        F.col("T_Link_ID"),
        F.col("Day").cast("string"),
        F.col("Time").cast("string"),
        F.col("start"),
        F.col("end"),
    )


def privatise(trips_df: DataFrame, domain: Domain, noise: Noise) -> DataFrame:
    """Adds noise_start and noise_end, the randomised one-hot reports of both trip ends.

    Settings are checked before any Spark work.  Other columns, including a
    ``weight`` column, pass through unchanged.
    """
    noise.check()
    key = trip_key()
    p, q, seed, width = float(noise.p), float(noise.flip), int(noise.seed), domain.size
    return trips_df.withColumns(
        {
            "noise_start": randomised_one_hot(domain.position(F.col("start")), width, key, "s", seed, p, q),
            "noise_end": randomised_one_hot(domain.position(F.col("end")), width, key, "e", seed, p, q),
        }
    )


def noisy_trip_rows(noisy: DataFrame, keep_truth: bool = True) -> DataFrame:
    """The trip columns plus the two reports; with ``keep_truth=False`` start and end are dropped."""
    cols = list(TRIP_COLUMNS) if keep_truth else [c for c in TRIP_COLUMNS if c not in ("start", "end")]
    return noisy.select(*cols, "noise_start", "noise_end")


def trip_report_histogram(noisy: DataFrame) -> DataFrame:
    """(noise_start, noise_end, count): trips per noisy report pair."""
    return noisy.groupBy("noise_start", "noise_end").agg(F.sum(trip_weight(noisy)).cast("long").alias("count"))


def randomiser_calibration(noisy: DataFrame, domain: Domain) -> DataFrame:
    """(kind, bits, ones, rate) for the 'true' bits (at each side's true position) and the 'other' bits."""
    w = trip_weight(noisy)
    ps = domain.position(F.col("start"))
    pe = domain.position(F.col("end"))

    def one(bits: str, pos: Column) -> Column:
        return F.when(F.substring(F.col(bits), pos + 1, 1) == "1", 1).otherwise(0)

    def ones(bits: str) -> Column:
        return F.length(bits) - F.length(F.replace(F.col(bits), F.lit("1"), F.lit("")))

    true_ones = one("noise_start", ps) + one("noise_end", pe)
    all_ones = ones("noise_start") + ones("noise_end")
    totals = noisy.agg(
        F.sum(w).alias("trips"),
        F.sum(w * true_ones).alias("true_ones"),
        F.sum(w * (all_ones - true_ones)).alias("other_ones"),
    )
    d = domain.size
    rows = F.array(
        F.struct(F.lit("true").alias("kind"), (F.col("trips") * 2).alias("bits"), F.col("true_ones").alias("ones")),
        F.struct(
            F.lit("other").alias("kind"),
            (F.col("trips") * 2 * (d - 1)).alias("bits"),
            F.col("other_ones").alias("ones"),
        ),
    )
    return (
        totals.select(F.inline(rows))
        .select(
            "kind",
            F.coalesce(F.col("bits"), F.lit(0)).cast("long").alias("bits"),
            F.coalesce(F.col("ones"), F.lit(0)).cast("long").alias("ones"),
        )
        .withColumn("rate", F.try_divide(F.col("ones").cast("double"), F.col("bits")))
    )
