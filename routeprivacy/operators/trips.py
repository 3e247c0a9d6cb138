"""From visits to trips.

A trip joins two consecutive in-domain visits of one taxi.  Visits are kept
when their location is one of the first D codes (exact text; a null location
fails), then each taxi's kept visits are ordered by Day, then Time, nulls
first, then location, and each visit's end is the next kept visit's location.
An outside visit between two domain visits is therefore bridged, self-loops
count and there is no gap limit.  A visit with a null Day or Time starts no
trip but can end one, and a taxi's last visit starts none.

Scale: one taxi id may hold a large share of all rows, so the visits are not
windowed directly.  Visits that tie on (taxi, Day, Time, location) are
identical in order and produce identical trips, so they are first counted
with a map-side-combined aggregation.  The window then runs over distinct
slots, of which a taxi has at most (distinct Day, Time pairs) x D, however
many visits it logs.  A slot of n visits gives n-1 self-loops plus one trip to
the next slot.  Trips are carried with a ``weight`` (how many identical trips
the row stands for) through every aggregation, and expanded to one row per
trip only where a caller asks for trip rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeprivacy.sources.districts import Domain

TRIP_COLUMNS = ("T_Link_ID", "Day", "Time", "start", "end")

# Largest array built while expanding weighted trips into rows.
EXPAND_CHUNK = 4096


def domain_visits(visits: DataFrame, domain: Domain) -> DataFrame:
    """Typed visits whose Dest is a domain code, as (T_Link_ID, Day, Time, start); repeats kept."""
    return visits.where(domain.contains(F.col("Dest"))).select(
        "T_Link_ID", "Day", "Time", F.col("Dest").alias("start")
    )


def visit_slots(visits: DataFrame, domain: Domain) -> DataFrame:
    """Kept visits counted per slot: (T_Link_ID, Day, Time, Dest, n)."""
    return (
        visits.where(domain.contains(F.col("Dest")) & F.col("T_Link_ID").isNotNull())
        .groupBy("T_Link_ID", "Day", "Time", "Dest")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def linked_slots(slots: DataFrame, max_gap: int | None = None, apart: tuple[str, ...] = ()) -> DataFrame:
    """The trips of ``slots`` as (T_Link_ID, Day, Time, start, end, weight).

    With ``max_gap``, a trip stays only if its visits lie at most so many half hours apart.
    Slots that differ in the columns ``apart`` are never linked; those columns are kept.
    """
    order = Window.partitionBy(*apart, "T_Link_ID").orderBy(
        F.col("Day").asc_nulls_first(), F.col("Time").asc_nulls_first(), F.col("Dest").asc()
    )
    following = F.lead("Dest").over(order)
    if max_gap is not None:
        if max_gap < 0:
            raise ValueError("max_gap must be at least 0")
        half_hours = F.col("Day").cast("long") * 48 + F.col("Time")
        following = F.when(F.lead(half_hours).over(order) - half_hours <= max_gap, following)
    linked = slots.withColumn("next", following)
    legs = F.array(
        F.struct(F.col("Dest").alias("end"), (F.col("n") - 1).alias("weight")),
        F.struct(F.col("next").alias("end"), F.lit(1).cast("long").alias("weight")),
    )
    return (
        linked.where(F.col("Day").isNotNull() & F.col("Time").isNotNull())
        .select(*apart, "T_Link_ID", "Day", "Time", F.col("Dest").alias("start"), F.inline(legs))
        .where(F.col("end").isNotNull() & (F.col("weight") > 0))
    )


def weighted_trips(visits: DataFrame, domain: Domain, max_gap: int | None = None) -> DataFrame:
    """Trips as (T_Link_ID, Day, Time, start, end, weight); weights sum to the trip count."""
    return linked_slots(visit_slots(visits, domain), max_gap)


def expand(weighted: DataFrame, weight: str = "weight") -> DataFrame:
    """One row per unit of ``weight``, without the weight column.

    Weights are split into chunks of at most ``EXPAND_CHUNK`` first, so no
    array larger than a chunk is built for a heavily repeated row.
    """
    w = F.col(weight)
    keep = [c for c in weighted.columns if c != weight]
    chunked = weighted.select(
        *keep,
        w.alias("_w"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((w - 1) / EXPAND_CHUNK).cast("long"))).alias("_chunk"),
    )
    size = F.least(F.lit(EXPAND_CHUNK).cast("long"), F.col("_w") - F.col("_chunk") * EXPAND_CHUNK)
    return chunked.select(*keep, F.explode(F.sequence(F.lit(1).cast("long"), size)).alias("_i")).drop("_i")


def trips(visits: DataFrame, domain: Domain, max_gap: int | None = None) -> DataFrame:
    """One row per trip: (T_Link_ID, Day, Time, start, end); repeated visits give repeated trips."""
    return expand(weighted_trips(visits, domain, max_gap)).select(*TRIP_COLUMNS)


def with_one_hot(trips_df: DataFrame, domain: Domain) -> DataFrame:
    """Adds origin_start and origin_end, the one-hot strings of start and end."""
    return trips_df.withColumns(
        {
            "origin_start": domain.one_hot(F.col("start")),
            "origin_end": domain.one_hot(F.col("end")),
        }
    )


def trip_weight(df: DataFrame) -> Column:
    """The weight column when present, else 1 per row."""
    return F.col("weight") if "weight" in df.columns else F.lit(1).cast("long")
