"""Route counts and distributions over one-hot encoded trips.

Every function accepts trips with or without a ``weight`` column, so the
weighted trips of :func:`routeprivacy.operators.trips.weighted_trips` are
counted without expanding them.  All aggregations are hash aggregations with
a map-side partial step.  The route key has at most D*D values, so per-route
results are small; totals are windows over those bounded rows instead of values
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeprivacy.operators.trips import trip_weight, with_one_hot
from routeprivacy.sources.districts import Domain

ROUTE_KEY = ("origin_start", "origin_end")


def route_counts(trips_df: DataFrame, domain: Domain) -> DataFrame:
    """(origin_start, origin_end, count) for every route with at least one trip."""
    return (
        with_one_hot(trips_df, domain)
        .groupBy(*ROUTE_KEY)
        .agg(F.sum(trip_weight(trips_df)).cast("long").alias("count"))
    )


def share_of_total(counts: DataFrame, count: str = "count", share: str = "prob", by: tuple = ()) -> DataFrame:
    """Divides ``count`` by its total (within ``by`` groups) as ``share``.

    ``counts`` holds per-route rows (at most D*D per group), so the total is a
    window over a bounded partition and nothing visits the driver.
    """
    total = F.sum(count).over(Window.partitionBy(*by))
    return counts.withColumn(share, F.try_divide(F.col(count).cast("double"), total))


def route_distribution(trips_df: DataFrame, domain: Domain) -> DataFrame:
    """(origin_start, origin_end, prob): each observed route's joint share of all trips."""
    return share_of_total(route_counts(trips_df, domain)).select(*ROUTE_KEY, "prob")


def conditional_route_distribution(trips_df: DataFrame, domain: Domain) -> DataFrame:
    """(origin_start, origin_end, prob): share of the trips leaving origin_start that end at origin_end."""
    counts = route_counts(trips_df, domain)
    return share_of_total(counts, by=("origin_start",)).select(*ROUTE_KEY, "prob")


def route_distribution_by_day(trips_df: DataFrame, domain: Domain) -> DataFrame:
    """(Day, origin_start, origin_end, prob): the route distribution within each trip day."""
    counts = (
        with_one_hot(trips_df, domain)
        .groupBy("Day", *ROUTE_KEY)
        .agg(F.sum(trip_weight(trips_df)).cast("long").alias("count"))
    )
    return share_of_total(counts, by=("Day",)).select("Day", *ROUTE_KEY, "prob")


def route_ids(distribution: DataFrame) -> DataFrame:
    """Adds ``id``: rank from 1 in (origin_start, origin_end) string order.

    The input has at most D*D rows, so the single-partition window is bounded.
    """
    order = Window.orderBy(*ROUTE_KEY)
    return distribution.withColumn("id", F.row_number().over(order).cast("int"))


def entity_trip_counts(trips_df: DataFrame) -> DataFrame:
    """(T_Link_ID, trips, routes): trips per taxi and how many distinct (start, end) pairs they use.

    Distinct routes are counted by a two-step aggregation, first per
    (taxi, start, end), so a taxi with many trips is combined map-side.
    """
    per_route = trips_df.groupBy("T_Link_ID", "start", "end").agg(F.sum(trip_weight(trips_df)).alias("_n"))
    return per_route.groupBy("T_Link_ID").agg(
        F.sum("_n").cast("long").alias("trips"), F.count(F.lit(1)).cast("long").alias("routes")
    )
