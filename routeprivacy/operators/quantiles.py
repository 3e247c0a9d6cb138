"""Exact quantiles of many groups, however large one of them is."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Equal parts into which a search interval is cut in each round.
PARTS = 4096


def exact_quantiles(values: DataFrame, by: tuple[str, ...], value: str, percents: tuple[int, ...]) -> DataFrame:
    """(by..., percent, value): the smallest value of a group that at least so many percent of its rows don't exceed.

    The wanted rank is searched for in ever smaller intervals.  Each round counts a
    group's rows per part of the interval and goes on with the part that holds the rank,
    so only counts are shuffled and no group ever meets in one task.  Whole numbers need
    one round for every 12 bits of their range.

    ``value`` is a long; rows where it is null take no part.  Null is a group key of its
    own.  ``values`` is read once per round and should be a table or cached.
    """
    known = values.where(F.col(value).isNotNull()).select(*by, F.col(value).alias("value"))
    low, high = known.agg(F.min("value"), F.max("value")).first()
    keys = [*by, "percent"]
    ranks = F.array(*(F.struct(F.lit(p).alias("percent"), F.expr(f"({p} * n + 99) div 100").alias("rank")) for p in percents))
    groups = known.groupBy(*by).agg(F.count("*").alias("n"))
    searched = groups.select(*by, F.inline(ranks)).withColumn("from", F.lit(low).cast("long"))
    width = 1
    while low is not None and width <= high - low:
        width *= PARTS
    while width > 1:
        width //= PARTS
        same = reduce(Column.__and__, (F.col(f"v.{n}").eqNullSafe(F.col(f"s.{n}")) for n in by))
        met = known.alias("v").join(searched.alias("s"), same).select("s.*", (F.col("value") - F.col("from")).alias("above"))
        inside = met.where(f"above BETWEEN 0 AND {width * PARTS - 1}").withColumn("part", F.expr(f"above div {width}"))
        counts = inside.groupBy(*keys, "rank", "from", "part").agg(F.count("*").alias("n"))
        upto = counts.withColumn("upto", F.sum("n").over(Window.partitionBy(*keys).orderBy("part")))
        searched = upto.where("rank <= upto AND rank > upto - n").select(
            *keys, F.expr("rank - upto + n").alias("rank"), F.expr(f"from + part * {width}").alias("from")
        )
    return searched.select(*keys, F.col("from").alias(value))
