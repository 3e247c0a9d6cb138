"""Connected components of a table of links."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeprivacy.llm.columns import saved


def connected(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); the component is its smallest id.

    In every round each id points to the neighbour of lowest hash, or to itself,
    and the links are drawn anew between what they point to.  A random order
    per round shrinks chains and stars alike, so rounds grow with the logarithm of
    the longest chain.  No group of ids ever meets in one task.
    """
    rest = saved(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    steps: list[DataFrame] = []
    for salt in count():
        if rest.isEmpty():
            break

        def order(column: str, salt: int = salt):
            return F.struct(F.xxhash64(F.lit(salt), column).alias("h"), F.col(column).alias("id"))

        both = rest.unionByName(rest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min(order("b")).alias("low"))
        step = saved(lowest.select(F.col("a").alias("id"), F.least("low", order("a"))["id"].alias("to")), "link_steps")
        steps.append(step)
        moved = rest.join(step.select(F.col("id").alias("a"), F.col("to").alias("to_a")), "a").join(
            step.select(F.col("id").alias("b"), F.col("to").alias("to_b")), "b"
        )
        rest = saved(
            moved.where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct(),
            "links",
        )
    if not steps:
        return rest.select(F.col("a").alias("id"), F.col("b").alias("component"))
    roots = steps.pop()
    while steps:
        later = roots.select(F.col("id").alias("to"), F.col("to").alias("root"))
        roots = steps.pop().join(later, "to", "left").select("id", F.coalesce("root", "to").alias("to"))
    roots = saved(roots, "link_roots")
    smallest = roots.groupBy("to").agg(F.min("id").alias("component"))
    return roots.join(smallest, "to").select("id", "component")
