"""Working sessions of taxis, kept current as visits arrive.

A session is a run of one taxi's visits without a long gap.  Each micro-batch joins
its visits to the sessions still open and writes the result to its own
``batch_id=<n>`` folder, so a batch repeated after a stop rewrites the same rows.  A
session is closed, and never read again, once no visit that still counts can reach it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from routeprivacy.operators.matching import WEEK_START
from routeprivacy.sources.visits import typed_visits

SESSION_COLUMNS = ("T_Link_ID", "session_start", "session_end", "visits")
SESSION_SCHEMA = "T_Link_ID string, session_start timestamp, session_end timestamp, visits long, open boolean, batch_id int"


@dataclass(frozen=True)
class SessionRules:
    """The longest gap inside a session in half hours, and how many hours late a visit may be logged."""

    max_gap: int = 4
    max_delay: int = 24
    week_start: str = WEEK_START

    def gap(self) -> Column:
        return F.make_dt_interval(mins=F.lit(30 * self.max_gap))

    def delay(self) -> Column:
        return F.make_dt_interval(hours=F.lit(self.max_delay))


def timed_visits(raw: DataFrame, rules: SessionRules) -> DataFrame:
    """(T_Link_ID, happened, logged_at, late) of raw visits that name a taxi and a slot of the week."""
    slot = (F.col("Day").cast("long") - 1) * 48 + F.col("Time")
    start = F.unix_micros(F.lit(rules.week_start).cast("timestamp"))
    named = typed_visits(raw).where("T_Link_ID IS NOT NULL AND Day BETWEEN 1 AND 7 AND Time BETWEEN 0 AND 47")
    timed = named.select("T_Link_ID", F.timestamp_micros(start + slot * 1_800_000_000).alias("happened"), "logged_at")
    return timed.withColumn("late", F.coalesce(F.col("logged_at") > F.col("happened") + rules.delay(), F.lit(False)))


def joined_sessions(parts: DataFrame, rules: SessionRules) -> DataFrame:
    """``parts`` (T_Link_ID, session_start, session_end, visits) with those joined that no long gap parts.

    A window holds one taxi's parts, of which there are at most as many as the week has slots.
    """
    in_order = Window.partitionBy("T_Link_ID").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("session_start") <= reached + rules.gap(), 0).otherwise(1)
    return (
        parts.withColumn("begins", begins)
        .withColumn("number", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("T_Link_ID", "number")
        .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("visits").alias("visits"))
        .drop("number")
    )


def start_sessions(
    raw_stream: DataFrame, path: str, late_path: str, checkpoint: str, rules: SessionRules = SessionRules(), trigger: dict | None = None
) -> StreamingQuery:
    """Keep the sessions of a visit stream under ``path`` and set visits logged too late aside under ``late_path``.

    The stream must come in the order of ``logged_at`` from batch to batch; inside a
    batch any order will do.  Then a session that ended more than the longest delay and
    gap before the newest ``logged_at`` can no longer change.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        visits = timed_visits(batch, rules).persist()
        try:
            visits.where("late").drop("late").write.mode("overwrite").parquet(f"{late_path}/batch_id={int(batch_id)}")
            slots = visits.where("NOT late").groupBy("T_Link_ID", F.col("happened").alias("session_start")).agg(F.count("*").alias("visits"))
            parts = slots.select("T_Link_ID", "session_start", F.col("session_start").alias("session_end"), "visits")
            if batch_id > 0:
                earlier = spark.read.schema(SESSION_SCHEMA).parquet(path).where((F.col("batch_id") == batch_id - 1) & F.col("open"))
                parts = parts.unionByName(earlier.select(*SESSION_COLUMNS))
            newest = F.lit(visits.agg(F.max("logged_at")).first()[0]).cast("timestamp")
            closed = F.col("session_end") + rules.gap() + rules.delay() < newest
            sessions = joined_sessions(parts, rules).withColumn("open", ~F.coalesce(closed, F.lit(False)))
            sessions.write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}")
        finally:
            visits.unpersist()

    stream = raw_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return stream.trigger(**(trigger or {"availableNow": True})).start()


def current_sessions(spark: SparkSession, path: str) -> DataFrame:
    """(T_Link_ID, session_start, session_end, visits): all closed sessions and those open after the last batch."""
    sessions = spark.read.schema(SESSION_SCHEMA).parquet(path)
    last = sessions.agg(F.max("batch_id")).first()[0]
    return sessions.where(~F.col("open") | (F.col("batch_id") == last)).select(*SESSION_COLUMNS)
