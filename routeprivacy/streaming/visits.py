"""Streaming jobs over the visit log: ingest, route counts and randomised trips.

Visits may arrive late, after later visits of the same taxi, so a new visit
can split or change trips emitted earlier.  Each micro-batch first counts its
visits per slot (taxi, Day, Time, location), which merges a busy taxi's visits
before any shuffle, and writes those counts.  It then links the slots of the taxis it
touched twice, without and with the new visits, and writes the difference as
signed trip changes.  Both go to their own ``batch_id=<n>`` folder, and a batch
reads only what earlier ones wrote, so a replayed batch rewrites the same rows.

Every ``SNAPSHOT_EVERY`` batches the sums so far are written as a snapshot;
the current slots, trips and route counts are the newest snapshot plus the batches
after it -- equal to the batch result over every visit received so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from routeprivacy.operators.privacy import privatise
from routeprivacy.operators.trips import TRIP_COLUMNS, expand, linked_slots, visit_slots
from routeprivacy.settings import Noise
from routeprivacy.sources.districts import Domain
from routeprivacy.sources.visits import typed_visits, visit_quarantine

SLOT_COLUMNS = ("T_Link_ID", "Day", "Time", "Dest")
SLOT_SCHEMA = "T_Link_ID string, Day int, Time int, Dest string, delta long, batch_id int"

# Every this many micro-batches the sums so far are written as a snapshot.
SNAPSHOT_EVERY = 20


def _start(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_visit_ingest(
    raw_stream: DataFrame, typed_path: str, quarantine_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Type each micro-batch of raw visits; append typed rows and the quarantine.

    Each batch is written to its own ``batch_id=<n>`` folder of both tables,
    replacing that folder, so a batch replayed after a failure rewrites the
    same rows instead of adding them twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for df, path in ((typed_visits(batch), typed_path), (visit_quarantine(batch), quarantine_path)):
            df.write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}")
        batch.unpersist()

    return _start(raw_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a table written batch by batch, without the batch column."""
    return spark.read.parquet(path).drop("batch_id")


def _snapshots(path: str) -> str:
    return f"{path.rstrip('/')}/_snapshots"


def _summed(changes: DataFrame, changes_path: str, keys: list[str], upto: int | None = None) -> DataFrame:
    """(keys..., weight): ``changes`` summed, from the newest snapshot and the batches after it."""
    spark = changes.sparkSession
    if upto is not None:
        changes = changes.where(F.col("batch_id") <= upto)
    parts = changes.select(*keys, F.col("delta").alias("weight"))
    try:
        snaps = spark.read.parquet(_snapshots(changes_path))
        if upto is not None:
            snaps = snaps.where(F.col("batch_id") < upto)
        last = snaps.agg(F.max("batch_id")).first()[0]
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        last = None
    if last is not None:
        base = snaps.where(F.col("batch_id") == last).select(*keys, "weight")
        parts = base.unionByName(changes.where(F.col("batch_id") > last).select(*keys, F.col("delta").alias("weight")))
    return parts.groupBy(*keys).agg(F.sum("weight").alias("weight")).where(F.col("weight") > 0)


def _net_weights(spark: SparkSession, changes_path: str, keys: list[str]) -> DataFrame:
    return _summed(spark.read.parquet(changes_path), changes_path, keys)


def _write_changes(changes: DataFrame, keys: list[str], path: str, batch_id: int) -> None:
    """Write one batch's folder under ``path``, and a snapshot when one is due."""
    spark, schema = changes.sparkSession, StructType([*changes.schema.fields, StructField("batch_id", IntegerType())])
    changes.write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}")
    if batch_id > 0 and batch_id % SNAPSHOT_EVERY == 0:
        net = _summed(spark.read.schema(schema).parquet(path), path, keys, upto=batch_id)
        net.write.mode("overwrite").parquet(f"{_snapshots(path)}/batch_id={int(batch_id)}")


def _slots_path(changes_path: str) -> str:
    return f"{changes_path.rstrip('/')}/_slots"


def trip_changes(batch: DataFrame, domain: Domain, changes_path: str, batch_id: int) -> DataFrame:
    """Signed trip changes (T_Link_ID, Day, Time, start, end, delta) that a batch of raw visits makes.

    Writes the batch's slot counts beside the changes first.
    """
    spark, path = batch.sparkSession, _slots_path(changes_path)
    new = visit_slots(typed_visits(batch), domain).withColumnRenamed("n", "delta")
    _write_changes(new, list(SLOT_COLUMNS), path, batch_id)
    written = spark.read.schema(SLOT_SCHEMA).parquet(path)
    added = written.where(F.col("batch_id") == batch_id).select(*SLOT_COLUMNS, F.col("delta").alias("n"))
    earlier = _summed(written, path, list(SLOT_COLUMNS), upto=batch_id - 1).withColumnRenamed("weight", "n")
    before = earlier.join(added.select("T_Link_ID").distinct(), "T_Link_ID", "left_semi")
    after = before.unionByName(added).groupBy(*SLOT_COLUMNS).agg(F.sum("n").alias("n"))
    signed = linked_slots(after).unionByName(linked_slots(before).withColumn("weight", -F.col("weight")))
    return signed.groupBy(*TRIP_COLUMNS).agg(F.sum("weight").alias("delta")).where(F.col("delta") != 0)


def _start_changes(
    raw_stream: DataFrame, domain: Domain, noise: Noise | None, changes_path: str, checkpoint: str, trigger: dict | None
) -> StreamingQuery:
    keys = [*TRIP_COLUMNS, *(("noise_start", "noise_end") if noise else ())]

    def write(batch: DataFrame, batch_id: int) -> None:
        changes = trip_changes(batch, domain, changes_path, batch_id)
        _write_changes(privatise(changes, domain, noise) if noise else changes, keys, changes_path, batch_id)

    return _start(raw_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger)


def start_trip_changes(
    raw_stream: DataFrame, domain: Domain, changes_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write the trip changes of a visit stream under ``changes_path``, batch by batch."""
    return _start_changes(raw_stream, domain, None, changes_path, checkpoint, trigger)


def current_route_counts(spark: SparkSession, changes_path: str, domain: Domain) -> DataFrame:
    """(origin_start, origin_end, count): route counts over every visit streamed so far."""
    trips = _net_weights(spark, changes_path, list(TRIP_COLUMNS))
    return (
        trips.groupBy(
            domain.one_hot(F.col("start")).alias("origin_start"), domain.one_hot(F.col("end")).alias("origin_end")
        )
        .agg(F.sum("weight").alias("count"))
        .where(F.col("count") > 0)
    )


def start_noisy_trips(
    raw_stream: DataFrame,
    domain: Domain,
    noise: Noise,
    changes_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Write randomised trip changes; a withdrawn trip carries the same report as when it was added."""
    noise.check()
    return _start_changes(raw_stream, domain, noise, changes_path, checkpoint, trigger)


def current_noisy_trips(spark: SparkSession, changes_path: str) -> DataFrame:
    """One row per current trip with its reports: the net changes per trip, expanded."""
    current = _net_weights(spark, changes_path, [*TRIP_COLUMNS, "noise_start", "noise_end"])
    return expand(current).select(*TRIP_COLUMNS, "noise_start", "noise_end")
