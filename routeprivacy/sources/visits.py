"""The raw visit log: its fixed schema, typing of Day and Time, and the quarantine.

The collector keeps every field as text.  Day and Time become integers; a row
whose Day or Time holds text that is neither blank nor a base-10 integer is
malformed and set aside with its original text.  Integers outside the
documented ranges are kept, and no other column is trimmed or re-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routeprivacy.functions.text import is_malformed_int, parse_int
from routeprivacy.sources.tables import preferring

VISIT_FIELDS = ("T_Link_ID", "Day", "Time", "Weather", "Dest", "CntOn", "CntOff", "CntEmp", "_c8")

# Raw log as received: nine text fields in this order, plus the arrival time.
RAW_VISIT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in VISIT_FIELDS]
    + [T.StructField("logged_at", T.TimestampType(), True)]
)

# The same rows after typing.
TYPED_VISIT_SCHEMA = T.StructType(
    [
        T.StructField(name, T.IntegerType() if name in ("Day", "Time") else T.StringType(), True)
        for name in VISIT_FIELDS
    ]
    + [T.StructField("logged_at", T.TimestampType(), True)]
)

# What ingest writes: typed rows, and for malformed ones their original text and the reason.
INGESTED_SCHEMA = T.StructType(
    TYPED_VISIT_SCHEMA.fields
    + [T.StructField(name, T.StringType(), True) for name in ("Day_text", "Time_text", "reason", "outcome")]
)

QUARANTINE_COLUMNS = ("T_Link_ID", "Day", "Time", "Dest", "logged_at", "reason")


def read_visit_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read a visit CSV with the fixed schema bound by position; every field stays text.

    Files without a ``logged_at`` field get it as null.
    """
    nine = T.StructType(RAW_VISIT_SCHEMA.fields[: len(VISIT_FIELDS)])
    df = spark.read.schema(nine).option("header", header).option("mode", "PERMISSIVE").csv(path)
    return df.withColumn("logged_at", F.lit(None).cast("timestamp"))


def _bad_day() -> F.Column:
    return is_malformed_int(F.col("Day"))


def _bad_time() -> F.Column:
    return is_malformed_int(F.col("Time"))


def typed_visits(raw: DataFrame) -> DataFrame:
    """Well-formed rows with Day and Time as integers; every other column unchanged."""
    return raw.where(~_bad_day() & ~_bad_time()).select(
        *[
            parse_int(F.col(c)).alias(c) if c in ("Day", "Time") else F.col(c)
            for c in (*VISIT_FIELDS, "logged_at")
        ]
    )


def visit_quarantine(raw: DataFrame) -> DataFrame:
    """Malformed rows with their original text and the reason: 'bad_day' first, else 'bad_time'."""
    return raw.where(_bad_day() | _bad_time()).select(
        "T_Link_ID",
        "Day",
        "Time",
        "Dest",
        "logged_at",
        F.when(_bad_day(), F.lit("bad_day")).otherwise(F.lit("bad_time")).alias("reason"),
    )


def ingest_visits(raw: DataFrame, path: str) -> dict[str, int]:
    """Write typed visits and malformed rows as one stage table, in one pass, replacing earlier content.

    The table is partitioned by ``outcome``; malformed rows keep their original
    text.  Returns how many rows were read, counted at the input by a query of its own, and
    how many the table holds as kept and as quarantined, so that a lost row shows.
    """
    reason = F.when(_bad_day(), F.lit("bad_day")).when(_bad_time(), F.lit("bad_time"))
    typed = {c: F.when(reason.isNull(), parse_int(F.col(c))).alias(c) for c in ("Day", "Time")}
    rows = raw.select(
        *(typed.get(c, F.col(c)) for c in (*VISIT_FIELDS, "logged_at")),
        *(F.when(reason.isNotNull(), F.col(c)).alias(f"{c}_text") for c in ("Day", "Time")),
        reason.alias("reason"),
        F.when(reason.isNull(), F.lit("kept")).otherwise(F.lit("quarantined")).alias("outcome"),
    )
    # A task keeps a file open for each of the two outcomes; otherwise Spark would sort all its rows by outcome first.
    with preferring(raw.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "2"):
        rows.write.mode("overwrite").partitionBy("outcome").parquet(path)
    held = raw.sparkSession.read.schema(INGESTED_SCHEMA).parquet(path).groupBy("outcome").count().collect()
    return {"read": raw.count(), "kept": 0, "quarantined": 0} | {r["outcome"]: r["count"] for r in held}


def read_typed_visits(spark: SparkSession, path: str) -> DataFrame:
    """The kept rows of an ingested visit table."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(path).where("outcome = 'kept'").select(*TYPED_VISIT_SCHEMA.names)
