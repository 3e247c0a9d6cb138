"""Column expressions shared by the operators that work inside the JVM."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeprivacy.sources.tables import preferring, work_folder

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Characters between words where a word is letters, digits and everything beyond ASCII.
PLAIN_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Characters between words where a word is whatever stands between white space.
SPACE_GAP = r"[\x20\x09-\x0D]+"
# Rows sent to a Python worker at once: both it and the JVM hold them whole, in every running task.
ARROW_BYTES = "4m"


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_of(column: str | Column) -> Column:
    """The text, with null as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column, gap: str) -> Column:
    """The words of ``text`` between runs matching ``gap``, none of them empty."""
    return F.array_remove(F.split(text, gap), "")


def running(values: Column, step) -> Column:
    """Running total of an array of longs under an associative ``step``, in n log n time."""
    doublings = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + F.lit(1))).cast("int"))

    def double(done: Column, k: Column) -> Column:
        gap = F.pow(F.lit(2), k).cast("int")
        return F.transform(done, lambda x, i: F.when(i >= gap, step(x, F.get(done, i - gap))).otherwise(x))

    return F.aggregate(doublings, values, double)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to shared storage and read back, so that nothing above computes it again.

    Each call writes a folder of its own under the session's checkpoint folder;
    a lost executor costs only a re-read.
    """
    spark = df.sparkSession
    folder = f"{work_folder(spark, name)}-{uuid.uuid4().hex}"
    schema = df.schema
    with preferring(spark, "spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BYTES):
        df.write.parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """(row, document): every row of ``df`` as a struct with a number of its own, written once so that it never changes."""
    return saved(df.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), name)
