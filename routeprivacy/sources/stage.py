"""Stage tables handed between jobs, and the headerless CSV result file.

Stage tables are written in a chosen format, replacing earlier content, and
read back with explicit column types, so CSV keeps the leading zeros of bit
strings.  Each write is committed by Spark's output committer, so a job that
stops part-way leaves no partial output after it is rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FORMATS = ("parquet", "csv")

DISTRIBUTION_SCHEMA = T.StructType(
    [
        T.StructField("origin_start", T.StringType()),
        T.StructField("origin_end", T.StringType()),
        T.StructField("prob", T.DoubleType()),
    ]
)

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("origin_start", T.StringType()),
        T.StructField("origin_end", T.StringType()),
        T.StructField("origin_prob", T.DoubleType()),
        T.StructField("noise_prob", T.DoubleType()),
    ]
)


def _check_format(fmt: str) -> str:
    fmt = fmt.lower()
    if fmt not in FORMATS:
        raise ValueError(f"stage format {fmt!r} is not one of {FORMATS}")
    return fmt


def write_stage(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path`` in ``fmt``, replacing earlier content."""
    fmt = _check_format(fmt)
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":  # blanks around a text belong to it
        writer = writer.option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    writer.save(path)


def read_stage(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a stage table with explicit column types."""
    fmt = _check_format(fmt)
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(path)


def write_result_csv(result: DataFrame, root: str, size: int) -> str:
    """Write the result as exactly one headerless CSV file under ``<root>/<D>``; returns that folder.

    A result has at most D*D rows, so gathering it into one file is bounded.
    """
    folder = f"{root.rstrip('/')}/{int(size)}"
    (
        result.select(*[f.name for f in RESULT_SCHEMA.fields])
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", False)
        .csv(folder)
    )
    return folder


def read_result_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read a result file back with bit strings as text and probabilities as doubles."""
    return spark.read.schema(RESULT_SCHEMA).option("header", False).csv(folder)
