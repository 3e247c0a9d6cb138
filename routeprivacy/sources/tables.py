"""Reading the project's Parquet tables by name, and small-side join helpers."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Above this many rows a dimension table is joined by shuffle instead of broadcast.
BROADCAST_ROW_LIMIT = 100_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows; beyond the bound the plain
    DataFrame is returned and Spark chooses a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


@contextmanager
def preferring(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Use ``value`` for a Spark setting within the block, unless the session names one itself."""
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)


def work_folder(spark: SparkSession, name: str, *told_apart_by: object) -> str:
    """A folder for the stage tables of run ``name`` under the session's checkpoint folder.

    Runs that differ in ``told_apart_by`` (input folder, parameters) get different
    folders, so each result stays readable; the same run again replaces its own.

    The checkpoint folder is ``SparkContext.getCheckpointDir()`` (which Spark
    makes unique per application) or else the ``spark.checkpoint.dir`` setting
    with the application id appended; on a cluster it names shared storage.
    A run therefore only ever replaces output of its own application.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        setting = spark.conf.get("spark.checkpoint.dir", None)
        if not setting:
            raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir or call SparkContext.setCheckpointDir")
        root = f"{setting.rstrip('/')}/{sc.applicationId}"
    if told_apart_by:
        name += "-" + hashlib.sha256(repr(told_apart_by).encode()).hexdigest()[:16]
    return f"{root.rstrip('/')}/routeprivacy/{name}"
