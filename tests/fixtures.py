"""Small inputs built by the tests, with the odd rows the operators must handle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routeprivacy.sources.visits import RAW_VISIT_SCHEMA

# Districts of a three-code domain followed by codes outside it.
DISTRICT_CODES = ["1111", "1114", "1117", "1120", "1121"]

# Invented visit log: the trip-extraction worked example.  Columns are
# T_Link_ID, Day, Time, Weather, Dest, CntOn, CntOff, CntEmp, _c8.
F1_VISITS = [
    ("A", "1", "2", None, "1114", "1", "0", "0", None),
    ("A", "1", "0", None, "1111", "1", "0", "0", None),
    ("A", "1", "3", None, "9999", "1", "0", "0", None),
    ("A", "1", "4", None, "1117", "1", "0", "0", None),
    ("A", "2", "0", None, "1117", "1", "0", "0", None),
    ("B", "1", "5", None, "1111", "1", "0", "0", None),
    ("B", "1", "6", None, None, "1", "0", "0", None),
    ("B", "7", "47", None, "1114", "1", "0", "0", None),
    ("C", "3", "10", None, "1111", "1", "0", "0", None),
    ("D", "1", "1", None, "1114", "1", "0", "0", None),
    ("D", "2", None, None, "1111", "1", "0", "0", None),
    ("D", "2", "5", None, "1117", "1", "0", "0", None),
    (None, "1", "1", None, "1111", "1", "0", "0", None),
    (None, "1", "2", None, "1114", "1", "0", "0", None),
]

F1_TRIPS = [
    ("A", 1, 0, "1111", "1114"),
    ("A", 1, 2, "1114", "1117"),
    ("A", 1, 4, "1117", "1117"),
    ("B", 1, 5, "1111", "1114"),
    ("D", 1, 1, "1114", "1111"),
]


def districts(spark: SparkSession) -> DataFrame:
    rows = [(c, i, f"District {i}", "core") for i, c in enumerate(DISTRICT_CODES)]
    return spark.createDataFrame(rows, "code string, position int, label string, zone string")


def raw_visits(spark: SparkSession, rows) -> DataFrame:
    full = [tuple(r) + (None,) if len(r) == 9 else tuple(r) for r in rows]
    return spark.createDataFrame(full, RAW_VISIT_SCHEMA)


def histogram(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, "noise_start string, noise_end string, count long")
