"""Comparing an estimate with the truth, ranking routes and restoring codes.

Estimates and distributions here have at most D*D rows, so whole-table
rankings run as single-partition windows of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeprivacy.sources.districts import Domain

ROUTE = ("origin_start", "origin_end")


def ranking(prob: str, by: tuple = ()) -> Window:
    """Order by ``prob`` descending, ties broken by origin_start then origin_end ascending."""
    w = Window.orderBy(F.col(prob).desc(), F.col("origin_start").asc(), F.col("origin_end").asc())
    return w.partitionBy(*by) if by else w


def estimate_vs_truth(estimate: DataFrame, truth: DataFrame, full: bool = False) -> DataFrame:
    """(origin_start, origin_end, origin_prob, noise_prob).

    ``estimate`` has (origin_start, origin_end, theta) and ``truth`` has
    (origin_start, origin_end, prob).  By default one row per route of the
    truth; with ``full`` one row per route of either, a missing share as 0.
    """
    est = estimate.select(*ROUTE, F.col("theta").alias("noise_prob"))
    tru = truth.select(*ROUTE, F.col("prob").alias("origin_prob"))
    if full:
        joined = tru.join(est, list(ROUTE), "full")
        return joined.select(
            *ROUTE,
            F.coalesce(F.col("origin_prob"), F.lit(0.0)).alias("origin_prob"),
            F.coalesce(F.col("noise_prob"), F.lit(0.0)).alias("noise_prob"),
        )
    return tru.join(est, list(ROUTE), "left").select(
        *ROUTE, "origin_prob", F.coalesce(F.col("noise_prob"), F.lit(0.0)).alias("noise_prob")
    )


def with_ranks(comparison: DataFrame) -> DataFrame:
    """(origin_start, origin_end, truth_rank, estimate_rank), each a permutation of 1..rows."""
    return comparison.select(
        *ROUTE,
        F.row_number().over(ranking("origin_prob")).cast("int").alias("truth_rank"),
        F.row_number().over(ranking("noise_prob")).cast("int").alias("estimate_rank"),
    )


def estimate_error(comparison: DataFrame, k: int = 3) -> DataFrame:
    """One row: total_variation, max_abs_error and top_k_overlap of the two rankings."""
    ranked = with_ranks(comparison).join(comparison, list(ROUTE))
    diff = F.abs(F.col("noise_prob") - F.col("origin_prob"))
    return ranked.agg(
        (F.sum(diff) / 2).alias("total_variation"),
        F.max(diff).alias("max_abs_error"),
        F.sum(F.when((F.col("truth_rank") <= k) & (F.col("estimate_rank") <= k), 1).otherwise(0))
        .cast("int")
        .alias("top_k_overlap"),
    )


def top_routes(estimate: DataFrame, domain: Domain, k: int = 10, prob: str = "theta", by: tuple = ()) -> DataFrame:
    """The k most probable routes: (by..., rank, start_code, end_code, prob)."""
    if k < 1:
        raise ValueError("k must be at least 1")
    ranked = estimate.withColumn("rank", F.row_number().over(ranking(prob, by)).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        *by,
        "rank",
        domain.code_of(F.col("origin_start")).alias("start_code"),
        domain.code_of(F.col("origin_end")).alias("end_code"),
        F.col(prob).alias("prob"),
    )


def with_codes(estimate: DataFrame, districts: DataFrame, domain: Domain) -> DataFrame:
    """(start_code, end_code, start_label, end_label, theta): bit strings replaced by codes and labels."""
    labels = F.broadcast(districts.where(F.col("position") < domain.size).select("code", "label"))
    coded = estimate.select(
        domain.code_of(F.col("origin_start")).alias("start_code"),
        domain.code_of(F.col("origin_end")).alias("end_code"),
        "theta",
    )
    starts = labels.select(F.col("code").alias("start_code"), F.col("label").alias("start_label"))
    ends = labels.select(F.col("code").alias("end_code"), F.col("label").alias("end_label"))
    return coded.join(starts, "start_code", "left").join(ends, "end_code", "left").select(
        "start_code", "end_code", "start_label", "end_label", "theta"
    )
