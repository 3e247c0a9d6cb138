"""Likelihoods of noisy reports and the long form of one EM step.

For a report y of D bits with m ones and a true position i,

    L(y; i) = prod_k (k == i ? (y[k] ? p : 1-p) : (y[k] ? q : 1-q))
            = q^m (1-q)^(D-m) * (y[i] ? p/q : (1-p)/(1-q)),

so each row costs O(1) after the count of ones.  The tables here are the long
form: one row per report pair and candidate route, U * D^2 rows.  They are
generated per report pair by exploding the D*D cell numbers (no join), and
they keep the report pair's hash partitioning, so the per-pair normalising
window needs no further shuffle.  Estimation itself uses
the factorised form in :mod:`routeprivacy.plans.em`; these operators serve as
its cross-check and as outputs in their own right.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeprivacy.functions.bits import bit_at, count_ones, one_hot
from routeprivacy.settings import Noise

PAIR = ("noise_start", "noise_end")
ROUTE = ("origin_start", "origin_end")


def _base(bits: Column, width: int, q: float) -> Column:
    """q^m (1-q)^(D-m) for a report with m ones."""
    m = count_ones(bits)
    return F.pow(F.lit(q), m) * F.pow(F.lit(1.0 - q), F.lit(width) - m)


def _factor(bits: Column, position: Column, p: float, q: float) -> Column:
    return F.when(bit_at(bits, position) == "1", F.lit(p / q)).otherwise(F.lit((1.0 - p) / (1.0 - q)))


def endpoint_likelihood(reports: DataFrame, width: int, noise: Noise) -> DataFrame:
    """(report, origin, prob) for each distinct string of ``reports.report`` and each position."""
    p, q = float(noise.p), float(noise.flip)
    distinct = reports.select("report").distinct().withColumn("_base", _base(F.col("report"), width, q))
    cells = distinct.select("report", "_base", F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("position"))
    return cells.select(
        "report",
        one_hot(F.col("position"), width).alias("origin"),
        (F.col("_base") * _factor(F.col("report"), F.col("position"), p, q)).alias("prob"),
    )


def likelihood_table(pairs: DataFrame, width: int, noise: Noise) -> DataFrame:
    """(noise_start, origin_start, noise_end, origin_end, prob) for each distinct pair and route.

    A report of another width than ``width`` fails the run, whichever end it belongs to.
    """
    p, q = float(noise.p), float(noise.flip)
    wrong = F.raise_error(F.lit(f"a report's width disagrees with the domain size {width}"))
    checked = [F.when(F.length(c) == width, F.col(c)).otherwise(wrong).alias(c) for c in PAIR]
    distinct = pairs.select(*checked).distinct().withColumns(
        {"_bs": _base(F.col("noise_start"), width, q), "_be": _base(F.col("noise_end"), width, q)}
    )
    cells = distinct.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(width * width - 1))).alias("_cell")
    ).withColumns({"i": (F.col("_cell") / width).cast("int"), "j": (F.col("_cell") % width).cast("int")})
    prob = (
        F.col("_bs")
        * _factor(F.col("noise_start"), F.col("i"), p, q)
        * F.col("_be")
        * _factor(F.col("noise_end"), F.col("j"), p, q)
    )
    return cells.select(
        "noise_start",
        one_hot(F.col("i"), width).alias("origin_start"),
        "noise_end",
        one_hot(F.col("j"), width).alias("origin_end"),
        prob.alias("prob"),
    )


def route_posterior(likelihoods: DataFrame, theta: DataFrame | None = None) -> DataFrame:
    """(noise_start, noise_end, origin_start, origin_end, e_step_result) for a prior ``theta``.

    ``theta`` has (origin_start, origin_end, theta) with at most D*D rows and is
    broadcast; routes absent from it take no part.  Without it the prior is
    uniform and cancels.
    """
    if theta is None:
        weighted = likelihoods.withColumn("_w", F.col("prob"))
    else:
        weighted = likelihoods.join(F.broadcast(theta.select(*ROUTE, "theta")), list(ROUTE)).withColumn(
            "_w", F.col("theta") * F.col("prob")
        )
    per_pair = Window.partitionBy(*PAIR)
    return weighted.select(
        *PAIR, *ROUTE, F.try_divide(F.col("_w"), F.sum("_w").over(per_pair)).alias("e_step_result")
    )


def long_form_step(histogram: DataFrame, width: int, noise: Noise, theta: DataFrame | None = None) -> DataFrame:
    """One EM iteration in long form: (origin_start, origin_end, theta) = sum c * post / N."""
    lik = likelihood_table(histogram.select(*PAIR), width, noise)
    post = route_posterior(lik, theta)
    total = histogram.agg(F.sum("count")).first()[0]
    return (
        post.join(histogram, list(PAIR))
        .groupBy(*ROUTE)
        .agg(F.sum(F.col("count") * F.col("e_step_result")).alias("_s"))
        .select(*ROUTE, (F.col("_s") / F.lit(float(total))).alias("theta"))
    )
