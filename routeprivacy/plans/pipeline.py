"""The route study as four jobs with stage tables between them.

Stages run in order -- typed visits (with quarantine), true distribution,
noisy trips, likelihood table, estimate -- and each reads the table the
previous one wrote rather than recomputing it, so all stages see the same
trips.  Every stage overwrites its own folder through Spark's committer; a
rerun after a stop at any stage replaces partial output and produces the same
stage contents and result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeprivacy.operators.likelihood import likelihood_table
from routeprivacy.operators.privacy import noisy_trip_rows, privatise
from routeprivacy.operators.routes import route_distribution
from routeprivacy.operators.trips import expand, weighted_trips
from routeprivacy.plans import em
from routeprivacy.plans.evaluate import estimate_vs_truth
from routeprivacy.settings import Estimation, Noise
from routeprivacy.sources import stage
from routeprivacy.sources.districts import load_domain
from routeprivacy.sources.visits import ingest_visits, read_typed_visits


def run_route_study(
    raw_visits: DataFrame,
    districts: DataFrame,
    size: int,
    root: str,
    noise: Noise = Noise(),
    estimation: Estimation = Estimation(),
    fmt: str = "parquet",
) -> DataFrame:
    """Run all stages under ``root`` and return the rows of the result file ``<root>/result/<D>``.

    ``fmt`` is the format of the tables that later stages and other programs read; it
    changes no result.  The typed visit log is always Parquet, which keeps its timestamps whole.
    """
    noise.check()
    estimation.check()
    spark = raw_visits.sparkSession
    domain = load_domain(districts, size)
    paths = {name: f"{root.rstrip('/')}/{name}" for name in ("visits", "truth", "noisy", "likelihood", "result")}

    ingest_visits(raw_visits, paths["visits"])
    typed = read_typed_visits(spark, paths["visits"])

    stage.write_stage(route_distribution(weighted_trips(typed, domain), domain), paths["truth"], fmt)

    noisy = noisy_trip_rows(expand(privatise(weighted_trips(typed, domain), domain, noise)))
    stage.write_stage(noisy, paths["noisy"], fmt)
    noisy = stage.read_stage(spark, paths["noisy"], noisy.schema, fmt)

    stage.write_stage(likelihood_table(noisy, domain.size, noise), paths["likelihood"], fmt)

    histogram = noisy.groupBy("noise_start", "noise_end").agg(F.count(F.lit(1)).alias("count"))
    fit = em.fit(histogram, em.Problem(key=0, size=domain.size, noise=noise, estimation=estimation))
    truth = stage.read_stage(spark, paths["truth"], stage.DISTRIBUTION_SCHEMA, fmt)
    result = estimate_vs_truth(em.theta_table(spark, [fit]), truth)
    folder = stage.write_result_csv(result, paths["result"], domain.size)
    return stage.read_result_csv(spark, folder)
