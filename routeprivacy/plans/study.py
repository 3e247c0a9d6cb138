"""The route study over the visit log: truth, randomised trips, likelihoods and
the estimate set beside the truth.

Functions take the input DataFrames (raw visits, districts) and parameters and
return DataFrames; nothing but theta (D*D numbers) and the first D district
codes reaches the driver.  Weighted trips are reused by the truth and the
randomisation, so they are persisted for the length of a study.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeprivacy.operators.privacy import noisy_trip_rows, privatise, trip_report_histogram
from routeprivacy.operators.routes import route_distribution
from routeprivacy.operators.trips import TRIP_COLUMNS, expand, linked_slots, visit_slots, weighted_trips
from routeprivacy.plans import em
from routeprivacy.plans.evaluate import estimate_error, estimate_vs_truth
from routeprivacy.settings import Estimation, Noise
from routeprivacy.sources.districts import Domain, load_domain
from routeprivacy.sources.visits import typed_visits


@dataclass
class Study:
    """Trips of one domain, ready for the jobs of the study."""

    domain: Domain
    trips: DataFrame  # weighted trips

    def truth(self) -> DataFrame:
        return route_distribution(self.trips, self.domain)

    def noisy(self, noise: Noise) -> DataFrame:
        """Weighted trips with their reports."""
        return privatise(self.trips, self.domain, noise)

    def estimate(self, noise: Noise, estimation: Estimation, key: int = 0, **kwargs) -> em.Fit:
        hist = trip_report_histogram(self.noisy(noise))
        return em.fit(hist, em.Problem(key=key, size=self.domain.size, noise=noise, estimation=estimation), **kwargs)

    def release(self) -> None:
        self.trips.unpersist()


def open_study(raw_visits: DataFrame, districts: DataFrame, size: int, persist: bool = True) -> Study:
    """Type the visits, take the first D codes and build weighted trips."""
    domain = load_domain(districts, size)
    trips = weighted_trips(typed_visits(raw_visits), domain)
    if persist:
        trips = trips.persist(StorageLevel.MEMORY_AND_DISK)
    return Study(domain, trips)


def noisy_trips(raw_visits: DataFrame, districts: DataFrame, size: int, noise: Noise) -> DataFrame:
    """One row per trip with its two reports (the second job)."""
    noise.check()
    study = open_study(raw_visits, districts, size, persist=False)
    return noisy_trip_rows(expand(study.noisy(noise)))


def estimate_beside_truth(
    raw_visits: DataFrame,
    districts: DataFrame,
    size: int,
    noise: Noise = Noise(),
    estimation: Estimation = Estimation(),
    full: bool = False,
) -> tuple[DataFrame, em.Fit]:
    """The fourth job: the estimate from randomised trips beside the true shares.

    Returns the comparison (origin_start, origin_end, origin_prob, noise_prob)
    and the fit.  The comparison has at most D*D rows and is computed eagerly, so
    the persisted trips can be released and nothing stays cached.
    """
    noise.check()
    study = open_study(raw_visits, districts, size)
    try:
        fit = study.estimate(noise, estimation)
        spark = raw_visits.sparkSession
        estimate = em.theta_table(spark, [fit])
        result = estimate_vs_truth(estimate, study.truth(), full=full)
        return spark.createDataFrame(result.collect(), result.schema), fit
    finally:
        study.release()


def domain_size_sweep(
    raw_visits: DataFrame,
    districts: DataFrame,
    sizes: tuple[int, ...] = (5, 15, 25),
    noise: Noise = Noise(),
    estimation: Estimation = Estimation(),
) -> DataFrame:
    """(D, trips, iterations, total_variation) per domain size.

    The sizes' histograms are fitted together, sharing each iteration's scan.
    The visit log is read once, into the slots of the largest size; every other size
    keeps those of its own codes.
    """
    noise.check()
    spark = raw_visits.sparkSession
    slots = visit_slots(typed_visits(raw_visits), load_domain(districts, max(sizes))).persist(StorageLevel.MEMORY_AND_DISK)
    studies: dict[int, Study] = {}
    try:
        hists, problems = [], []
        for d in sizes:
            domain = load_domain(districts, d)
            trips = linked_slots(slots.where(domain.contains(F.col("Dest")))).persist(StorageLevel.MEMORY_AND_DISK)
            studies[d] = Study(domain, trips)
            hists.append(trip_report_histogram(privatise(trips, domain, noise)).withColumn("D", F.lit(d)))
            problems.append(em.Problem(key=d, size=domain.size, noise=noise, estimation=estimation))
        hist = hists[0]
        for h in hists[1:]:
            hist = hist.unionByName(h)
        fits = em.fit_many(hist, problems, key="D")
        rows = []
        for d in sizes:
            st = studies[d]
            comparison = estimate_vs_truth(em.theta_table(spark, [fits[d]]), st.truth(), full=True)
            err = estimate_error(comparison).first()
            n = st.trips.agg(F.sum("weight")).first()[0] or 0
            rows.append((int(d), int(n), int(fits[d].iterations), float(err["total_variation"])))
        return spark.createDataFrame(rows, "D int, trips bigint, iterations int, total_variation double")
    finally:
        for st in studies.values():
            st.release()
        slots.unpersist()


def epsilon_sweep(
    raw_visits: DataFrame,
    districts: DataFrame,
    size: int,
    epsilons: tuple[float, ...] = (1.0, 2.0, 3.0),
    p: float = 0.5,
    seed: int = 42,
    estimation: Estimation = Estimation(),
) -> DataFrame:
    """(epsilon, iterations, total_variation, top_route_correct) per privacy level, same trips."""
    spark = raw_visits.sparkSession
    noises = [Noise(p=p, epsilon=float(e), seed=seed).check() for e in epsilons]
    study = open_study(raw_visits, districts, size)
    try:
        hists, problems = [], []
        for idx, noise in enumerate(noises):
            hists.append(trip_report_histogram(study.noisy(noise)).withColumn("_eps", F.lit(idx)))
            problems.append(em.Problem(key=idx, size=study.domain.size, noise=noise, estimation=estimation))
        hist = hists[0]
        for h in hists[1:]:
            hist = hist.unionByName(h)
        fits = em.fit_many(hist, problems, key="_eps")
        truth = study.truth().persist(StorageLevel.MEMORY_AND_DISK)
        rows = []
        for idx, noise in enumerate(noises):
            comparison = estimate_vs_truth(em.theta_table(spark, [fits[idx]]), truth, full=True)
            err = estimate_error(comparison, k=1).first()
            rows.append(
                (
                    float(epsilons[idx]),
                    int(fits[idx].iterations),
                    float(err["total_variation"]),
                    bool(err["top_k_overlap"] == 1),
                )
            )
        truth.unpersist()
        return spark.createDataFrame(
            rows, "epsilon double, iterations int, total_variation double, top_route_correct boolean"
        )
    finally:
        study.release()


def late_visit_impact(raw_visits: DataFrame, districts: DataFrame, size: int, cutoff) -> DataFrame:
    """Trips whose multiplicity differs between the visits logged by ``cutoff`` and all visits.

    The log is read once: slots carry how many of their visits were logged in time,
    and both states of the log are linked side by side.
    """
    domain = load_domain(districts, size)
    in_time = F.col("logged_at") <= F.lit(cutoff).cast("timestamp")
    slots = (
        typed_visits(raw_visits)
        .where(domain.contains(F.col("Dest")) & F.col("T_Link_ID").isNotNull())
        .groupBy("T_Link_ID", "Day", "Time", "Dest")
        .agg(F.count_if(in_time).alias("early"), F.count(F.lit(1)).alias("final"))
    )
    states = F.array(*(F.struct(F.lit(name).alias("state"), F.col(name).alias("n")) for name in ("early", "final")))
    both = slots.select("T_Link_ID", "Day", "Time", "Dest", F.inline(states)).where("n > 0")
    counts = [
        F.coalesce(F.sum(F.when(F.col("state") == name, F.col("weight"))), F.lit(0).cast("long")).alias(f"{name}_count")
        for name in ("early", "final")
    ]
    return linked_slots(both, apart=("state",)).groupBy(*TRIP_COLUMNS).agg(*counts).where("early_count <> final_count")
