"""Ready-made runs over a folder holding the project's Parquet tables.

Each function takes a session and the folder of ``taxi_visits``,
``location_reports``, ``campaigns`` and ``districts`` and returns a DataFrame;
keyword arguments carry the parameters, with the study's defaults.  Runs that
write stage tables put them under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeprivacy.operators import histogram as hist_ops
from routeprivacy.operators import likelihood as lik_ops
from routeprivacy.operators import routes as route_ops
from routeprivacy.operators.matching import WEEK_START, delay_summary, match_last_visit, report_delays
from routeprivacy.operators.privacy import noisy_trip_rows, randomiser_calibration as calibration
from routeprivacy.operators.trips import domain_visits as keep_domain_visits
from routeprivacy.operators.trips import trips as trip_rows, weighted_trips, with_one_hot
from routeprivacy.plans import campaigns as camp
from routeprivacy.plans import em
from routeprivacy.plans import evaluate as ev
from routeprivacy.plans import study as st
from routeprivacy.plans.campaign_study import run_campaign_study
from routeprivacy.plans.certainty import nearest_distribution, route_intervals
from routeprivacy.plans.drift import route_drift
from routeprivacy.settings import Estimation, Noise
from routeprivacy.sources import campaigns as campaign_src
from routeprivacy.sources import districts as district_src
from routeprivacy.sources import reports as report_src
from routeprivacy.sources import stage
from routeprivacy.sources import visits as visit_src
from routeprivacy.sources.tables import read_table, work_folder

# Domain sizes used when a run is not given one.
TRIP_D = 15
SMALL_D = 5
CAMPAIGN = 4101
SMALL_CAMPAIGN = 4102
# Visits logged after this instant count as late in late_visit_impact.
LATE_CUTOFF = "2026-03-08 00:00:00+00:00"


def _tables(spark: SparkSession, folder: str, *names: str):
    return [read_table(spark, folder, n) for n in names]


def _visits(spark, folder):
    raw, districts = _tables(spark, folder, "taxi_visits", "districts")
    return raw, districts


def _reports(spark, folder):
    return _tables(spark, folder, "location_reports", "campaigns")


# ---------------------------------------------------------------- visits and trips


def visit_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed visits, written as a stage table with the quarantine and the row counts, then read back."""
    raw = read_table(spark, folder, "taxi_visits")
    out = work_folder(spark, "visit_ingest", folder)
    counts = visit_src.ingest_visits(raw, f"{out}/visits")
    stage.write_stage(spark.createDataFrame([counts], "read long, kept long, quarantined long"), f"{out}/counts")
    return visit_src.read_typed_visits(spark, f"{out}/visits")


def visit_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw visit rows with malformed Day or Time, and the reason."""
    return visit_src.visit_quarantine(read_table(spark, folder, "taxi_visits"))


def location_domain(spark: SparkSession, folder: str, size: int = TRIP_D) -> DataFrame:
    """(position, code, one_hot) of the first D districts."""
    return district_src.location_domain(read_table(spark, folder, "districts"), size)


def route_grid(spark: SparkSession, folder: str, size: int = SMALL_D) -> DataFrame:
    """Every ordered pair of the first D districts as one-hot strings."""
    return district_src.route_grid(read_table(spark, folder, "districts"), size)


def domain_visits(spark: SparkSession, folder: str, size: int = TRIP_D) -> DataFrame:
    """Typed visits in the first D codes as (T_Link_ID, Day, Time, start)."""
    raw, districts = _visits(spark, folder)
    domain = district_src.load_domain(districts, size)
    return keep_domain_visits(visit_src.typed_visits(raw), domain)


def domain_coverage(spark: SparkSession, folder: str, size: int = TRIP_D) -> DataFrame:
    """(dest, visits, in_domain, position) per distinct Dest text of the typed visits."""
    raw, districts = _visits(spark, folder)
    domain = district_src.load_domain(districts, size)
    counts = visit_src.typed_visits(raw).groupBy(F.col("Dest").alias("dest")).agg(F.count(F.lit(1)).alias("visits"))
    pos = domain.position(F.col("dest"))
    return counts.select(
        "dest", F.col("visits").cast("long"), F.coalesce(pos.isNotNull(), F.lit(False)).alias("in_domain"), pos.alias("position")
    )


def trip_extraction(spark: SparkSession, folder: str, size: int = TRIP_D) -> DataFrame:
    """One row per trip: (T_Link_ID, Day, Time, start, end)."""
    raw, districts = _visits(spark, folder)
    domain = district_src.load_domain(districts, size)
    return trip_rows(visit_src.typed_visits(raw), domain)


def gap_limited_trip_extraction(spark: SparkSession, folder: str, size: int = TRIP_D, max_gap: int = 4) -> DataFrame:
    """Trips whose two visits lie at most ``max_gap`` half hours apart."""
    raw, districts = _visits(spark, folder)
    return trip_rows(visit_src.typed_visits(raw), district_src.load_domain(districts, size), max_gap)


def one_hot_trips(spark: SparkSession, folder: str, size: int = TRIP_D) -> DataFrame:
    """Trips with origin_start and origin_end."""
    raw, districts = _visits(spark, folder)
    domain = district_src.load_domain(districts, size)
    return with_one_hot(trip_rows(visit_src.typed_visits(raw), domain), domain)


def _weighted(spark, folder, size):
    raw, districts = _visits(spark, folder)
    domain = district_src.load_domain(districts, size)
    return weighted_trips(visit_src.typed_visits(raw), domain), domain


def route_counts(spark: SparkSession, folder: str, size: int = TRIP_D) -> DataFrame:
    """(origin_start, origin_end, count) per observed route."""
    trips, domain = _weighted(spark, folder, size)
    return route_ops.route_counts(trips, domain)


def true_route_distribution(spark: SparkSession, folder: str, size: int = TRIP_D) -> DataFrame:
    """The first job: joint share of each observed route, written as a stage table and read back."""
    trips, domain = _weighted(spark, folder, size)
    out = work_folder(spark, "true_route_distribution", folder, size)
    stage.write_stage(route_ops.route_distribution(trips, domain), out)
    return spark.read.parquet(out)


def conditional_route_distribution(spark: SparkSession, folder: str, size: int = TRIP_D) -> DataFrame:
    """Per starting location, the share of its trips ending at each destination."""
    trips, domain = _weighted(spark, folder, size)
    return route_ops.conditional_route_distribution(trips, domain)


def route_distribution_by_day(spark: SparkSession, folder: str, size: int = TRIP_D) -> DataFrame:
    """The route distribution within each trip day."""
    trips, domain = _weighted(spark, folder, size)
    return route_ops.route_distribution_by_day(trips, domain)


def route_ids(spark: SparkSession, folder: str, size: int = TRIP_D) -> DataFrame:
    """Observed routes numbered from 1 in bit-string order."""
    trips, domain = _weighted(spark, folder, size)
    return route_ops.route_ids(route_ops.route_distribution(trips, domain))


def entity_trip_counts(spark: SparkSession, folder: str, size: int = TRIP_D) -> DataFrame:
    """(T_Link_ID, trips, routes) per taxi with trips."""
    trips, _ = _weighted(spark, folder, size)
    return route_ops.entity_trip_counts(trips)


def top_true_routes_by_day(spark: SparkSession, folder: str, size: int = TRIP_D, k: int = 3) -> DataFrame:
    """The k most travelled true routes of each trip day, with district codes."""
    trips, domain = _weighted(spark, folder, size)
    by_day = route_ops.route_distribution_by_day(trips, domain)
    return ev.top_routes(by_day, domain, k=k, prob="prob", by=("Day",))


def late_visit_impact(spark: SparkSession, folder: str, size: int = TRIP_D, cutoff: str = LATE_CUTOFF) -> DataFrame:
    """Trips whose count changes once visits logged after ``cutoff`` are included."""
    raw, districts = _visits(spark, folder)
    return st.late_visit_impact(raw, districts, size, cutoff)


# ---------------------------------------------------------------- randomised trips


def trip_privatisation(spark: SparkSession, folder: str, size: int = TRIP_D, noise: Noise = Noise()) -> DataFrame:
    """The second job: trips with seeded reports, written as a stage table and read back."""
    noise.check()
    raw, districts = _visits(spark, folder)
    out = work_folder(spark, "trip_privatisation", folder, size, noise)
    stage.write_stage(st.noisy_trips(raw, districts, size, noise), out)
    return spark.read.parquet(out)


def noisy_trips_without_truth(spark: SparkSession, folder: str, size: int = TRIP_D, noise: Noise = Noise()) -> DataFrame:
    """The randomised trips without start and end, written as an export and read back."""
    noise.check()
    raw, districts = _visits(spark, folder)
    out = work_folder(spark, "noisy_trips_without_truth", folder, size, noise)
    stage.write_stage(noisy_trip_rows(st.noisy_trips(raw, districts, size, noise), keep_truth=False), out)
    return spark.read.parquet(out)


def randomiser_calibration(spark: SparkSession, folder: str, size: int = TRIP_D, noise: Noise = Noise()) -> DataFrame:
    """Rates of ones among true-position bits and other bits of the randomised trips."""
    noise.check()
    study = st.open_study(*_visits(spark, folder), size, persist=False)
    return calibration(study.noisy(noise), study.domain)


def likelihood_table(spark: SparkSession, folder: str, size: int = SMALL_D, noise: Noise = Noise()) -> DataFrame:
    """The third job: every distinct report pair scored against every route, as a stage table."""
    noise.check()
    raw, districts = _visits(spark, folder)
    noisy = st.noisy_trips(raw, districts, size, noise)
    width = district_src.load_domain(districts, size).size
    out = work_folder(spark, "likelihood_table", folder, size, noise)
    stage.write_stage(lik_ops.likelihood_table(noisy, width, noise), out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- estimate beside truth


def route_estimation_vs_truth(
    spark: SparkSession, folder: str, size: int = TRIP_D, noise: Noise = Noise(), estimation: Estimation = Estimation()
) -> DataFrame:
    """The fourth job: the estimate beside the truth, written as one CSV file and read back."""
    raw, districts = _visits(spark, folder)
    result, _ = st.estimate_beside_truth(raw, districts, size, noise, estimation)
    out = work_folder(spark, "route_estimation_vs_truth", folder, size, noise, estimation)
    folder_d = stage.write_result_csv(result, out, district_src.load_domain(districts, size).size)
    return stage.read_result_csv(spark, folder_d)


def estimate_vs_truth_full(
    spark: SparkSession, folder: str, size: int = TRIP_D, noise: Noise = Noise(), estimation: Estimation = Estimation()
) -> DataFrame:
    """The estimate beside the truth over every route either side knows."""
    raw, districts = _visits(spark, folder)
    result, _ = st.estimate_beside_truth(raw, districts, size, noise, estimation, full=True)
    return result


def estimate_error(spark: SparkSession, folder: str, size: int = TRIP_D, k: int = 3) -> DataFrame:
    """Total variation, largest error and top-k overlap of the estimate against the truth."""
    return ev.estimate_error(estimate_vs_truth_full(spark, folder, size), k)


def route_rank_comparison(spark: SparkSession, folder: str, size: int = TRIP_D) -> DataFrame:
    """Each route's rank in the truth and in the estimate."""
    return ev.with_ranks(estimate_vs_truth_full(spark, folder, size))


def result_csv_export(spark: SparkSession, folder: str, size: int = TRIP_D) -> DataFrame:
    """The fourth job's result as one headerless CSV file under <root>/<D>, read back."""
    return route_estimation_vs_truth(spark, folder, size)


def stage_roundtrip(spark: SparkSession, folder: str, size: int = TRIP_D, fmt: str = "parquet") -> DataFrame:
    """The true distribution written as a stage table in ``fmt`` and read back with explicit types."""
    trips, domain = _weighted(spark, folder, size)
    dist = route_ops.route_distribution(trips, domain)
    out = work_folder(spark, "stage_roundtrip", folder, size, fmt)
    stage.write_stage(dist, out, fmt)
    return stage.read_stage(spark, out, stage.DISTRIBUTION_SCHEMA, fmt)


def domain_size_sweep(spark: SparkSession, folder: str, sizes: tuple = (5, 15, 25)) -> DataFrame:
    """Recovery quality of the study at several domain sizes."""
    raw, districts = _visits(spark, folder)
    return st.domain_size_sweep(raw, districts, sizes)


def epsilon_sweep(spark: SparkSession, folder: str, size: int = TRIP_D, epsilons: tuple = (1.0, 2.0, 3.0)) -> DataFrame:
    """Recovery quality of the same trips at several privacy levels."""
    raw, districts = _visits(spark, folder)
    return st.epsilon_sweep(raw, districts, size, epsilons)


def route_study_end_to_end(
    spark: SparkSession,
    folder: str,
    size: int = SMALL_D,
    noise: Noise = Noise(),
    estimation: Estimation = Estimation(),
    fmt: str = "parquet",
) -> DataFrame:
    """The four jobs in order with stage tables in ``fmt`` between them; returns the result file's rows."""
    from routeprivacy.plans.pipeline import run_route_study

    raw, districts = _visits(spark, folder)
    root = work_folder(spark, "route_study", folder, size, noise, estimation, fmt)
    return run_route_study(raw, districts, size, root, noise, estimation, fmt)


# ---------------------------------------------------------------- device reports


def report_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean reports per campaign written beside the quarantine, then read back."""
    reports, campaigns = _reports(spark, folder)
    out = work_folder(spark, "report_ingest", folder)
    report_src.ingest_reports(reports, campaigns, out)
    return report_src.read_clean_reports(spark, out)


def report_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected reports with the first reason that applies."""
    return report_src.report_quarantine(*_reports(spark, folder))


def report_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Valid report counts and raw widths per campaign."""
    return hist_ops.report_summary(*_reports(spark, folder))


def report_histogram(spark: SparkSession, folder: str, campaign_id: int = CAMPAIGN) -> DataFrame:
    """Distinct valid reports of one campaign per report pair."""
    return camp.campaign_histogram(*_reports(spark, folder), campaign_id)


def campaign_report_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Report pair counts of every campaign."""
    return camp.all_campaign_histogram(*_reports(spark, folder))


def distinct_reports(spark: SparkSession, folder: str, campaign_id: int = CAMPAIGN) -> DataFrame:
    """Distinct report pairs of one campaign."""
    reports, campaigns = _reports(spark, folder)
    return hist_ops.distinct_pairs(report_src.campaign_reports(reports, campaigns, campaign_id, hist_ops.HISTOGRAM_COLUMNS))


def report_bit_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of ones per campaign, side and bit position."""
    reports, campaigns = _reports(spark, folder)
    max_width = campaigns.agg(F.max("domain_size")).first()[0] or 0
    return hist_ops.report_bit_rates(reports, campaigns, int(max_width))


def report_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign: valid reports, distinct report pairs and the share of the most common pair."""
    return hist_ops.report_coverage(*_reports(spark, folder))


def report_ones_check(spark: SparkSession, folder: str) -> DataFrame:
    """Mean ones per report string against p + (D-1)q for each campaign."""
    return hist_ops.report_ones_check(*_reports(spark, folder))


def late_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reports received after each campaign closed, and how late."""
    return hist_ops.late_reports(*_reports(spark, folder))


def campaign_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Each campaign's settings checked before estimation."""
    return campaign_src.campaign_checks(*_tables(spark, folder, "campaigns", "districts"))


def campaign_privacy_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Privacy spent per endpoint and per trip by each campaign."""
    return campaign_src.campaign_privacy_loss(read_table(spark, folder, "campaigns"))


def endpoint_likelihood(spark: SparkSession, folder: str, campaign_id: int = SMALL_CAMPAIGN) -> DataFrame:
    """Likelihood of each observed report string given each true location."""
    reports, campaigns = _reports(spark, folder)
    c = campaign_src.campaign_settings(campaigns, campaign_id)
    valid = report_src.campaign_reports(reports, campaigns, campaign_id, hist_ops.HISTOGRAM_COLUMNS)
    strings = valid.select(F.explode(F.array("noise_start", "noise_end")).alias("report"))
    return lik_ops.endpoint_likelihood(strings, c.domain_size, c.noise.check())


def route_posterior(spark: SparkSession, folder: str, campaign_id: int = SMALL_CAMPAIGN) -> DataFrame:
    """Posterior of every route for each distinct report pair under the uniform prior."""
    reports, campaigns = _reports(spark, folder)
    c = campaign_src.campaign_settings(campaigns, campaign_id)
    pairs = hist_ops.distinct_pairs(
        report_src.campaign_reports(reports, campaigns, campaign_id, hist_ops.HISTOGRAM_COLUMNS)
    )
    return lik_ops.route_posterior(lik_ops.likelihood_table(pairs, c.domain_size, c.noise.check()))


def taxi_privacy_spend(spark: SparkSession, folder: str) -> DataFrame:
    """How much privacy each taxi gave up over all its reports."""
    return hist_ops.taxi_privacy_spend(*_reports(spark, folder))


def fitted_route_posterior(spark: SparkSession, folder: str, campaign_id: int = SMALL_CAMPAIGN) -> DataFrame:
    """Posterior of every observed route for each distinct report pair, under the campaign's fitted distribution."""
    reports, campaigns = _reports(spark, folder)
    c = campaign_src.campaign_settings(campaigns, campaign_id)
    pairs = hist_ops.distinct_pairs(
        report_src.campaign_reports(reports, campaigns, campaign_id, hist_ops.HISTOGRAM_COLUMNS)
    )
    theta = em_observed_support(spark, folder, campaign_id)
    return lik_ops.route_posterior(lik_ops.likelihood_table(pairs, c.domain_size, c.noise.check()), theta)


# ---------------------------------------------------------------- estimation from reports


def uniform_prior(spark: SparkSession, folder: str, campaign_id: int = CAMPAIGN) -> DataFrame:
    """1/D^2 on each of the campaign's D*D routes."""
    return camp.uniform_prior(*_tables(spark, folder, "campaigns", "districts"), campaign_id)


def em_estimate(spark: SparkSession, folder: str, campaign_id: int = CAMPAIGN) -> DataFrame:
    """A campaign's route distribution recovered from its valid reports."""
    return camp.estimate_table(*_reports(spark, folder), campaign_id)


def em_first_large_change(spark: SparkSession, folder: str, campaign_id: int = CAMPAIGN) -> DataFrame:
    """The estimate under the rule that stops on the first large change."""
    return camp.first_large_change(*_reports(spark, folder), campaign_id)


def em_fixed_iterations(spark: SparkSession, folder: str, campaign_id: int = CAMPAIGN, k: int = 3) -> DataFrame:
    """The estimate after exactly k iterations."""
    return camp.fixed_iterations(*_reports(spark, folder), campaign_id, k)[0]


def em_step(spark: SparkSession, folder: str, campaign_id: int = CAMPAIGN) -> DataFrame:
    """One iteration from the uniform prior, not renormalised."""
    return camp.fixed_iterations(*_reports(spark, folder), campaign_id, 1, normalise=False)[0]


def em_delta(spark: SparkSession, folder: str, campaign_id: int = CAMPAIGN) -> DataFrame:
    """The largest change made by the first iteration."""
    _, f = camp.fixed_iterations(*_reports(spark, folder), campaign_id, 1)
    return spark.createDataFrame([(float(f.deltas[0]),)], "max_delta double")


def em_trace(spark: SparkSession, folder: str, campaign_id: int = CAMPAIGN) -> DataFrame:
    """The largest change of every iteration of a run."""
    f = camp.estimate_campaign(*_reports(spark, folder), campaign_id)
    rows = [(i + 1, float(d)) for i, d in enumerate(f.deltas)]
    return spark.createDataFrame(rows, "iteration int, max_delta double")


def em_log_likelihood_trace(spark: SparkSession, folder: str, campaign_id: int = CAMPAIGN) -> DataFrame:
    """Log-likelihood of the reports after every iteration, from the uniform start."""
    f = camp.estimate_campaign(*_reports(spark, folder), campaign_id, track_likelihood=True)
    rows = [(i, float(v)) for i, v in enumerate(f.log_likelihoods)]
    return spark.createDataFrame(rows, "iteration int, log_likelihood double")


def em_observed_support(spark: SparkSession, folder: str, campaign_id: int = CAMPAIGN) -> DataFrame:
    """The estimate with candidates limited to routes seen in the true trips."""
    reports, campaigns, raw, districts = _tables(spark, folder, "location_reports", "campaigns", "taxi_visits", "districts")
    c = campaign_src.campaign_settings(campaigns, campaign_id)
    domain = district_src.load_domain(districts, c.domain_size)
    truth = route_ops.route_counts(weighted_trips(visit_src.typed_visits(raw), domain), domain)
    mask = em.support_mask(truth, c.domain_size)
    return camp.estimate_table(reports, campaigns, campaign_id, support=mask)


def em_resume(spark: SparkSession, folder: str, campaign_id: int = CAMPAIGN, stop_after: int = 3) -> DataFrame:
    """A run stopped after ``stop_after`` iterations, then resumed from its saved state.

    The state has a folder of its own in every call, so no other run's state can be taken up.
    """
    reports, campaigns = _reports(spark, folder)
    c = campaign_src.campaign_settings(campaigns, campaign_id)
    store = em.StateStore(spark, work_folder(spark, "em_resume", folder, campaign_id, uuid.uuid4().hex))
    interrupted = Estimation(c.estimation.threshold, min(stop_after, c.estimation.max_iterations), c.estimation.stop)
    camp.estimate_campaign(reports, campaigns, campaign_id, estimation=interrupted, state=store)
    return camp.estimate_table(reports, campaigns, campaign_id, state=store, resume=True)


def top_routes(spark: SparkSession, folder: str, campaign_id: int = CAMPAIGN, k: int = 10) -> DataFrame:
    """The k most probable routes of a campaign's estimate, with codes."""
    reports, campaigns, districts = _tables(spark, folder, "location_reports", "campaigns", "districts")
    est = camp.estimate_table(reports, campaigns, campaign_id)
    c = campaign_src.campaign_settings(campaigns, campaign_id)
    return ev.top_routes(est, district_src.load_domain(districts, c.domain_size), k)


def estimate_with_codes(spark: SparkSession, folder: str, campaign_id: int = CAMPAIGN) -> DataFrame:
    """A campaign's estimate with district codes and labels."""
    reports, campaigns, districts = _tables(spark, folder, "location_reports", "campaigns", "districts")
    est = camp.estimate_table(reports, campaigns, campaign_id)
    c = campaign_src.campaign_settings(campaigns, campaign_id)
    return ev.with_codes(est, districts, district_src.load_domain(districts, c.domain_size))


def truth_vs_campaign_estimate(spark: SparkSession, folder: str, campaign_id: int = CAMPAIGN) -> DataFrame:
    """A campaign's estimate beside the true shares from the visit log."""
    reports, campaigns, raw, districts = _tables(spark, folder, "location_reports", "campaigns", "taxi_visits", "districts")
    c = campaign_src.campaign_settings(campaigns, campaign_id)
    domain = district_src.load_domain(districts, c.domain_size)
    truth = route_ops.route_distribution(weighted_trips(visit_src.typed_visits(raw), domain), domain)
    return camp.truth_vs_estimate(camp.estimate_table(reports, campaigns, campaign_id), truth)


def campaign_estimate_agreement(spark: SparkSession, folder: str, campaign_a: int = 4101, campaign_b: int = 4104) -> DataFrame:
    """Total variation between two campaigns' estimates over the same domain."""
    return camp.agreement(*_reports(spark, folder), campaign_a, campaign_b)


def campaign_em_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates of every usable campaign, written partitioned by campaign and read back."""
    reports, campaigns, districts = _tables(spark, folder, "location_reports", "campaigns", "districts")
    out = work_folder(spark, "campaign_em_estimates", folder)
    camp.write_estimates(camp.estimate_all(reports, campaigns, districts), out)
    back = spark.read.parquet(out)
    return back.select(F.col("campaign_id").cast("long"), "origin_start", "origin_end", "theta", "iterations")


def campaign_top_routes(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k most probable routes of every usable campaign."""
    reports, campaigns, districts = _tables(spark, folder, "location_reports", "campaigns", "districts")
    return camp.top_routes_all(camp.estimate_all(reports, campaigns, districts), districts, k)


def campaign_likelihood_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates of every usable campaign, iterated until the reports' likelihood stops improving."""
    return camp.estimate_all(*_tables(spark, folder, "location_reports", "campaigns", "districts"), camp.LIKELIHOOD)


def campaign_day_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable campaign's estimate per day of the week."""
    return camp.estimate_days(*_tables(spark, folder, "location_reports", "campaigns", "districts"))


def campaign_estimate_vs_reported_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Each campaign's estimate beside the trips behind its reports, written as a result table and read back."""
    tables = _tables(spark, folder, "location_reports", "campaigns", "districts", "reported_trips")
    out = work_folder(spark, "campaign_estimate_vs_reported_trips", folder)
    stage.write_stage(camp.estimate_beside_reported_trips(*tables), out)
    return spark.read.parquet(out)


def unbiased_route_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Every route's share in closed form with its standard error."""
    return camp.unbiased_estimates(*_tables(spark, folder, "location_reports", "campaigns", "districts"))


def route_estimate_intervals(spark: SparkSession, folder: str, resamples: int = 39, seed: int = 42) -> DataFrame:
    """Every campaign's estimated route shares with a bootstrap interval around each."""
    return route_intervals(*_tables(spark, folder, "location_reports", "campaigns", "districts"), resamples, seed)


def route_drift_by_day(spark: SparkSession, folder: str, permutations: int = 99, seed: int = 42) -> DataFrame:
    """Whether every campaign's routes differ between days of the week by more than chance."""
    return route_drift(*_tables(spark, folder, "location_reports", "campaigns", "districts"), permutations, seed)


def consistent_route_shares(spark: SparkSession, folder: str) -> DataFrame:
    """The unbiased route shares beside the nearest valid distribution."""
    return nearest_distribution(unbiased_route_estimates(spark, folder))


def campaign_study_end_to_end(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Every campaign's most travelled routes with their uncertainty, from the raw reports in one run."""
    tables = _tables(spark, folder, "location_reports", "campaigns", "districts")
    return run_campaign_study(*tables, work_folder(spark, "campaign_study", folder, k), k)


def report_delay_by_app_version(spark: SparkSession, folder: str, week_start: str = WEEK_START) -> DataFrame:
    """How long reports take to arrive after their trip, per campaign and app version."""
    columns = ("report_id", "campaign_id", "app_version", "Day", "Time", "received_at")
    valid = report_src.valid_reports(*_reports(spark, folder), columns)
    out = work_folder(spark, "report_delays", folder, week_start)
    stage.write_stage(report_delays(valid, week_start), out)
    return delay_summary(spark.read.parquet(out))


def reports_matched_to_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Every device report beside its taxi's last visit in the log."""
    raw, districts, reports, campaigns = _tables(spark, folder, "taxi_visits", "districts", "location_reports", "campaigns")
    valid = report_src.valid_reports(reports, campaigns, ("report_id", "campaign_id", "T_Link_ID", "Day", "Time", "noise_start"))
    return match_last_visit(valid, visit_src.typed_visits(raw), campaigns, districts)
