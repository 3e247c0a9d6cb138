import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from routeprivacy.operators.likelihood import long_form_step
from routeprivacy.operators.privacy import privatise, trip_report_histogram
from routeprivacy.plans import em
from routeprivacy.settings import CONVERGED, FIRST_LARGE_CHANGE, FIXED, Estimation, Noise
from routeprivacy.sources.districts import Domain
from tests.fixtures import histogram

F5 = [("10", "01", 4), ("10", "10", 2), ("01", "10", 1), ("11", "00", 1)]
F5_NOISE = Noise(p=0.5, epsilon=math.log(4), q=0.25)


def test_first_iteration_exact(spark):
    f = em.fit(histogram(spark, F5), em.Problem(0, 2, F5_NOISE, Estimation(0.001, 1, FIXED)))
    assert np.allclose(f.theta * 128, [[37, 47], [23, 21]], atol=1e-12)
    assert math.isclose(f.deltas[0], 0.1171875, rel_tol=1e-12)


def test_stop_rules(spark):
    h = histogram(spark, F5)
    conv = em.fit(h, em.Problem(0, 2, F5_NOISE, Estimation(0.001, 100, CONVERGED)))
    assert conv.iterations == 27
    assert np.allclose(conv.normalised(), [[0.328479118, 0.652250731], [0.019269955, 0.000000196]], atol=1e-9)
    assert math.isclose(conv.deltas[-1], 0.000999179, abs_tol=1e-9)
    assert all(d >= 0.001 for d in conv.deltas[:-1])
    first = em.fit(h, em.Problem(0, 2, F5_NOISE, Estimation(0.001, 100, FIRST_LARGE_CHANGE)))
    assert first.iterations == 1
    two = em.fit(h, em.Problem(0, 2, F5_NOISE, Estimation(0.001, 2, FIXED)))
    assert np.allclose(two.theta, [[0.305673549, 0.463254105], [0.132050038, 0.099022307]], atol=1e-9)
    zero = em.fit(h, em.Problem(0, 2, F5_NOISE, Estimation(0.001, 0, FIXED)))
    assert zero.iterations == 0 and np.allclose(zero.theta, 0.25)


def test_observed_support(spark):
    support = np.array([[True, True], [True, False]])
    f = em.fit(histogram(spark, F5), em.Problem(0, 2, F5_NOISE, Estimation(0.001, 1, FIXED), support=support))
    th = f.normalised()
    assert np.allclose([th[0, 0], th[0, 1], th[1, 0]], [131 / 390, 349 / 780, 13 / 60], atol=1e-12)
    assert th[1, 1] == 0


def _random_hist(spark, d, n, seed):
    rng = random.Random(seed)
    rows = {}
    for _ in range(n):
        y = "".join(rng.choice("01") for _ in range(d))
        z = "".join(rng.choice("01") for _ in range(d))
        rows[(y, z)] = rows.get((y, z), 0) + rng.randint(1, 5)
    return histogram(spark, [(y, z, c) for (y, z), c in rows.items()])


def test_factorised_step_equals_long_form(spark):
    noise = Noise(p=0.7, q=0.2)
    h = _random_hist(spark, 4, 200, 1)
    f = em.fit(h, em.Problem(0, 4, noise, Estimation(0.0, 1, FIXED)))
    long = {(r.origin_start, r.origin_end): r.theta for r in long_form_step(h, 4, noise).collect()}
    for (s, e), v in long.items():
        assert math.isclose(f.theta[s.index("1"), e.index("1")], v, rel_tol=1e-12)


def test_likelihood_never_falls_and_duplicates_change_nothing(spark):
    noise = Noise(p=0.5, epsilon=1.0)
    h = _random_hist(spark, 5, 300, 2)
    f = em.fit(h, em.Problem(0, 5, noise, Estimation(0.0, 15, FIXED)), track_likelihood=True)
    assert len(f.log_likelihoods) == 16
    assert all(b >= a - 1e-9 for a, b in zip(f.log_likelihoods, f.log_likelihoods[1:]))
    doubled = h.unionByName(h).groupBy("noise_start", "noise_end").agg((F.sum("count")).alias("count"))
    g = em.fit(doubled, em.Problem(0, 5, noise, Estimation(0.0, 15, FIXED)))
    assert np.allclose(f.theta, g.theta, rtol=1e-12, atol=1e-15)


def test_many_problems_equal_single_fits(spark):
    a = _random_hist(spark, 3, 80, 3).withColumn("k", F.lit(1))
    b = _random_hist(spark, 3, 80, 4).withColumn("k", F.lit(2))
    na, nb = Noise(p=0.6, q=0.3), Noise(p=0.5, q=0.1)
    fits = em.fit_many(
        a.unionByName(b),
        [em.Problem(1, 3, na, Estimation(0.001, 50)), em.Problem(2, 3, nb, Estimation(0.0001, 80))],
        key="k",
    )
    one = em.fit(a.drop("k"), em.Problem(1, 3, na, Estimation(0.001, 50)))
    two = em.fit(b.drop("k"), em.Problem(2, 3, nb, Estimation(0.0001, 80)))
    assert fits[1].iterations == one.iterations and np.allclose(fits[1].theta, one.theta, rtol=1e-12)
    assert fits[2].iterations == two.iterations and np.allclose(fits[2].theta, two.theta, rtol=1e-12)


def test_resume_reaches_uninterrupted_estimate(spark, scratch):
    h = histogram(spark, F5)
    store = em.StateStore(spark, f"{scratch}/state")
    em.fit(h, em.Problem(0, 2, F5_NOISE, Estimation(0.001, 5)), state=store)
    saved = store.load(0, 2)
    assert saved[0] == 5
    resumed = em.fit(
        h, em.Problem(0, 2, F5_NOISE, Estimation(0.001, 100), theta=saved[2], iteration=saved[0], last_delta=saved[1])
    )
    whole = em.fit(h, em.Problem(0, 2, F5_NOISE, Estimation(0.001, 100)))
    assert resumed.iterations == whole.iterations == 27
    assert np.allclose(resumed.theta, whole.theta, rtol=1e-12)
    again = em.fit(
        h,
        em.Problem(0, 2, F5_NOISE, Estimation(0.001, 100), theta=resumed.theta, iteration=27, last_delta=resumed.deltas[-1]),
    )
    assert again.iterations == 27 and again.deltas == []


def test_no_reports_is_an_error(spark):
    empty = spark.createDataFrame([], "noise_start string, noise_end string, count long")
    with pytest.raises(em.EstimationError):
        em.fit(empty, em.Problem(0, 2, F5_NOISE))


def test_planted_skew_is_recovered(spark):
    """100,000 trips over five locations with three planted popular routes, randomised at epsilon 3."""
    d = 5
    probs = np.full((d, d), 0.4 / 22)
    probs[0, 1], probs[1, 2], probs[3, 3] = 0.3, 0.2, 0.1
    flat = probs.ravel()
    edges = np.concatenate([[0.0], np.cumsum(flat)])
    domain = Domain(tuple(f"L{i}" for i in range(d)))
    # Each trip id picks its route from a hash of the id, so the sample is fixed.
    u = F.conv(F.substring(F.md5(F.col("id").cast("string")), 1, 8), 16, 10).cast("double") / float(2**32)
    route = F.lit(len(flat) - 1)
    for idx in range(len(flat) - 1, -1, -1):
        route = F.when(u < float(edges[idx + 1]), F.lit(idx)).otherwise(route)
    trips = spark.range(100_000).select(
        F.lit("planted").alias("T_Link_ID"),
        F.lit(1).alias("Day"),
        F.col("id").cast("int").alias("Time"),
        route.alias("r"),
    ).select(
        "T_Link_ID", "Day", "Time",
        F.concat(F.lit("L"), (F.col("r") / d).cast("int").cast("string")).alias("start"),
        F.concat(F.lit("L"), (F.col("r") % d).cast("string")).alias("end"),
    )
    noise = Noise(p=0.5, epsilon=3.0)
    hist = trip_report_histogram(privatise(trips, domain, noise))
    f = em.fit(hist, em.Problem(0, d, noise, Estimation(0.001, 100)))
    est = f.normalised()
    tv = np.abs(est - probs).sum() / 2
    order = np.argsort(-est.ravel(), kind="stable")[:3]
    assert tv < 0.06
    assert list(order) == [0 * d + 1, 1 * d + 2, 3 * d + 3]


def _by_hand(rows, size, noise, iterations):
    """Estimation straight from its definition: every report against every route."""
    theta = np.full((size, size), 1 / size**2)
    chance = np.array([[noise.p if i == j else noise.q for j in range(size)] for i in range(size)])

    def likelihood(bits):
        seen = np.array([b == "1" for b in bits])
        return np.where(seen, chance, 1 - chance).prod(axis=1)

    cells = [(np.outer(likelihood(r["noise_start"]), likelihood(r["noise_end"])), r["count"]) for r in rows]
    for _ in range(iterations):
        theta = sum(n * theta * c / (theta * c).sum() for c, n in cells) / sum(n for _, n in cells)
    return theta


@pytest.mark.parametrize("size", [5, 15])
def test_estimate_equals_its_definition(spark, size):
    h = _random_hist(spark, size, 200, 8).repartition(3)
    noise = Noise(p=0.6, q=0.25)
    fitted = em.fit(h, em.Problem(0, size, noise, Estimation(0.0, 6, FIXED)))
    assert np.allclose(fitted.theta, _by_hand(h.collect(), size, noise, 6), rtol=1e-9)


def test_several_counts_of_the_same_reports_are_fitted_apart(spark):
    pairs = [("10", "01", 3, 0), ("01", "01", 1, 5), ("11", "10", 2, 2)]
    rows = spark.createDataFrame([(7, a, b, bytes([x, y])) for a, b, x, y in pairs], "k long, noise_start string, noise_end string, count binary")
    noise, rule = Noise(p=0.75, q=0.25), Estimation(0.001, 3, em.FIXED)
    both = em.fit_many(rows, [em.Problem(key=d, size=2, noise=noise, estimation=rule, rows=7, draw=d) for d in (0, 1)], key="k")
    for d in (0, 1):
        alone = spark.createDataFrame([(r[0], r[1], r[2 + d]) for r in pairs], "noise_start string, noise_end string, count long")
        fit = em.fit(alone, em.Problem(key=0, size=2, noise=noise, estimation=rule))
        assert both[d].theta.ravel().tolist() == pytest.approx(fit.theta.ravel().tolist())
        assert both[d].log_likelihoods == pytest.approx(fit.log_likelihoods)


def test_packed_reports_take_a_bit_per_position():
    """Nine positions of 64 reports take 72 bytes a side; whole bytes per report would take 128."""
    reports = pa.array(["100000001"] * 64)
    rows = pa.RecordBatch.from_arrays([pa.array([7] * 64), reports, reports, pa.array([1.0] * 64)], ["_key", "noise_start", "noise_end", "count"])
    (block,) = em._packing({7: 9})(iter([rows]))
    assert [len(block.column(c)[0].as_py()) for c in ("starts", "ends")] == [72, 72]
