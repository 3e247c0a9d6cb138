import itertools
import math

import pytest
from pyspark.sql import functions as F

from routeprivacy.operators.likelihood import endpoint_likelihood, likelihood_table, route_posterior
from routeprivacy.settings import Noise


@pytest.mark.parametrize(
    "noise,expected",
    [
        (Noise(p=0.5, epsilon=1.0), [0.199788200, 0.116272079, 0.116272079, 0.199788200, 0.067667642]),
        (Noise(p=0.5, q=0.25), [0.28125, 0.09375, 0.09375, 0.28125, 0.03125]),
        (Noise(p=0.75, q=0.25), [0.421875, 0.046875, 0.140625, 0.140625, 0.046875]),
    ],
)
def test_worked_likelihoods(spark, noise, expected):
    reports = ["100", "010", "110", "000", "111"]
    df = spark.createDataFrame([(r,) for r in reports], "report string")
    got = {(r.report, r.origin): r.prob for r in endpoint_likelihood(df, 3, noise).collect()}
    assert [round(got[(r, "100")], 9) for r in reports] == [round(x, 9) for x in expected]


def test_likelihood_sums_to_one_over_all_reports(spark):
    d = 4
    strings = ["".join(bits) for bits in itertools.product("01", repeat=d)]
    df = spark.createDataFrame([(s,) for s in strings], "report string")
    sums = endpoint_likelihood(df, d, Noise(p=0.7, q=0.2)).groupBy("origin").agg(F.sum("prob")).collect()
    assert len(sums) == d and all(abs(r[1] - 1) < 1e-12 for r in sums)


def test_table_rows_and_posterior(spark):
    pairs = spark.createDataFrame([("101", "010"), ("101", "010"), ("000", "111")], "noise_start string, noise_end string")
    lik = likelihood_table(pairs, 3, Noise())
    assert lik.count() == 2 * 9
    post = route_posterior(lik).groupBy("noise_start", "noise_end").agg(F.sum("e_step_result")).collect()
    assert all(abs(r[2] - 1) < 1e-12 for r in post)
    q = math.exp(-1)
    row = lik.where("noise_start = '101' AND noise_end = '010' AND origin_start = '100' AND origin_end = '010'").first()
    assert math.isclose(row.prob, (0.5 * (1 - q) * q) * ((1 - q) * 0.5 * (1 - q)), rel_tol=1e-12)


@pytest.mark.parametrize("pair", [("101", "01"), ("0101", "010")])
def test_mixed_report_widths_fail(spark, pair):
    pairs = spark.createDataFrame([("100", "010"), pair], "noise_start string, noise_end string")
    with pytest.raises(Exception, match="width disagrees"):
        likelihood_table(pairs, 3, Noise()).collect()
