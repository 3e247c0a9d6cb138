import math
import re

import pytest
from pyspark.sql import functions as F

from routeprivacy.functions.bits import randomised_one_hot, uniform_draw
from routeprivacy.operators.privacy import privatise, randomiser_calibration
from routeprivacy.operators.trips import weighted_trips
from routeprivacy.settings import Noise, SettingsError
from routeprivacy.sources.districts import load_domain
from routeprivacy.sources.visits import typed_visits


def test_seeded_draws_and_reports(spark):
    df = spark.range(1).select(F.lit("1").alias("key"))
    draws = df.select(
        *[uniform_draw(42, F.col("key"), side, k).alias(f"{side}{k}") for side in "se" for k in range(3)]
    ).first()
    assert [round(draws[f"s{k}"], 9) for k in range(3)] == [0.105583872, 0.560279584, 0.228532659]
    assert [round(draws[f"e{k}"], 9) for k in range(3)] == [0.608292578, 0.940433677, 0.371873306]
    q = math.exp(-1)
    reports = df.select(
        randomised_one_hot(F.lit(0), 3, F.col("key"), "s", 42, 0.5, q).alias("s"),
        randomised_one_hot(F.lit(1), 3, F.col("key"), "e", 42, 0.5, q).alias("e1"),
        randomised_one_hot(F.lit(2), 3, F.col("key"), "e", 42, 0.5, q).alias("e2"),
    ).first()
    assert (reports.s, reports.e1, reports.e2) == ("101", "000", "001")


@pytest.mark.parametrize(
    "noise", [Noise(p=0.0), Noise(p=1.0), Noise(q=1.0), Noise(q=0.0), Noise(epsilon=math.log(2)), Noise(p=0.3, q=0.3)]
)
def test_invalid_settings_rejected(noise):
    with pytest.raises(SettingsError):
        noise.check()


def _noisy(spark, odd, partitions=None, size=5):
    raw = spark.read.parquet(f"{odd}/taxi_visits.parquet")
    domain = load_domain(spark.read.parquet(f"{odd}/districts.parquet"), size)
    trips = weighted_trips(typed_visits(raw), domain)
    if partitions:
        trips = trips.repartition(partitions)
    return privatise(trips, domain, Noise()), domain


def test_reports_do_not_depend_on_partitioning(spark, odd):
    a, _ = _noisy(spark, odd)
    b, _ = _noisy(spark, odd, partitions=3)
    cols = ["T_Link_ID", "Day", "Time", "start", "end", "noise_start", "noise_end", "weight"]
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0
    assert a.count() == b.count()


def test_bit_rates_match_settings(spark, odd):
    noisy, domain = _noisy(spark, odd, size=15)
    rows = {r.kind: r for r in randomiser_calibration(noisy, domain).collect()}
    for kind, rate in (("true", 0.5), ("other", math.exp(-1))):
        r = rows[kind]
        assert abs(r.rate - rate) <= 4 * math.sqrt(rate * (1 - rate) / r.bits)


def test_text_threshold_equals_numeric_draw(spark):
    from routeprivacy.functions.bits import draw_threshold

    keys = spark.range(20000).select(F.col("id").cast("string").alias("key"))
    for prob in (0.5, math.exp(-1), 0.25, 1e-9, 1 - 1e-9, 0.123456789):
        cut = draw_threshold(prob)
        disagree = keys.where(
            (uniform_draw(7, F.col("key"), "s", 3) < prob) != (F.md5(F.concat_ws("|", F.lit("7"), F.col("key"), F.lit("s"), F.lit("3"))) < cut)
        ).count()
        assert disagree == 0


def test_runs_reject_settings_before_reading(spark):
    from routeprivacy import runs

    # The folder does not exist: the settings must be rejected before any table is opened.
    with pytest.raises(SettingsError):
        runs.trip_privatisation(spark, "/nonexistent-folder", noise=Noise(p=0.4, q=0.4))


def test_wide_reports_stay_small_enough_to_compile(spark, capsys):
    """The JVM leaves methods of more than 8000 bytes uncompiled, which makes them many times slower."""
    codes = spark.range(1).select(F.lit("1").alias("key"), F.col("id").cast("int").alias("at"))
    codes.select(*(randomised_one_hot(F.col("at"), 25, F.col("key"), side, 42, 0.5, 0.3) for side in "se")).explain(mode="codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
