"""Bootstrap intervals, consistent shares and the staged campaign study, against plain Python over a few reports."""

import hashlib
import math

import numpy as np
import pytest

from routeprivacy.plans import campaign_study as study
from routeprivacy.plans import campaigns as camp
from routeprivacy.plans.certainty import nearest_distribution, route_intervals
from tests.test_campaign_estimates import SENT, _fit, _grid, _tables


def _weight(seed, resample, report):
    draw = int(hashlib.md5(f"{seed}|{resample}|{report}".encode()).hexdigest()[:8], 16) / 2**32
    k, chance = 0, math.exp(-1)
    while chance <= draw:
        k += 1
        chance += math.exp(-1) / math.factorial(k)
    return k


def test_intervals_span_the_resampled_estimates(spark):
    rows = route_intervals(*_tables(spark), resamples=6, seed=3, estimation=camp.LIKELIHOOD).collect()
    assert {r.campaign_id for r in rows} == {1, 2}
    for campaign in (1, 2):
        own = [(k, r) for k, r in enumerate(SENT) if r[0] == campaign]
        fits = []
        for b in range(1, 7):
            drawn = [r for k, r in own for _ in range(_weight(3, b, k))]
            if drawn:
                theta = _fit(drawn)[0]
                fits.append(theta / theta.sum())
        mine = [r for r in rows if r.campaign_id == campaign]
        for name, expected in (("theta", _fit([r for _, r in own])[0]), ("low", np.min(fits, axis=0)), ("high", np.max(fits, axis=0))):
            got = _grid(mine, name)
            assert all(got[at] == pytest.approx(expected[at], abs=1e-9) for at in np.ndindex(expected.shape)), name


def test_intervals_are_null_without_any_resample(spark):
    reports, campaigns, districts = _tables(spark)
    seed = next(s for s in range(99) if _weight(s, 1, 0) == 0)
    rows = route_intervals(reports.where("report_id = 0"), campaigns, districts, resamples=1, seed=seed).collect()
    assert len(rows) == 4 and all(r.low is None and r.high is None and r.theta is not None for r in rows)


def test_consistent_shares_are_the_nearest_distribution(spark):
    shares = {1: [0.9, 0.4, -0.2, 0.1], 2: [0.25] * 4, 3: [-3.0, -1.0, -1.0, -2.0]}
    rows = [(c, f"{k:02b}", "1", s) for c, own in shares.items() for k, s in enumerate(own)]
    df = spark.createDataFrame(rows, "campaign_id long, origin_start string, origin_end string, share double")
    got = {(r.campaign_id, int(r.origin_start, 2)): r.consistent_share for r in nearest_distribution(df).collect()}
    expected = {1: [0.75, 0.25, 0, 0], 2: [0.25] * 4, 3: [0, 0.5, 0.5, 0]}
    assert got == {(c, k): pytest.approx(s, abs=1e-12) for c, own in expected.items() for k, s in enumerate(own)}


@pytest.mark.parametrize("stopped", ["ingest_reports", "estimate_all", "unbiased_estimates", "ranked_routes"])
def test_a_stopped_study_goes_on(spark, scratch, monkeypatch, stopped):
    tables = _tables(spark)
    expected = study.run_campaign_study(*tables, f"{scratch}/whole", k=3).collect()
    assert [(r.campaign_id, r.rank) for r in sorted(expected)] == [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (2, 3)]

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(study, stopped, stop)
        with pytest.raises(KeyboardInterrupt):
            study.run_campaign_study(*tables, f"{scratch}/stopped", k=3)
    done = study.finished_stages(spark, f"{scratch}/stopped")
    before = {"ingest_reports": 0, "estimate_all": 1, "unbiased_estimates": 2, "ranked_routes": 3}[stopped]
    assert done == {*["reports", "estimates", "unbiased"][:before]}
    with monkeypatch.context() as patched:
        if "reports" in done:  # a finished stage is not made again
            patched.setattr(study, "ingest_reports", stop)
        got = study.run_campaign_study(*tables, f"{scratch}/stopped", k=3).collect()
    assert sorted(got) == sorted(expected)
    files = spark.read.csv(f"{scratch}/stopped/files").inputFiles()
    assert len(files) == 2 and spark.read.csv(f"{scratch}/stopped/files").count() == 6


def test_a_ranking_has_codes_and_certainty(spark, scratch):
    reports, campaigns, districts = _tables(spark)
    first = study.run_campaign_study(reports, campaigns, districts, scratch, k=1).where("campaign_id = 1").first()
    codes = [r.code for r in districts.orderBy("position").limit(2).collect()]
    theta, _ = _fit([r for r in SENT if r[0] == 1])
    at = np.unravel_index(theta.argmax(), theta.shape)
    assert (first.start_code, first.end_code) == tuple(codes[k] for k in at) and first.prob == pytest.approx(theta.max())
    unbiased = {k: v for k, v in _grid([r for r in camp.unbiased_estimates(reports, campaigns, districts).collect() if r.campaign_id == 1], "share").items()}
    assert first.share == pytest.approx(unbiased[at]) and first.std_error > 0
    with pytest.raises(ValueError):
        study.run_campaign_study(reports, campaigns, districts, scratch, k=0)
