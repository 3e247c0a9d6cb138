import os

from routeprivacy.plans.pipeline import run_route_study


def _files(root):
    return sorted(
        os.path.relpath(os.path.join(d, f), root)
        for d, _, fs in os.walk(root)
        for f in fs
        if not f.startswith((".", "_"))
    )


def test_rerun_replaces_every_stage(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/taxi_visits.parquet")
    districts = spark.read.parquet(f"{sf001}/districts.parquet")
    first = sorted(map(tuple, run_route_study(raw, districts, 5, scratch).collect()))
    files_first = _files(scratch)
    second = sorted(map(tuple, run_route_study(raw, districts, 5, scratch).collect()))
    assert first == second
    assert len(_files(scratch)) == len(files_first)
    for stage in ("visits/outcome=kept", "visits/outcome=quarantined", "truth", "noisy", "likelihood", "result/5"):
        assert os.path.isdir(os.path.join(scratch, stage))
    assert len([f for f in os.listdir(os.path.join(scratch, "result/5")) if f.startswith("part-")]) == 1
    assert abs(sum(r[2] for r in first) - 1) < 1e-9
