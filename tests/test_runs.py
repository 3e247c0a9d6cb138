"""Every ready-made run executes on the smallest tables."""

import inspect
import os

import pytest

from routeprivacy import runs

RUNS = sorted(
    name
    for name, fn in inspect.getmembers(runs, inspect.isfunction)
    if fn.__module__ == runs.__name__ and not name.startswith("_")
)


@pytest.mark.parametrize("name", RUNS)
def test_run_executes(spark, data_dir, name):
    df = getattr(runs, name)(spark, os.path.join(data_dir, "sf0.001"))
    assert df.columns and len(set(df.columns)) == len(df.columns)
    df.write.format("noop").mode("overwrite").save()
