import contextlib
import io

from routeprivacy.sources.tables import bounded_broadcast, work_folder


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_broadcast_only_within_the_row_bound(spark):
    big = spark.range(100).withColumnRenamed("id", "k")
    small = spark.range(5).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in _plan(big.join(bounded_broadcast(small, max_rows=10), "k"))
        assert "BroadcastHashJoin" not in _plan(big.join(bounded_broadcast(big.select("k"), max_rows=10), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_work_folders_live_under_the_checkpoint_folder(spark):
    root = spark.sparkContext.getCheckpointDir()
    assert work_folder(spark, "x").startswith(root.rstrip("/"))
    assert work_folder(spark, "x").endswith("/routeprivacy/x")
