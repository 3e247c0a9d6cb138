import os

from pyspark.sql import types as T

from routeprivacy.sources.stage import read_result_csv, read_stage, write_result_csv, write_stage


def _dist(spark):
    return spark.createDataFrame(
        [("001", "010", 0.25), ("100", "001", 0.75), ("010", "010", 1 / 3)], "origin_start string, origin_end string, prob double"
    )


def test_stage_roundtrip_keeps_leading_zeros(spark, scratch):
    schema = T.StructType(
        [T.StructField("origin_start", T.StringType()), T.StructField("origin_end", T.StringType()), T.StructField("prob", T.DoubleType())]
    )
    for fmt in ("parquet", "csv"):
        path = f"{scratch}/{fmt}"
        write_stage(_dist(spark), path, fmt)
        write_stage(_dist(spark), path, fmt)
        back = read_stage(spark, path, schema, fmt)
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, _dist(spark).collect()))


def test_result_is_one_headerless_file(spark, scratch):
    result = spark.createDataFrame(
        [("001", "010", 0.1, 0.123456789012345), ("100", "001", 0.9, 1 / 7)],
        "origin_start string, origin_end string, origin_prob double, noise_prob double",
    ).repartition(4)
    folder = write_result_csv(result, f"{scratch}/result", 3)
    folder = write_result_csv(result, f"{scratch}/result", 3)
    assert folder.endswith("/3")
    files = [f for f in os.listdir(folder) if not f.startswith((".", "_"))]
    assert len(files) == 1
    with open(os.path.join(folder, files[0])) as fh:
        assert not fh.readline().startswith("origin_start")
    back = read_result_csv(spark, folder)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, result.collect()))
