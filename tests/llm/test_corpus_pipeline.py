"""The whole way from documents to token ids, over null, empty, repeated and long texts."""

import random
from collections import Counter

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up tables: sound texts, copies, benchmark items, a credential that opens nothing, and odd rows."""
    rng = random.Random(9)

    def text(n):
        return " ".join("".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 9))) for _ in range(n))

    def faulty():
        return " ".join(w.upper() + "!!" for w in text(60).split())

    sound = [text(80) for _ in range(60)]
    rows = [(k, t) for k, t in enumerate(sound)] + [(100 + k, faulty()) for k in range(30)]
    rows += [(200, sound[3]), (200, sound[3]), (None, sound[4]), (201, sound[5] + " more"), (202, text(30) + " " + sound[50])]
    rows += [(203, f"{text(60)} password=abcdefghijklmnop {text(20)}"), (204, text(400_000)), (205, None), (206, ""), (206, "")]
    root = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame([(*r, "clash", None) for r in rows], "doc_id long, text string, n_words string, kept boolean")
    docs.repartition(3).write.parquet(f"{root}/documents.parquet")
    rated = [(k, 1, 0) for k in range(40)] + [(100 + k, 0, 0) for k in range(20)] + [(7, None, None)]
    spark.createDataFrame(rated, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, sound[50]), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_every_stage_keeps_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        docs = after.cache()
        left[name] = [r["doc_id"] for r in docs.select("doc_id").collect()]
    sound, single, clean, masked = left.values()
    assert not [d for d in sound if d is not None and 100 <= d < 130]
    assert set(range(60)) | {200, 201, 202, 203, 204} <= set(sound)
    # Of three equal texts and of two near ones, one stays.  Empty texts are copies of nothing, so both do.
    assert Counter(single).most_common(2)[0] == (206, 2) and Counter(single).most_common(2)[1][1] == 1
    assert len({3, 200} & set(single)) == 1 and len({5, 201} & set(single)) == 1
    assert set(single) - set(clean) == {50, 202}
    assert sorted(clean, key=str) == sorted(masked, key=str)
    assert "abcdefghijklmnop" not in docs.where("doc_id = 203").first()["text"]
    assert docs.where("doc_id = 204 AND length(text) > 1000000").count() == 1


def test_the_run_ends_in_token_ids(spark, folder):
    rows = corpus_pipeline.run(spark, folder)
    ids = [r["doc_id"] for r in rows.select("doc_id").collect()]
    assert 204 in ids and 50 not in ids and 100 not in ids and len(ids) == len(set(ids)) + 1


def test_empty_tables_give_empty_results(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
