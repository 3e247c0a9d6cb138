"""Near copies against all pairs, components against a search, and both classifiers on held-out rows."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from routeprivacy.llm.columns import saved
from routeprivacy.llm.components import connected
from routeprivacy.llm.grades import grade_texts, keep_sound, rated_texts, ratings_of, train_grades
from routeprivacy.llm.near_copies import Similarity, keep_one_each, near_copies
from routeprivacy.llm.url_filter import filter_urls, labelled_addresses
from routeprivacy.llm.url_labels import hand_labelled
from routeprivacy.sources.visits import ingest_visits
from tests.fixtures import raw_visits
from tests.llm.texts import LOWER


def roots(ids, links):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("like", [Similarity(4, 85), Similarity(5, 80)])
def test_near_copies_match_all_pairs(documents, texts, like):
    sets = {}
    for doc, text in texts.items():
        words = text.translate(LOWER).split()
        sets[doc] = {tuple(words[k : k + like.words]) for k in range(max(1, len(words) - like.words + 1))} if words else set()
    ids = [d for d in sets if d is not None]
    links = [
        (a, b) for a in ids for b in ids
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= like.percent * len(sets[a] | sets[b])
    ]
    expected = roots(ids, links) | {None: None}
    rows = near_copies(documents, like).collect()
    assert len(rows) == len(texts)
    # Texts of this test hold no exotic white space inside words that str.split would cut, but for one.
    wrong = [r for r in rows if "\x1c" not in texts[r["doc_id"]] and r["component_id"] != expected[r["doc_id"]]]
    assert not wrong
    kept = {r["doc_id"] for r in keep_one_each(documents, like).collect()}
    assert kept == {d for d in expected if expected[d] == d}


def test_one_row_stays_of_repeated_and_unnamed_copies(spark, texts):
    a, b, c = texts[4], texts[5], texts[6]
    rows = [(None, a), (7, a), (7, a), (9, a), (7, b), (None, c), (None, c), (None, None), (3, "")]
    kept = keep_one_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    expected = [(7, a), (7, b), (None, c), (None, None), (3, "")]
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, expected))


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (210, 205), (205, 210)]
    rng.shuffle(links)
    got = {r["id"]: r["component"] for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = roots({x for pair in links for x in pair}, links)
    assert got == {i: c for i, c in expected.items() if i != 200}


def test_grades_on_held_out_texts(spark):
    rng = random.Random(2)
    words = [f"{a}{b}" for a in "abcdefgh" for b in ("la", "mo", "ni", "ru")]

    def text(grade):
        own = [rng.choice(words) for _ in range(60)]
        if grade == 1:
            own[rng.randrange(60)] = "vilefool" + rng.choice(words)  # made-up offensive stem
        return " ".join(own) if grade else " ".join(w.upper() + "!!" for w in own)

    rows = [(k, text(k % 3), k % 3) for k in range(900)]
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows] + [(None, None), (9999, "")], "doc_id long, text string")
    labels = spark.createDataFrame(
        [(k, int(g > 0), int(g == 1)) for k, _, g in rows if k < 700] + [(5, None, None)], "doc_id long, quality int, toxic int"
    )
    graded = grade_texts(docs, train_grades(rated_texts(docs, ratings_of(labels))))
    held_out = [r for r in graded.collect() if r["doc_id"] is not None and 700 <= r["doc_id"] < 900]
    right = sum(r["kept"] == (r["doc_id"] % 3 == 2) for r in held_out)
    assert right >= 0.95 * len(held_out) and graded.count() == docs.count()
    assert keep_sound(docs, labels.limit(0)).count() == docs.count()
    unnamed = docs.selectExpr("CAST(NULL AS long) doc_id", "text", "doc_id k").where("k < 700")
    kept = [r["k"] % 3 == 2 for r in keep_sound(docs.selectExpr("doc_id", "text", "doc_id k").unionByName(unnamed), labels).collect() if r["doc_id"] is None and r["k"] is not None]
    assert sum(kept) >= 0.95 * len(kept) and 200 <= len(kept) <= 260


def test_few_ratings_are_enough_for_faulty_texts(spark):
    rng = random.Random(4)

    def text(faulty):
        own = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 8))) for _ in range(80)]
        return " ".join(w + rng.choice(["***", "$$$", "%%%"]) for w in own) if faulty else " ".join(own)

    rows = [(k, text(k % 6 == 0)) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 6 > 0), 0) for k in range(60)], "doc_id long, quality int, toxic int")
    kept = {r["doc_id"] for r in keep_sound(docs.where("doc_id >= 60"), labels).collect()}
    assert kept == set(range(60, 300)), "none of the rated texts is there to learn from"
    kept = {r["doc_id"] for r in keep_sound(docs, labels).collect()} - set(range(60))
    assert kept == {k for k in range(60, 300) if k % 6}


def test_url_rules_and_model(spark):
    urls = [
        "http://a.Example.NET/en/1?q", "https://example.net/de/", "x.org/fr/", "ftp://b.example.com/de/x#y", "http://notexample.com/de/",
        "http://s.org/fr/9", "http://org/fr", None, "", "http://net",
    ]
    pages = spark.createDataFrame([(k, u, "clash") for k, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r["page_id"]: r for r in filter_urls(pages, labelled_addresses(pages)).collect()}
    rules = ["example.net/en/", "net/", None, "example.com/de/", None, "org/fr/", None, None, None, None]
    assert [got[k]["rule"] for k in range(len(urls))] == rules
    assert got[0]["host"] == "a.example.net" and got[0]["path"] == "/en/1" and got[2]["host"] == ""
    assert [got[k]["verdict"] for k in (0, 1, 3, 5)] == ["allow", "block", "block", "allow"]
    assert filter_urls(pages.limit(0), labelled_addresses(pages.limit(0))).count() == 0


def test_hand_labels_judge_hosts_without_a_rule(spark):
    # Made up for this test; none of these hosts is in the table of labels.
    hosts = {"royal-casino-club": "block", "www.cheap-tablets-online": "block", "m.porn-videos": "block",
             "county-museum": "allow", "blog.mountain-weather": "allow", "ththing": "allow"}
    pages = spark.createDataFrame([(k, f"https://{h}.example.com/en/77.html") for k, h in enumerate(hosts)], "page_id long, url string")
    rows = filter_urls(pages, hand_labelled(spark)).collect()
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in rows} == {k: (None, v) for k, v in enumerate(hosts.values())}
    table = hand_labelled(spark).withColumn("part", F.expr("abs(hash(host)) % 5")).cache()
    held_out = table.where("part = 0").selectExpr("verdict page_id", "'x://' || host || path url")
    judged = [r["page_id"] == r["verdict"] for r in filter_urls(held_out, table.where("part > 0")).collect()]
    print("held-out labels judged rightly:", sum(judged), "of", len(judged))
    assert sum(judged) >= 0.7 * len(judged)


def test_saved_tables_reach_python_in_small_batches(spark):
    """Long texts must not fill a worker's memory, however many rows a batch may have."""

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "size"])

    texts = spark.range(0, 20, 1, 1).select(F.repeat(F.lit("word "), 200_000).alias("text"))
    found = saved(texts.mapInArrow(sizes, "n long, size long"), "batch_sizes").collect()
    assert sum(r["n"] for r in found) == 20
    assert max(r["size"] for r in found) < 8_000_000


def test_models_judge_pages_after_visits_were_ingested(spark, scratch):
    """An ingest must leave nothing in the session that keeps models from being sent to workers."""
    visits = raw_visits(spark, [("A", "1", "0", "rain", "1111", "1", "0", "0", None)])
    assert ingest_visits(visits, f"{scratch}/visits")["read"] == 1
    # An address made up for this test.
    pages = spark.createDataFrame([(1, "https://royal-casino-club.example.com/1")], "page_id long, url string")
    assert [r["verdict"] for r in filter_urls(pages, hand_labelled(spark)).collect()] == ["block"]
