"""Operators that judge single texts, against plain Python."""

import hashlib
import random
import re
from collections import Counter

from routeprivacy.llm.decontaminate import benchmark_hits, contamination, covered, drop_contaminated
from routeprivacy.llm.license_signatures import signatures
from routeprivacy.llm.licenses import detections, scan_licenses
from routeprivacy.llm.quality_rules import judge_quality
from routeprivacy.llm.secrets import find_secrets, mask_secrets, secret_spans
from tests.llm.texts import LOWER

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Made up for this test; none of these opens anything.
SECRETS = [
    "password: token: abcdefghijklmnop",
    "é API_KEY='abc/def+ghi=jkl' and AKIAABCDEFGHIJ1234 then 0123456789abcdef0123",
    "user=maria pwd=sunflower9 at https://db.internal/x",
    "user=maria " + "far away " * 60 + "pwd=sunflower9",
    "see https://example.org/page only",
    None,
    "",
]


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_secrets_are_found_leftmost_and_linked(spark):
    docs = spark.createDataFrame(list(enumerate(SECRETS)), "doc_id long, text string")
    got = by_id(secret_spans(docs))
    assert len(got) == len(SECRETS)
    assert [got[0][c] for c in ("n_assign", "n_access", "n_hex")] == [0, 0, 0]
    assert [got[1][c] for c in ("n_assign", "n_access", "n_hex")] == [1, 1, 1]
    start = SECRETS[1].index("AKIA")
    assert f"access:{start}:{start + 18}" in got[1]["spans"]
    assert [s.split(":")[0] for s in got[2]["spans"].split(",")] == ["login", "phrase", "address"]
    assert all(got[k]["spans"] == "" for k in (3, 4, 5, 6))


def test_masked_text_has_no_secrets_left(spark):
    docs = spark.createDataFrame([(k, t, "kept") for k, t in enumerate(SECRETS)], "doc_id long, text string, base string")
    masked = mask_secrets(docs).cache()
    rows = by_id(masked)
    assert masked.columns == docs.columns and len(rows) == len(SECRETS)
    assert rows[1]["text"] == "é [assign]' and [access] then [hex]"
    assert rows[4]["text"] == SECRETS[4] and rows[5]["text"] is None
    assert find_secrets(masked).where("size(base) > 0").count() == 0


def test_parts_are_linked_by_the_gap_between_them(spark):
    # Made up for this test; the long values stand for keys of real length.
    long = "private_key=" + "Zq+" * 533
    texts = [f"{long} client_id=robot", f"{long}{' ' * 300}client_id=robot", f"{long}{' ' * 301}client_id=robot", f"client_id=robot {long}",
             f"user=maria at https://db.internal/x {long}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {k: [s.split(":")[0] for s in r["spans"].split(",")] for k, r in by_id(secret_spans(docs)).items()}
    assert got == {0: ["phrase", "login"], 1: ["phrase", "login"], 2: [""], 3: ["login", "phrase"], 4: ["login", "address", "phrase"]}
    assert by_id(mask_secrets(docs))[0]["text"] == "[phrase] [login]"


def test_every_row_is_masked_by_its_own_finds(spark):
    # Made up for this test; none of these opens anything.
    rows = [(None, SECRETS[1]), (1, SECRETS[1]), (1, f"later {SECRETS[1]}"), (1, SECRETS[1])]
    masked = mask_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    plain = "é [assign]' and [access] then [hex]"
    assert sorted((r["doc_id"] or 0, r["text"]) for r in masked.collect()) == [(0, plain), (1, f"later {plain}"), (1, plain), (1, plain)]


def test_every_row_is_checked_against_the_benchmark(spark, texts):
    rows = [(None, texts[3]), (1, texts[3]), (1, "nothing of it"), (None, "nor here")]
    benchmark = spark.createDataFrame([(1, texts[3])], "item_id long, text string")
    kept = drop_contaminated(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert {tuple(r) for r in kept.collect()} == set(rows[2:])


def test_quality_counts_match_plain_python(documents, texts):
    rows = judge_quality(documents).collect()
    assert len(rows) == documents.count()
    for r in rows:
        text = texts[r["doc_id"]]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert r["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (r["base_failed"] and r["kept"])


def test_contamination_matches_plain_python(spark, documents, texts):
    items = [(1, texts[3]), (2, texts[7][2000:2120]), (3, "Ra"), (4, None), (10, "kara, loto!"), (10, "kara, loto!"), (5, "été")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = by_id(contamination(documents, benchmark))
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = WORD.findall((text or "").translate(LOWER))
        for k in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[k : k + 13]), set()).add(str(item))
    for doc, text in texts.items():
        words, hit, found = WORD.findall(text.translate(LOWER)), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if tuple(words[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(words[k : k + n])]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        r = got[doc]
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"]) == (len(words), len(hit), len(found), digest)
        assert r["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(words))
    kept = drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns and 0 < kept.count() < documents.count()


def test_letters_that_lower_by_their_neighbours_match(spark):
    text = "Ο Α.Σ.Ε.Π. ΚΑΙ Ο Ο.Σ.Ε. ΤΗΣ ΑΘΗΝΑΣ, Ο.Τ.Ε. ΚΑΙ ΟΙ ΑΛΛΟΙ ΦΟΡΕΙΣ ΤΟΥ Σ."
    docs = spark.createDataFrame([(1, text), (2, f"Α {text} Σ")], "doc_id long, text string")
    got = by_id(contamination(docs, docs.where("doc_id = 1").withColumnRenamed("doc_id", "item_id")))
    n = len(WORD.findall(text))
    assert [(got[k]["n_words"], got[k]["n_hit"]) for k in (1, 2)] == [(n, n), (n + 2, n)]


def test_an_empty_benchmark_hits_nothing(documents):
    empty = documents.selectExpr("doc_id item_id", "text").limit(0)
    hits = benchmark_hits(documents, empty)
    assert hits.where(covered(hits["places"]) > 0).count() == 0


def test_license_phrases_and_labels(spark):
    texts = ["Under the MIT License.", "MIT license, then the Apache License, Version 2.0", "a licensed driver", None, "",
             "GNU General\nPublic License v3", "SPDX-License-Identifier: CC-BY-NC-4.0"]
    got = by_id(scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert (got[0]["n_base"], got[0]["first_word"], got[0]["base_labels"]) == (1, 2, "mit")
    assert (got[1]["n_base"], got[1]["first_word"], got[1]["last_word"], got[1]["base_labels"]) == (2, 0, 4, "apache,mit")
    assert "apache-2.0" in got[1]["labels"].split(",")
    assert got[2]["n_base"] == got[3]["n_words"] == got[4]["n_words"] == 0 and got[2]["labels"] == ""
    assert got[5]["base_labels"] == "gpl" and got[6]["labels"] == "cc-by-nc-4.0"
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_license_names_and_sentences_across_lines(spark):
    wide = "\n" + " " * 23
    texts = {
        f"GNU GENERAL PUBLIC LICENSE{wide}Version 3, 29 June 2007": "gpl-3.0",
        f"GNU LESSER GENERAL PUBLIC LICENSE{wide}Version 3, 29 June 2007": "lgpl-3.0",
        f"Apache License{wide}Version 2.0, January 2004": "apache-2.0",
        "under the Mozilla Public\nLicense": "mpl-2.0",
        "Permission is hereby\ngranted, free of charge, to any person obtaining a copy": "mit",
        "released to the public\u00a0\n domain": "public-domain",
    }
    got = by_id(scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert all(label in got[k]["labels"].split(",") for k, label in enumerate(texts.values()))
    assert "lgpl-2.1" not in got[1]["labels"]


def test_finds_inside_surer_ones_are_dropped():
    rng, rules = random.Random(5), signatures()
    parts = ["gnu", "lesser", "general public license", "version 3", "mit license", "apache license, version 2.0", "new bsd license",
             "creative commons", "cc by 4.0", "spdx-license-identifier: mit", "licensed under", "bsd license", "all rights reserved", "x"]
    for _ in range(60):
        text = " ".join(rng.choice(parts) for _ in range(30))
        kept = []
        for rule in rules:
            for m in rule.pattern.finditer(text):
                if not any(start <= m.start() and m.end() <= end for start, end, _ in kept):
                    kept.append((m.start(), m.end(), rule))
        assert detections(text, rules) == kept


def test_a_very_long_text_of_notices(spark):
    docs = spark.createDataFrame([(1, "MIT license " * 90_000)], "doc_id long, text string")
    row = scan_licenses(docs).first()
    assert (row["n_words"], row["n_base"], row["labels"]) == (180_000, 90_000, "mit")
