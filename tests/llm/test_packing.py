"""Packed sequences against the tokenizer library, and their mixture of sources."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Row
from tokenizers import Tokenizer

from routeprivacy.llm.packing import Mixture, packed_sequences, piece_checksums
from routeprivacy.llm.token_files import TOKENIZER

SCHEMA = "doc_id long, text string, source string, ids string, queue string"


def made_up(n):
    rng = random.Random(6)
    for k in range(n):
        text = " ".join(rng.choice(["one", "zwei", "trois;", "Kİ.", "七"]) for _ in range(rng.choice([0, 1, 30, 700])))
        yield k, None if k == 5 else text, rng.choice(["a", "a", "a", "b", "", None, f"rare{k}"]), "clash", None


def encoded(rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return [[*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2] for r in rows]


@pytest.mark.parametrize("length,targets", [(64, None), (4096, None), (256, {"b": 0.5, "a": 0.2})])
def test_every_id_is_packed_once(spark, length, targets):
    rows = [*made_up(150), (7, "twice", "a", None, None), (7, "twice", "a", None, None), (None, "no id", "b", None, None)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    sequences = [
        Row(sequence_id=s.sequence_id, ids=np.frombuffer(s.ids, "<i4").tolist(), pieces=s.pieces)
        for s in packed_sequences(df, length, targets).collect()
    ]
    assert sorted(s.sequence_id for s in sequences) == list(range(len(sequences)))
    assert all(len(s.ids) == length or len(s.ids) & (len(s.ids) - 1) == 0 for s in sequences)
    assert sum(len(s.ids) < length for s in sequences) <= length.bit_length()
    parts = defaultdict(list)
    for s in sequences:
        end = 0
        for p in s.pieces:
            assert p.offset == end and p.length > 0
            end += p.length
            parts[p.doc_id].append((p.start, p.doc_tokens, s.ids[p.offset : end]))
        assert end == len(s.ids)
    expected = defaultdict(list)
    for row, ids in zip(rows, encoded(rows), strict=True):
        expected[row[0]] += ids
    for doc, ids in expected.items():
        got = sorted(parts.pop(doc))
        if doc == 7:  # three documents share this id
            assert Counter(i for *_, part in got for i in part) == Counter(ids)
        else:
            assert [i for *_, part in got for i in part] == ids and {n for _, n, _ in got} == {len(ids)}
    assert not parts


def test_sequences_keep_the_proportions():
    totals = [3_000_017, 10**6, 12_345, 0, 77]
    mixture = Mixture(totals)
    given = mixture.given(np.arange(mixture.count + 1))
    assert given[-1].tolist() == totals and (np.diff(given, axis=0) >= 0).all()
    assert (np.diff(given.sum(axis=1))[:-12] == 4096).all()
    due = np.outer(given.sum(axis=1), totals) / sum(totals)
    assert np.abs(given - due).max() < len(totals)


def test_targets_hold_until_a_queue_is_empty():
    mixture = Mixture([10**6, 10**5, 10**5], targets=[0.5, 0.25, 0.25])
    shares = np.diff(mixture.given(np.arange(mixture.count + 1)), axis=0)
    assert np.abs(shares[:90] - [2048, 1024, 1024]).max() <= 3
    assert (shares[100:, 1:] == 0).all() and shares.sum(axis=0).tolist() == [10**6, 10**5, 10**5]


def test_checksums_and_empty_tables(spark):
    df = spark.createDataFrame(list(made_up(9)), SCHEMA)
    rows = piece_checksums(packed_sequences(df)).collect()
    assert sum(r.length for r in rows) == sum(map(len, encoded(made_up(9))))
    assert piece_checksums(packed_sequences(df.limit(0))).collect() == []
    with pytest.raises(ValueError):
        packed_sequences(df, targets={"a": 1.5})
