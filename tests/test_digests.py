"""Digests of many texts at once equal those of the standard library."""

import hashlib

import pyarrow as pa

from routeprivacy.functions.digests import headed_digests


def test_digests_of_every_length_match_hashlib():
    texts = ["é" * (k % 3) + "x" * k for k in range(140)]
    heads = ["", "42|1", "42|17|"]
    got = headed_digests(heads, pa.array(["left out", *texts]).slice(1))
    assert [[format(n, "015x") for n in row] for row in got.tolist()] == [
        [hashlib.md5((head + text).encode()).hexdigest()[:15] for head in heads] for text in texts
    ]
    assert headed_digests(heads, pa.array([], pa.string())).shape == (0, 3)
