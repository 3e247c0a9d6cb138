"""The dataset manifest against a tree built in plain Python."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from routeprivacy.llm import manifest as m

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, hash string, n string"


def h(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    texts = [None if v is None else str(v) for v in row[:5]]
    return h("-" if t is None else f"{len(t.encode())}:{t}" for t in texts)


def tree(nodes):
    """The root, and per node the neighbours on its way there, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            first = i - i % 3
            paths[k].append([*nodes[first:i], *nodes[i + 1 : first + 3]])
        nodes, at = [h(nodes[i : i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], paths


@pytest.mark.parametrize("block", [3, 9, m.BLOCK])
def test_manifest_equals_a_plain_tree(spark, block):
    rng = random.Random(4)
    rows = [(k, rng.choice(["a", "a", "a", "", "é", None]), None if k % 7 else "fr", k * 9, None if k % 11 == 3 else f"t\n{k}") for k in range(70)]
    rows += [(200, "lone", "de", 1, ""), (201, "two", "de", 1, "x"), (201, "two", "de", 1, "x"), (None, "a", None, None, None)]
    df = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(5)
    # Made-up tampering: documents with an even id are held without their line breaks.
    held = m.record_hash(*map(F.col, ("doc_id", "source", "lang", "n_chars")), F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
    got = sorted((r.doc_id or -1, r.leaf, r.subroot, r.root, tuple(r.path), r.folded_root == r.root, r.verified) for r in m.manifest(df, held, block).collect())

    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))) for s in sources]
    trees = [tree([leaf_of(r) for r in g]) for g in groups]
    root, tops = tree([t[0] for t in trees])
    expected = []
    for group, (subroot, paths), top in zip(groups, trees, tops, strict=True):
        for row, path in zip(group, paths, strict=True):
            same = row[0] is None or row[0] % 2 == 1 or "\n" not in (row[4] or "")
            joined = tuple("".join(step) for step in [*path, *top])
            expected.append((row[0] or -1, leaf_of(row), subroot, root, joined, same, same))
    assert [(*g[:4], tuple(p.replace(",", "") for p in g[4]), *g[5:]) for g in got] == sorted(expected)


def test_empty_and_single_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert m.manifest(empty).collect() == []
    one = m.proof_digests(m.manifest(spark.createDataFrame([(1, None, None, None, None, None, None)], SCHEMA))).first()
    assert one.leaf == one.subroot == one.root == one.folded_root == h(["1:1----"])
    assert one.verified and one.proof_sha256 == h([])
