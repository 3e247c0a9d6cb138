"""Merkle manifest of a dataset: one root hash over all documents, and for each the proof that it belongs to it.

The documents of a source are the leaves of a tree, in ascending doc_id order; the
roots of all sources, in the order of their names, are the leaves of the top tree.
Three neighbours at a time are hashed into the node above them, and so are the one or
two that remain at the end of a level, until one node is left.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeprivacy.llm.columns import saved
from routeprivacy.sources.tables import bounded_broadcast

FAN = 3
# A superblock: so many neighbours whose common levels one task works through; a power of FAN.
BLOCK = 3**7
PROOF = "path array<string>, subroot string, root string, folded string"


def record_hash(*fields: Column) -> Column:
    """Hash of a record: every field by its length in bytes and its text, or by a dash where it is null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _joined(hashes: list[str]) -> str:
    return sha256("".join(hashes).encode()).hexdigest()


def _levels(nodes: pd.DataFrame, block: int) -> list[list[str]]:
    """The nodes of a superblock, level by level up to its own root; its tree has ``n`` nodes in all."""
    levels, reach = [nodes["hash"].tolist()], 1
    while reach < min(nodes["n"].iloc[0], block):
        below, reach = levels[-1], reach * FAN
        levels.append([_joined(below[i : i + FAN]) for i in range(0, len(below), FAN)])
    return levels


def _block_root(nodes: pd.DataFrame, block: int) -> pd.DataFrame:
    nodes = nodes.sort_values("idx")
    top = _levels(nodes, block)[-1][0]
    one = nodes.iloc[:1]
    return one[["tree"]].assign(idx=one["idx"] // block, n=-(-one["n"] // block), hash=top, shown=top)


def _prove_block(nodes: pd.DataFrame, outer: pd.DataFrame, block: int) -> pd.DataFrame:
    """Proofs of a superblock's nodes: their neighbours inside it, then those that its root has outside."""
    nodes = nodes.sort_values("idx", ignore_index=True)
    above, subroot, root = outer["path"].iloc[0], outer["subroot"].iloc[0], outer["root"].iloc[0]
    levels = _levels(nodes, block)[:-1]
    paths, folded = [], []
    for at, node in enumerate(nodes["shown"]):
        path = []
        for level in levels:
            first = at - at % FAN
            path.append("".join(level[first:at]) + "," + "".join(level[at + 1 : first + FAN]))
            at //= FAN
        path.extend(above)
        for step in path:
            node = _joined([step.replace(",", node)])
        paths.append(path)
        folded.append(node)
    return nodes.assign(path=paths, subroot=subroot, root=root, folded=folded)


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` (tree, hash, shown and more) with their place ``idx`` in the tree and its number of nodes ``n``.

    Rows are dealt out by ranges of tree and order, so a tree of any size is numbered by many tasks.
    """
    row = F.monotonically_increasing_id().alias("row")
    dealt = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).select("*", row)
    ordered = saved(dealt, "manifest_order").withColumn("part", F.shiftright("row", 33))
    parts = ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("held"))
    tree = Window.partitionBy("tree")
    before = F.sum("held").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select(
        "tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("held").over(tree).alias("n")
    )
    return (
        ordered.join(bounded_broadcast(starts), ["tree", "part"])
        .withColumn("idx", F.col("row") + F.col("shift"))
        .drop("row", "part", "shift")
    )


def _in_blocks(nodes: DataFrame, block: int) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"idx div {block}"))


def _climb(nodes: DataFrame, block: int) -> list[DataFrame]:
    """``nodes`` and, layer by layer, the roots of their superblocks; in the last, every tree is down to one node."""
    layers = [nodes]
    while len(layers) == 1 or (layers[-1].agg(F.max("n")).first()[0] or 1) > 1:
        blocks = _in_blocks(layers[-1].select("tree", "idx", "n", "hash"), block).groupBy("tree", "block")
        roots = blocks.applyInPandas(lambda nodes: _block_root(nodes, block), "tree string, idx long, n long, hash string, shown string")
        layers.append(saved(roots, "manifest_layer"))
    return layers


def _descend(layers: list[DataFrame], outer: DataFrame, block: int) -> DataFrame:
    """Proofs of the lowest layer's nodes, from what the nodes of the last have around them in ``outer``.

    In each layer a superblock meets the proof of its own root, and one task finishes its proofs.
    """
    known = outer.select("tree", F.col("idx").alias("block"), "path", "subroot", "root")
    for nodes in reversed(layers[:-1]):
        own = _in_blocks(nodes, block)
        schema = ", ".join(f"{name} {kind}" for name, kind in own.dtypes)
        met = own.groupBy("tree", "block").cogroup(known.groupBy("tree", "block"))
        proved = met.applyInPandas(lambda own, outer: _prove_block(own, outer, block), f"{schema}, {PROOF}")
        known = proved.select("tree", F.col("idx").alias("block"), "path", "subroot", "root")
    return proved


def manifest(documents: DataFrame, held: Column | None = None, block: int = BLOCK) -> DataFrame:
    """Per row of ``documents`` (doc_id, source, lang, n_chars, text): its leaf, the roots, its proof and a check.

    ``subroot`` is the root of its source and ``root`` that of the dataset.  ``path``
    holds, for every level from the leaf to the root, the hashes left and right of the
    node, parted by a comma.  ``folded_root`` is what the proof makes of ``held``, the
    hash of the document as a reader has it now (by default the leaf itself), and
    ``verified`` tells whether that is the root.

    Null values have hashes of their own.  Null doc_ids come first in their source, the
    null source first of all.  Rows with equal doc_ids are ordered by their hash, and
    repeated rows are leaves of their own.  An empty table gives no rows.
    """
    leaf = record_hash(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")))
    # Null sorts before every name, the empty one included.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = documents.select(
        "doc_id", tree.alias("tree"), leaf.alias("hash"), (leaf if held is None else held).alias("shown")
    )
    layers = _climb(_placed(saved(leaves, "manifest_leaves"), "doc_id", "hash"), block)
    sources = _placed(layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "hash", "shown"), "source")
    tops = _climb(sources, block)
    whole = tops[-1].select(
        "tree", F.lit(0).cast("long").alias("idx"), F.array().cast("array<string>").alias("path"),
        F.lit(None).cast("string").alias("subroot"), F.col("hash").alias("root"),
    )
    placed = _descend(tops, whole, block).select(
        F.col("source").alias("tree"), F.lit(0).cast("long").alias("idx"), "path", F.col("hash").alias("subroot"), "root"
    )
    return _descend(layers, placed, block).select(
        "doc_id", F.col("hash").alias("leaf"), "subroot", "root", "path", F.col("folded").alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"),
    )


def proof_digests(proved: DataFrame) -> DataFrame:
    """``proved`` with one digest of all hashes of a proof in place of the proof."""
    hashes = F.replace(F.array_join("path", ""), F.lit(","), F.lit(""))
    return proved.select("doc_id", "leaf", "subroot", "root", F.sha2(hashes, 256).alias("proof_sha256"), "folded_root", "verified")
