"""N-gram Jaccard join: documents that share most of their word shingles, and the groups they form."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeprivacy.llm.columns import numbered, saved
from routeprivacy.llm.components import connected
from routeprivacy.llm.word_arrays import SPACES, mixed, shingle_hashes, text_chunks, word_hashes
from routeprivacy.sources.tables import bounded_broadcast


@dataclass(frozen=True)
class Similarity:
    """Words per shingle, and the least Jaccard similarity of a link in percent."""

    words: int = 5
    percent: int = 80


# Bytes of text whose shingles are made at once.
STRETCH = 1 << 18
# Shingles counted together when common ones are looked for, and how often one must occur among them.
COUNTED, REPEATED = 2_000_000, 4
# How many common shingles are told apart by frequency; the order of the others is by hash.
RANKED = 200_000
# Up to so many pairs of candidates are sent to the readers of texts; beyond, texts are shuffled by id.
SENT_IDS = 1_000_000
# Bits of a set's outline, and of the second one that large sets have besides.
OUTLINE, WIDE_OUTLINE, LARGE = 512, 4096, 700


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per row, its distinct shingles in hash order."""
    for first, data, bounds in text_chunks(batch.column("text"), STRETCH):
        shingles, counts = shingle_hashes(*word_hashes(data, bounds, SPACES), words)
        ends = np.cumsum(counts)
        for k, (end, n) in enumerate(zip(ends.tolist(), counts.tolist(), strict=True)):
            yield first + k, np.unique(shingles[end - n : end])


def _digest(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that tell sets apart."""
    return tuple(int(mixed(shingles ^ np.uint64(s)).sum(dtype=np.uint64).astype(np.int64)) for s in (1, 2))


def _outline(shingles: np.ndarray) -> np.ndarray:
    """For every residue of the hashes, whether an odd number of them has it, packed in longs.

    Two outlines differ in at most as many bits as their sets differ in shingles.
    """

    def packed(bits: int) -> np.ndarray:
        odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
        return np.packbits(odd.astype(np.uint8)).view(np.int64)

    return packed(OUTLINE) if len(shingles) < LARGE else np.concatenate([packed(OUTLINE), packed(WIDE_OUTLINE)])


def common_shingles(texts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles in hash order, each with its rank from rare to frequent.

    All texts are read.  Shingles are counted within stretches of a few thousand
    texts, so only those that recur there are seen; equal texts count once in
    each.  The result only sets the order in which shingles are joined, so a
    missed one costs time and never a link.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, n, seen = [], 0, set()

        def told() -> pa.RecordBatch:
            values = np.concatenate(kept)
            kept.clear()
            values.sort()
            # Equal values stand together: of n, all but the last few have an equal one so many places on.
            apart = REPEATED - 1
            often, times = np.unique(values[apart:][values[apart:] == values[: len(values) - apart]], return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(often.view(np.int64)), pa.array(times.astype(np.int64) + apart)], ["shingle", "n"])

        for batch in batches:
            for _, shingles in _sets(batch, words):
                if len(shingles) and (key := _digest(shingles[:32]) + (len(shingles),)) not in seen:
                    seen.add(key)
                    kept.append(shingles)
                    n += len(shingles)
                if n >= COUNTED:
                    yield told()
                    n, seen = 0, set()
        if kept:
            yield told()

    counted = texts.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "shingle").limit(RANKED).toArrow()
    values = top.column("shingle").to_numpy().view(np.uint64)
    times = top.column("n").to_numpy()
    ranks = np.empty(len(values), dtype=np.int64)
    ranks[np.lexsort((values, times))] = np.arange(len(values))
    order = np.argsort(values)
    return values[order], ranks[order]


def shingle_prefixes(texts: DataFrame, like: Similarity) -> DataFrame:
    """Per text: set size, set digest, and the rare shingles of which every linked text shares one."""
    common, ranks = common_shingles(texts, like.words)
    shared = texts.sparkSession.sparkContext.broadcast((common, ranks))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, ranks = shared.value
        maybe = np.zeros(1 << 20, dtype=bool)
        maybe[(common >> np.uint64(44)).astype(np.int64)] = True
        for batch in batches:
            sizes, digests, prefixes, outlines = [], [], [], []
            for _, s in _sets(batch, like.words):
                length = len(s) - (like.percent * len(s) + 99) // 100 + 1 if len(s) else 0
                look = np.flatnonzero(maybe[(s >> np.uint64(44)).astype(np.int64)])
                at = np.searchsorted(common, s[look])
                known = at < len(common)
                known[known] = common[at[known]] == s[look[known]]
                rare = np.ones(len(s), dtype=bool)
                rare[look[known]] = False
                prefix = s[rare][:length]
                if len(prefix) < length:
                    often = look[known][np.argsort(ranks[at[known]])]
                    prefix = np.concatenate([prefix, s[often[: length - len(prefix)]]])
                sizes.append(len(s))
                digests.append(_digest(s) + _digest(prefix)[:1])
                prefixes.append(prefix)
                outlines.append(_outline(s))
            ends = np.cumsum([0, *map(len, prefixes)])
            flat = np.concatenate(prefixes).view(np.int64) if prefixes else np.zeros(0, dtype=np.int64)
            parts = np.array(digests, dtype=np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, type=pa.int64()),
                    *(pa.array(parts[:, k]) for k in range(3)),
                    pa.ListArray.from_arrays(pa.array(ends, type=pa.int32()), pa.array(flat)),
                    pa.array(outlines, type=pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "prefix_key", "prefix", "outline"],
            )

    return texts.mapInArrow(
        describe,
        "doc_id long, n_shingles long, set_a long, set_b long, prefix_key long, prefix array<long>, outline array<long>",
    )


def linked_pairs(pairs: DataFrame, texts: DataFrame, like: Similarity) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole texts are similar enough.

    Only texts that a pair names leave their place, and each travels once per pair or less:
    the pairs go to the texts of one side, and these to the texts of the other.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [
                _sets(pa.RecordBatch.from_arrays([batch.column(name)], ["text"]), like.words) for name in ("text_a", "text_b")
            ]
            keep = []
            for (_, x), (_, y) in zip(*sides, strict=True):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= like.percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, type=pa.bool_()))

    named = saved(pairs.select("a", "b"), "checked_pairs")
    a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    a = a.join(bounded_broadcast(named.select("a").distinct(), SENT_IDS), "a", "left_semi")
    b = b.join(bounded_broadcast(named, SENT_IDS), "b")
    return b.join(a, "a").select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def near_copies(documents: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, n_shingles and component_id.

    Two documents are linked when their sets of word shingles are similar enough; a
    component is everything that links reach, named by its smallest doc_id.
    Words are what stands between white space, A to Z in lower case; a text with
    fewer words than a shingle is one shingle.

    1. Equal sets become one member; members with equal prefixes and sizes one group.
    2. Groups that share a prefix shingle meet its first group, and each is checked
       against the one it meets most.  That already joins large groups of near copies.
    3. Members of different components that share prefix shingles become pairs unless
       their sizes, their outlines or the number shared rule a link out; the pairs left
       are checked on their whole texts.
       Pairs within one component are never made.

    Texts without words, null ones included, link with nothing.  Repeated rows each
    give a row.  Rows that share a doc_id but not the text count as one document with
    both texts' links.  An empty table gives no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = saved(shingle_prefixes(texts, like), "shingle_sets")
    key = ["n_shingles", "set_a", "set_b"]
    members = (
        sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*key)
        .agg(*(F.min(c).alias(name) for c, name in (("doc_id", "id"), ("prefix_key", "prefix_key"), ("outline", "outline"))))
    )
    members = saved(members, "set_members")
    alike = ["n_shingles", "prefix_key"]
    groups = members.groupBy(*alike).agg(F.min("id").alias("group"), F.count("*").alias("size"))
    members = saved(members.join(groups, alike).select("id", "n_shingles", "group", "size", "set_a", "set_b", "outline"), "set_groups")
    heads = members.where("id = group").select(F.col("id").alias("doc_id"), *key, "group", "size")
    entries = sets.join(heads, ["doc_id", *key]).select("group", "size", F.explode(F.array_distinct("prefix")).alias("token"))
    shared = entries.groupBy("token").agg(F.sum("size").alias("n"), F.min("group").alias("first")).where("n > 1")
    meetings = saved(entries.join(shared, "token").select("token", "group", "first"), "shared_prefixes")

    met = meetings.where("group <> first").groupBy("group", "first").count()
    best = met.groupBy("group").agg(F.max(F.struct("count", "first")).alias("m")).select(F.col("m.first").alias("a"), F.col("group").alias("b"))
    within = members.where("id <> group").select(F.col("group").alias("a"), F.col("id").alias("b"))
    links = saved(linked_pairs(best.unionByName(within), texts, like), "first_links")
    joined = connected(links)

    placed = (
        members.join(joined, "id", "left")
        .select("id", "n_shingles", "group", F.coalesce("component", "id").alias("component"))
    )
    spread = meetings.select("token", "group").join(placed, "group")
    split = spread.groupBy("token", "component").count().groupBy("token").agg(F.count("*").alias("n"), F.max(F.struct("count", "component")).alias("m")).where("n > 1")
    open_rows = saved(
        spread.join(split.select("token", F.col("m.component").alias("main")), "token")
        .select("token", "id", "n_shingles", "component", (F.col("component") == F.col("main")).alias("in_main"))
        .join(members.select("id", "outline"), "id"),
        "open_prefixes",
    )
    sides = ("id", "n_shingles", "component", "in_main", "outline")
    others = open_rows.select("token", *(F.col(c).alias(f"other_{c}") for c in sides))
    # The outlines tell how many shingles two sets differ in at least; a link allows only so many.
    first = OUTLINE // 64
    apart = " + ".join(f"bit_count(outline[{k}] ^ other_outline[{k}])" for k in range(first))
    wide = (
        f"if(size(outline) > {first} AND size(other_outline) > {first}, aggregate(slice(zip_with(outline, other_outline, "
        f"(x, y) -> bit_count(x ^ y)), {first + 1}, {WIDE_OUTLINE // 64}), 0, (n, d) -> n + d), 0)"
    )
    # At most one side of a pair is in a token's main component, so pairs start from the few rows outside it.
    crossing = open_rows.where("NOT in_main").join(others, "token").where(
        "component <> other_component AND (other_in_main OR id < other_id)"
    ).where(
        f"100 * least(n_shingles, other_n_shingles) >= {like.percent} * greatest(n_shingles, other_n_shingles)"
    )
    for bits in (apart, wide):
        crossing = crossing.where(f"{100 + like.percent} * ({bits}) <= {100 - like.percent} * (n_shingles + other_n_shingles)")
    low = F.col("id") < F.col("other_id")
    counted = crossing.groupBy(
        F.least("id", "other_id").alias("a"),
        F.greatest("id", "other_id").alias("b"),
        F.when(low, F.col("n_shingles")).otherwise(F.col("other_n_shingles")).alias("n_a"),
        F.when(low, F.col("other_n_shingles")).otherwise(F.col("n_shingles")).alias("n_b"),
    ).agg(F.count("*").alias("common"))
    # Beyond the prefixes, at most all but one of the shingles that a link needs can be common.
    most = f"common + ({like.percent} * greatest(n_a, n_b) + 99) div 100 - 1"
    possible = counted.where(f"({most}) * (100 + {like.percent}) >= {like.percent} * (n_a + n_b)")
    more = linked_pairs(possible, texts, like)
    final = connected(links.unionByName(saved(more, "second_links")))

    named = members.join(final, "id", "left").select(*key, F.coalesce("component", "id").alias("component_id"))
    return sets.select("doc_id", *key).join(named, key, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_each(documents: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """``documents`` with all columns, one row of every component: the one with the smallest doc_id, null ids last.

    Rows are compared by their own texts, so repeated rows are copies of each other.
    """
    rows = numbered(documents, "copy_rows")
    groups = near_copies(rows.select(F.col("row").alias("doc_id"), "document.text"), like)
    placed = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "document.doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = placed.groupBy("component_id").agg(first.alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("document.*")
