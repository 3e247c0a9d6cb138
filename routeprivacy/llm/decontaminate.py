"""Benchmark decontamination: where documents repeat word windows of benchmark items."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeprivacy.llm.columns import PLAIN_GAP, ascii_lower, bind, numbered, saved, text_of, words

WINDOW = 13
# Words in a shingle; items with fewer words use all they have.
SHINGLE = 3
# The bit table that tells shingles worth a look: bits per shingle of the benchmark at least, least size in longs, bits set for each.
FILTER_BITS, FILTER_WORDS = 16, 4096
PROBES = 3


def _shingle(ws: Column, i: Column, width: int) -> Column:
    return F.xxhash64(*(F.get(ws, i + k) for k in range(width)))


def _folded(text: Column) -> Column:
    """``text`` in lower case, every letter by itself.

    That never tells apart what lower case of A to Z alone joins, so it can pick places
    that are then compared exactly, and it is faster.  Sigma is the one letter whose lower
    case depends on its neighbours, so it is replaced before.
    """
    return F.lower(F.replace(text, F.lit("\u03a3"), F.lit("\u03c3")))


def _address(shingle: Column, probe: int, size: int) -> tuple[Column, Column]:
    """Which of the ``size`` longs of a bit table a shingle falls in, and which bit there."""
    part = F.shiftrightunsigned(shingle, 18 * probe)
    return F.shiftrightunsigned(part, 6).bitwiseAND(F.lit(size - 1)).cast("int"), part.bitwiseAND(F.lit(63)).cast("int")


@dataclass(frozen=True)
class _Filter:
    """Bit tables of known shingles, one per shingle width, as columns with one value for all rows."""

    tables: dict[int, Column]
    size: int

    def beside(self, texts: DataFrame, ws: Column) -> DataFrame:
        """``texts`` with a column ``read`` for :meth:`marked`: the words of each text beside the tables."""
        names = {k: f"width_{k}" for k in sorted(self.tables)}
        held = texts.withColumns({name: self.tables[k] for k, name in names.items()})
        return held.withColumn("read", F.struct(ws.alias("ws"), *names.values())).drop(*names.values())

    def marked(self, read: Column) -> Column:
        """Positions and shingles of a document's words that may be known."""
        ws = read["ws"]

        def of_width(width: int) -> Column:
            def known(i: Column, probe: int) -> Column:
                word, bit = _address(_shingle(ws, i, width), probe, self.size)
                return F.getbit(F.get(read[f"width_{width}"], word), bit) == 1

            def mark(i: Column) -> Column:
                return F.struct(i.alias("at"), F.lit(width).alias("width"), _shingle(ws, i, width).alias("shingle"))

            places = F.filter(F.transform(ws, lambda _, i: i), lambda i: reduce(Column.__and__, [known(i, p) for p in range(PROBES)]))
            return F.transform(places, mark)

        return F.concat(*map(of_width, sorted(self.tables)))


def _filter_of(shingles: DataFrame) -> _Filter:
    """A filter for ``shingles`` (width, shingle), with two bytes or a little more for each of them."""
    counts = {r["width"]: r["count"] for r in shingles.groupBy("width").count().collect()}
    size = max(FILTER_WORDS, 1 << (max(counts.values(), default=0) * FILTER_BITS // 64).bit_length())
    bits = F.array(
        *(F.struct(*(x.alias(n) for x, n in zip(_address(F.col("shingle"), p, size), "wb"))) for p in range(PROBES))
    )
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at.b"))
    longs = saved(
        shingles.select("width", F.explode(bits).alias("at")).groupBy("width", "at.w").agg(F.bit_or(bit).alias("value")),
        "shingle_filter",
    )

    def table(width: int) -> Column:
        every = shingles.sparkSession.range(size).join(longs.where(F.col("width") == width), F.col("id") == F.col("w"), "left")
        listed = F.sort_array(F.collect_list(F.struct("id", F.coalesce("value", F.lit(0).cast("long")).alias("value"))))
        return every.agg(listed["value"]).scalar()

    return _Filter({width: table(width) for width in counts}, size)


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every window of every item (item_id, text): item_id, the window's words and its shingles by offset."""
    listed = benchmark.select("item_id", words(ascii_lower(text_of("text")), PLAIN_GAP).alias("ws")).where("size(ws) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("ws") - window + 1, F.lit(1)))
    windows = listed.select("item_id", "ws", F.explode(starts).alias("start")).select(
        "item_id", F.slice("ws", F.col("start"), F.lit(window)).alias("window")
    )
    width = F.least(F.size("window"), F.lit(SHINGLE))
    plain = F.transform("window", _folded)

    def shingles(ws: Column) -> Column:
        def of_width(k: int) -> Column:
            starts = F.slice(F.transform(ws, lambda _, i: i), F.lit(1), F.greatest(F.size(ws) - k + 1, F.lit(0)))
            return F.transform(starts, lambda i: F.struct(i.alias("offset"), _shingle(ws, i, k).alias("shingle")))

        width = F.least(F.size(ws), F.lit(SHINGLE))
        return F.coalesce(*(F.when(width == k, of_width(k)) for k in range(1, SHINGLE + 1)))

    return windows.select("item_id", "window", width.alias("width"), bind(plain, shingles).alias("shingles"))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per doc_id: n_words, ``places`` (start and length of every repeated window) and ``items`` found.

    Every window needs its rarest shingle, counted over all documents, in any text
    that repeats it; only places with such a shingle are checked, word by word and
    within the text's ends.  Words are compared with A to Z in lower case.

    Null text has no words.  Items without words take part in nothing; repeated
    items count once per item_id.  Rows that share a doc_id are taken together as
    one document whose places and items are the union and whose n_words is the
    largest.  An empty benchmark gives no hits; empty documents give no rows.
    """
    texts = documents.select("doc_id", text_of("text").alias("text"))
    fast = words(_folded(F.col("text")), PLAIN_GAP)
    windows = saved(benchmark_windows(benchmark, window), "benchmark_windows")
    listed = windows.select("window", "width", F.explode("shingles").alias("s")).select(
        "window", "width", "s.offset", "s.shingle"
    )
    wide = _filter_of(listed.select("width", "shingle").distinct())
    if not wide.tables:
        return texts.groupBy("doc_id").agg(
            F.max(F.size(fast)).cast("long").alias("n_words"),
            F.array().cast("array<struct<start:int,length:int>>").alias("places"),
            F.array().cast("array<string>").alias("items"),
        )
    seen = wide.beside(texts, fast).select(F.explode(bind(F.col("read"), wide.marked)).alias("m"))
    counts = seen.groupBy("m.width", "m.shingle").agg(F.count("*").alias("n"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "shingle"))
    needed = saved(
        listed.join(counts, ["width", "shingle"], "left")
        .groupBy("window", "width")
        .agg(rarest.alias("r"))
        .select("window", "width", "r.offset", "r.shingle"),
        "benchmark_prefixes",
    )
    narrow = _filter_of(needed.select("width", "shingle").distinct())
    longest = windows.agg(F.max(F.size("window"))).first()[0]

    def around(marks: Column) -> Column:
        """The exact words near each mark; the text is only cut again where there is a mark."""
        exact = words(ascii_lower(F.col("text")), PLAIN_GAP)

        def near(ws: Column) -> Column:
            return F.transform(
                marks,
                lambda m: F.struct(
                    m["at"],
                    m["width"],
                    m["shingle"],
                    F.least(m["at"], F.lit(longest)).alias("before"),
                    F.slice(ws, F.greatest(m["at"] - longest, F.lit(0)) + 1, F.lit(2 * longest)).alias("near"),
                ),
            )

        return F.when(F.size(marks) > 0, bind(exact, near))

    read = narrow.beside(texts, fast).select(
        "doc_id",
        bind(
            F.col("read"),
            lambda read: F.struct(
                F.size(read["ws"]).cast("long").alias("n"), bind(narrow.marked(read), around).alias("marks")
            ),
        ).alias("d"),
    )
    marks = read.select("doc_id", F.col("d.n").alias("n_words"), F.explode_outer("d.marks").alias("m")).select(
        "doc_id", "n_words", "m.*"
    )
    by_item = windows.select("item_id", "window").join(needed, "window")
    offset = F.col("before") - F.col("offset")
    found = (offset >= 0) & (F.slice("near", F.greatest(offset, F.lit(0)) + 1, F.size("window")) == F.col("window"))
    joined = marks.join(
        by_item.select(F.col("width").alias("of_width"), F.col("shingle").alias("of"), "offset", "window", "item_id"),
        (F.col("width") == F.col("of_width")) & (F.col("shingle") == F.col("of")) & found,
        "left",
    )
    place = F.struct((F.col("at") - F.col("offset")).alias("start"), F.size("window").alias("length"))
    return joined.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.sort_array(F.collect_set(F.when(F.col("window").isNotNull(), place))).alias("places"),
        F.sort_array(F.collect_set(F.when(F.col("window").isNotNull(), F.col("item_id").cast("string")))).alias("items"),
    )


def covered(places: Column) -> Column:
    """How many words the sorted (start, length) ``places`` cover together."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def add(so_far: Column, p: Column) -> Column:
        end = F.greatest(so_far["end"], p["start"] + p["length"])
        return F.struct(end.alias("end"), (so_far["n"] + end - F.greatest(so_far["end"], p["start"])).alias("n"))

    return F.aggregate(places, start, add, lambda x: x["n"])


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document, the words that repeat benchmark windows, and whether they are a twentieth of it or more."""
    hits = benchmark_hits(documents, benchmark).withColumn("n_hit", covered(F.col("places")))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` with all columns, without the contaminated ones; every row is judged by its own text."""
    rows = numbered(documents, "benchmark_readers")
    hits = contamination(rows.select(F.col("row").alias("doc_id"), "document.text"), benchmark)
    bad = hits.where("contaminated").select(F.col("doc_id").alias("row"))
    return rows.join(bad, "row", "left_anti").select("document.*")
