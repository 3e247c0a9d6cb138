"""Token files: texts as token ids in Parquet, laid out so that readers touch only what they ask for."""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeprivacy.llm.token_arrays import PieceMemory, expanded, stretches, strings
from routeprivacy.sources.tables import work_folder

TOKENIZER = "word_bpe_49k.json"
END = 1
# Letters whose normal form in lower case ends in a combining mark, which a following sign joins.
ENDS_IN_MARK = (
    r"\x{130}\x{958}-\x{95F}\x{9DC}-\x{9DF}\x{A33}\x{A36}\x{A59}-\x{A5B}\x{A5E}\x{B5C}-\x{B5D}\x{F43}\x{F4D}\x{F52}\x{F57}\x{F5C}\x{F69}"
    r"\x{FB1D}-\x{FB1F}\x{FB2A}-\x{FB4E}"
)
SIGN_AFTER_LETTER = rf"([^\P{{L}}{ENDS_IN_MARK}])([!-/:-@\[-`{{-~])"
# Words of letters before this one are prepared letter by letter.
LATIN_END = "\u0250"
SCHEMA = "doc_id long, part int, before long, n_tokens long, ids array<int>"
# Small pages and row groups let a reader skip to single documents; ids repeat, so a dictionary packs them.
LAYOUT = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#before": "false",
}


def _spelling(tokenizer) -> dict[int, str]:
    """Every letter before LATIN_END as the tokenizer prepares it, with a space wherever it parts one."""
    table = {}
    for letter in filter(str.isalpha, map(chr, range(ord(LATIN_END)))):
        normal = tokenizer.normalizer.normalize_str(letter) if tokenizer.normalizer else letter
        parts = tokenizer.pre_tokenizer.pre_tokenize_str(normal) if tokenizer.pre_tokenizer else [(normal, None)]
        table[ord(letter)] = " ".join(part for part, _ in parts)
    return table


@lru_cache(maxsize=2)
def _encoder(path: str) -> PieceMemory:
    """The tokenizer with its memory of pieces, kept by a worker process from task to task."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # a control string in a text is ordinary text
    closes = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
    closes[[rank for token, rank in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
    # What the merges see of each Latin letter: preparing words letter by letter costs less than as texts.
    merges, spelled = Tokenizer(tokenizer.model), _spelling(tokenizer)

    def encode(pieces: list[str]) -> list[bytes]:
        # Plain words can be encoded in one go, as exactly the last token of each closes a word.
        plain = [p for p in pieces if p.isalpha() and (p.isascii() or max(p) < LATIN_END)]
        words = " ".join(plain).translate(spelled).split()
        found = merges.encode_batch_fast([words], is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found[0].ids, dtype="<u4")
        ends = np.flatnonzero(closes[ids]) + 1
        out = {}
        if len(ends) == len(plain):
            flat, cuts = ids.tobytes(), [0, *(ends * 4).tolist()]
            out = dict(zip(plain, [flat[a:b] for a, b in pairwise(cuts)], strict=True))
        rest = [p for p in pieces if p not in out] if len(out) < len(pieces) else []
        for p, found in zip(rest, tokenizer.encode_batch_fast(rest, add_special_tokens=False), strict=True):
            out[p] = np.array(found.ids, dtype="<u4").tobytes()
        return list(map(out.__getitem__, pieces))

    return PieceMemory(encode)


def encode_texts(texts: pa.Array, memory: PieceMemory, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all rows, each closed by ``end``, and how many each row has.

    The tokenizer drops white space, and never joins what white space parts or a
    letter and the sign after it, unless the letter's normal form ends in a mark.
    So a text's ids are those of its pieces between such places in turn.
    """
    filled = texts.cast(pa.large_string()).fill_null("")
    split = pc.ascii_split_whitespace(pc.replace_substring_regex(filled, SIGN_AFTER_LETTER, r"\1 \2"))
    pieces = split.flatten().dictionary_encode()
    flat, lengths = memory.table([*strings(pieces.dictionary), ""])
    flat, lengths = np.append(flat, np.uint32(end)), lengths.copy()
    lengths[-1] = 1
    counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    picked = np.insert(pieces.indices.to_numpy(), np.cumsum(counts), len(lengths) - 1)
    ends = np.cumsum(lengths[picked])[np.cumsum(counts + 1) - 1]
    return expanded(flat, lengths, picked), np.diff(ends, prepend=0)


def write_tokens(documents: DataFrame, folder: str, tokenizer: str, end: int = END) -> None:
    """Write ``documents`` (doc_id, text) as token files in ascending doc_id order.

    Each file holds one range of ids; ``before`` is the number of ids ahead of a
    document in its file.  Null text counts as empty and still gets its end id.
    Repeated doc_ids stay, ordered by text; null doc_ids come first.  ``tokenizer`` is
    the path of a tokenizer file on every machine.
    """
    spark = documents.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = documents.agg(F.percentile_approx("doc_id", [k / n for k in range(1, n)] or [0.5], 10_000)).first()[0] or []
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    above = F.size(F.filter(F.lit(sorted(set(cuts))).cast("array<bigint>"), lambda c: c < F.col("doc_id")))
    part = F.when(F.col("doc_id").isNull(), 0).otherwise(above) if cuts else F.lit(0)
    ordered = texts.withColumn("part", part.cast("int")).repartitionById(n, "part").sortWithinPartitions("doc_id", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, before = _encoder(tokenizer), 0
        for batch in batches:
            for row, stop in stretches(batch.column("text")):
                rows = batch.slice(row, stop - row)
                ids, counts = encode_texts(rows.column("text"), memory, end)
                ends = np.cumsum(counts)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(ids.view(np.int32))
                )
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("part"), pa.array(before + ends - counts), pa.array(counts), lists],
                    ["doc_id", "part", "before", "n_tokens", "ids"],
                )
                before += int(ends[-1])

    ordered.mapInArrow(encode, SCHEMA).write.options(**LAYOUT).parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token files as (doc_id, start, n_tokens, ids); ``start`` counts the ids of all documents before.

    Filters on doc_id and the choice of columns reach the files: lengths and starts
    are read without the ids.
    """
    files = spark.read.schema(SCHEMA).parquet(folder)
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()  # one row per file
    starts, total = {}, 0
    for r in sorted(sizes, key=lambda r: r["part"]):
        starts[r["part"]] = total
        total += r["n"]
    table = F.lit([starts.get(k, 0) for k in range(max(starts, default=0) + 1)]).cast("array<bigint>")
    return files.select("doc_id", (F.get(table, F.col("part")) + F.col("before")).alias("start"), "n_tokens", "ids")


def token_checksums(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``documents`` as token files, read them back, and return place, length and checksum of each."""
    spark = documents.sparkSession
    folder = f"{work_folder(spark, 'token_files')}-{uuid.uuid4().hex}"
    write_tokens(documents, folder, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            data = memoryview(np.ascontiguousarray(lists.flatten().to_numpy(), dtype="<i4")).cast("B")
            ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)) * 4
            crc = [zlib.crc32(data[a:b]) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=False)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(crc, type=pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return read_tokens(spark, folder).mapInArrow(sums, "doc_id long, start long, n_tokens long, ids_crc32 long")
