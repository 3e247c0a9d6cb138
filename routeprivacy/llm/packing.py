"""Packing: token sequences of one length, each mixed from all sources in the same proportions."""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeprivacy.llm.columns import saved, text_of
from routeprivacy.llm.token_arrays import stretches
from routeprivacy.llm.token_files import TOKENIZER, _encoder, encode_texts
from routeprivacy.sources.tables import bounded_broadcast

END = 2
LENGTH = 4096
# Sources with less than one such part of all text share a queue, so that no sequence is made of crumbs.
QUEUES = 64
# Bytes of text encoded at once; each takes several times its room in memory.
CHUNK = 4 << 20
# Sequences whose shares are worked out together.
SPAN = 256

PIECES = "sequence_id long, offset long, doc_id long, start long, length long, doc_tokens long, ids binary"
SEQUENCES = (
    "sequence_id long, ids binary, pieces array<struct<offset:long,doc_id:long,start:long,length:long,doc_tokens:long>>"
)


class Mixture:
    """What every queue gives to every sequence: deficit round-robin that can be entered at any sequence.

    In each sequence a queue is due its share of the tokens.  It gives whole tokens only and
    carries the deficit on; the queues after it share what is left in the same way.
    So what a queue has given before any sequence follows from the totals alone, and
    tasks carry deficits over partitions without waiting for each other.

    Without ``targets`` a queue's share is its part of all tokens.  With them, shares
    hold until a queue is empty, and the others then go on in their own proportions.
    """

    def __init__(self, totals: list[int], length: int = LENGTH, targets: list[float] | None = None) -> None:
        self.length = length
        self.phases = [totals] if targets is None else list(self._phases(totals, targets))
        total = sum(totals)
        self.full = total // length
        # The rest fills sequences of ever smaller powers of two, which need no padding.
        rest = [1 << k for k in reversed(range((total % length).bit_length())) if total % length >> k & 1]
        self.tail = np.cumsum([0, *rest]).astype(object)
        self.count = self.full + len(rest)
        self.span = lru_cache(maxsize=8)(self._span)

    @staticmethod
    def _phases(totals: list[int], targets: list[float]) -> Iterator[list[int]]:
        left = list(totals)
        while any(left):
            live = [k for k, n in enumerate(left) if n and targets[k]] or [k for k, n in enumerate(left) if n]
            weights = targets if targets[live[0]] else left
            first = min(live, key=lambda k: left[k] / weights[k])
            lasts = left[first] / weights[first]
            given = [min(n, round(weights[k] * lasts)) if k in live else 0 for k, n in enumerate(left)]
            given[first] = left[first]
            left = [n - g for n, g in zip(left, given, strict=True)]
            yield given

    def given(self, sequence: int | np.ndarray) -> np.ndarray:
        """Per sequence, how many tokens each queue has given to those before it."""
        at = np.atleast_1d(np.asarray(sequence, dtype=object))
        ahead = np.minimum(at, self.full) * self.length + self.tail[np.maximum(at - self.full, 0).astype(int)]
        out = np.zeros((len(at), len(self.phases[0]) if self.phases else 0), dtype=object)
        for phase in self.phases:
            due, left = np.minimum(ahead, sum(phase)), sum(phase)
            ahead = ahead - due
            for queue, amount in enumerate(phase):
                if amount:
                    share = due * amount // left
                    out[:, queue] += share
                    due, left = due - share, left - amount
        return out.astype(np.int64)

    def _span(self, number: int) -> np.ndarray:
        first = number * SPAN
        return self.given(np.arange(first, min(first + SPAN, self.count) + 1))

    def places(self, queue: int, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Pieces of documents that lie at ``starts`` in a queue: (document, start in the queue, length, sequence, offset)."""
        low, high = int(starts.min()), int((starts + sizes).max())
        spans = range(-(-self.count // SPAN))
        number = bisect_right(spans, low, key=lambda k: int(self.given(k * SPAN)[0, queue])) - 1
        while number < len(spans) and self.span(number)[0, queue] < high:
            given = self.span(number)
            edges, before = given[:, queue], np.diff(given[:, :queue], axis=0).sum(axis=1)
            docs = np.flatnonzero((starts < edges[-1]) & (starts + sizes > edges[0]))
            begin, end = np.maximum(starts[docs], edges[0]), np.minimum((starts + sizes)[docs], edges[-1])
            first, last = (np.searchsorted(edges, x, side="right") - 1 for x in (begin, end - 1))
            times = last - first + 1
            doc = np.repeat(np.arange(len(docs)), times)
            at = np.arange(len(doc)) - np.repeat(np.cumsum(times) - times, times) + first[doc]
            start = np.maximum(begin[doc], edges[at])
            length = np.minimum(end[doc], edges[at + 1]) - start
            some = length > 0
            made = (docs[doc], start, length, at + number * SPAN, before[at] + start - edges[at])
            yield tuple(column[some] for column in made)
            number += 1


def _queued_tokens(documents: DataFrame, queues: list[str], tokenizer: str, end: int) -> DataFrame:
    """Every document's ids, and how many ids of its queue lie ahead of it in its part of the table."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, ahead = _encoder(tokenizer), np.zeros(len(queues) + 1, dtype=np.int64)
        part = TaskContext.get().partitionId()
        for batch in batches:
            for row, stop in stretches(batch.column("text"), CHUNK):
                rows = batch.slice(row, stop - row)
                ids, counts = encode_texts(rows.column("text"), memory, end)
                queue, before = rows.column("queue").to_numpy(), np.zeros(len(counts), dtype=np.int64)
                for k in np.unique(queue):
                    own = counts[queue == k]
                    before[queue == k] = ahead[k] + np.cumsum(own) - own
                    ahead[k] += own.sum()
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(ids.view(np.int32))
                )
                columns = [rows.column("doc_id"), rows.column("queue"), pa.array(np.full(len(counts), part, np.int32))]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(before), pa.array(counts), lists], ["doc_id", "queue", "part", "before", "n_tokens", "ids"]
                )

    queue = F.array_position(F.lit(queues).cast("array<string>"), _source_name()).cast("int")
    listed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), queue.alias("queue"), "text")
    return listed.mapInArrow(encode, "doc_id long, queue int, part int, before long, n_tokens long, ids array<int>")


def _source_name() -> Column:
    """The source, told apart from null even where it is empty."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _large_sources(documents: DataFrame) -> list[str]:
    """Sources with a QUEUES-th of all text or more, at most QUEUES of them."""
    sizes = documents.groupBy(_source_name().alias("name")).agg(F.sum(F.octet_length(text_of("text")) + 1).alias("n"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    return [r["name"] for r in sizes.where(F.col("n") * QUEUES >= total).orderBy("name").collect()]


def packed_sequences(
    documents: DataFrame,
    length: int = LENGTH,
    targets: dict[str, float] | None = None,
    tokenizer: str | None = None,
    end: int = END,
) -> DataFrame:
    """All ``documents`` (doc_id, source, text) as sequences of ``length`` token ids, a power of two.

    ``ids`` holds a sequence as little-endian 32-bit integers, as training jobs read them.

    Every sequence holds the sources in the same proportions: those of the whole table, or
    ``targets`` by source, at most QUEUES of them; sources that it does not name share what it
    leaves of 1.  Documents are closed by ``end`` and cut wherever a sequence is full,
    and ``pieces`` tells which part of which document lies where.  No id is left out or
    repeated, and nothing is padded: what is left in the end makes sequences of smaller powers
    of two.

    Null text counts as empty and has its end id only.  Null sources are a source of their
    own.  Repeated rows and null doc_ids are packed like any other.  An empty table gives no
    rows.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    if targets is None:
        queues, shares = _large_sources(documents), None
    else:
        rest = 1 - sum(targets.values())
        if len(targets) > QUEUES or min(targets.values(), default=1) <= 0 or rest < -1e-9:
            raise ValueError(f"targets must be positive shares of at most {QUEUES} sources, together at most 1")
        queues, shares = [f"={name}" for name in targets], [max(rest, 0.0), *targets.values()]
    tokens = saved(_queued_tokens(documents, queues, path, end), "queued_tokens")
    parts = tokens.groupBy("queue", "part").agg(F.sum("n_tokens").alias("n"))
    before = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = saved(parts.select("queue", "part", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")), "queue_starts")
    sums = {r["queue"]: r["n"] for r in starts.groupBy("queue").agg(F.sum("n").alias("n")).collect()}
    totals = [sums.get(k, 0) for k in range(len(queues) + 1)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixture = Mixture(totals, length, shares)
        for batch in batches:
            queue, start, size = (batch.column(c).to_numpy() for c in ("queue", "start", "n_tokens"))
            made = []
            for k in np.unique(queue):
                rows = np.flatnonzero(queue == k)
                # Rows of one part of the table lie end to end in their queue.
                for run in np.split(rows, np.flatnonzero(start[rows][1:] != (start + size)[rows][:-1]) + 1):
                    made += [(run[doc], *rest) for doc, *rest in mixture.places(int(k), start[run], size[run])]
            if made:
                doc, at, n, sequence, offset = (np.concatenate(c) for c in zip(*made, strict=True))
                order = np.lexsort((at, doc))
                doc, at, n, sequence, offset = (c[order] for c in (doc, at, n, sequence, offset))
                # The pieces of each document follow each other, so its ids are cut where they lie.
                ids = _binary(batch.column("ids").flatten().to_numpy(), n)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(sequence), pa.array(offset), batch.column("doc_id").take(pa.array(doc)),
                        pa.array(at - start[doc]), pa.array(n), pa.array(size[doc]), ids,
                    ],
                    [part.split()[0] for part in PIECES.split(", ")],
                )

    placed = tokens.join(bounded_broadcast(starts.drop("n")), ["queue", "part"]).select(
        "doc_id", "queue", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids"
    )
    pieces = placed.mapInArrow(cut, PIECES)
    return pieces.repartition("sequence_id").sortWithinPartitions("sequence_id", "offset").mapInArrow(_join_pieces, SEQUENCES)


def _binary(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Consecutive runs of ``ids`` as the bytes of 32-bit integers."""
    ends = np.concatenate([[0], np.cumsum(counts) * 4]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(ids, "<i4"))])


def _join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole sequences from pieces in order; the last sequence of a batch waits for the next one."""

    def joined(pieces: pa.RecordBatch) -> pa.RecordBatch:
        sequence, length = (pieces.column(c).to_numpy() for c in ("sequence_id", "length"))
        first = np.flatnonzero(np.diff(sequence, prepend=-1))
        rows = pa.array(np.append(first, len(sequence)).astype(np.int32))
        _, bounds, data = pieces.column("ids").buffers()
        begin = np.frombuffer(bounds, dtype=np.int32)[pieces.column("ids").offset]
        flat = np.frombuffer(data, dtype=np.uint8)[begin : begin + 4 * length.sum()].view("<i4")
        names = ["offset", "doc_id", "start", "length", "doc_tokens"]
        told = pa.StructArray.from_arrays([pieces.column(c) for c in names], names)
        ids = _binary(flat, np.add.reduceat(length, first))
        return pa.RecordBatch.from_arrays(
            [pa.array(sequence[first]), ids, pa.ListArray.from_arrays(rows, told)], ["sequence_id", "ids", "pieces"]
        )

    waiting = None
    for batch in batches:
        if waiting is not None:
            batch = pa.concat_batches([waiting, batch])
        if not batch.num_rows:
            continue
        sequence = batch.column("sequence_id").to_numpy()
        last = int(np.searchsorted(sequence, sequence[-1]))
        if last:
            yield joined(batch.slice(0, last))
        waiting = batch.slice(last)
    if waiting is not None:
        yield joined(waiting)


def piece_checksums(sequences: DataFrame) -> DataFrame:
    """One row per piece of ``sequences``, with the checksum of its ids as they lie in the sequence."""

    def told(piece: Column) -> Column:
        ids = F.substring("ids", (4 * piece["offset"] + 1).cast("int"), (4 * piece["length"]).cast("int"))
        fields = [piece[c].alias(c) for c in ("doc_id", "start", "length", "doc_tokens", "offset")]
        return F.struct(*fields, F.crc32(ids).alias("ids_crc32"))

    return sequences.select("sequence_id", F.inline(F.transform("pieces", told))).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
