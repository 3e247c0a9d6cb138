"""Byte-pair encoding by prefixes: every prefix of a text has exactly one last token."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from routeprivacy.llm.token_arrays import PieceMemory, expanded, stretches, strings

RANKS = "byte_bpe_50k.tiktoken"
# The split pattern published with the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# Bytes of text encoded at once: distinct pieces take several times their room in memory.
CHUNK = 1 << 20
# Pieces that a worker process remembers; it keeps them while it does other work.
PIECES = 100_000


class PrefixEncoder:
    """Byte-pair encoding with a table of last tokens instead of merges.

    Cutting the last token off an encoding leaves the encoding of the shorter
    prefix.  So the last token of a prefix is the one vocabulary entry that ends
    there and stands after the last token of what it leaves, and a table of last
    tokens is extended byte by byte without touching what it holds.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.stands = lru_cache(maxsize=50_000)(self._stands)
        # The lengths of tokens that begin with three given bytes; no others are looked up.
        lengths: dict[bytes, set[int]] = {}
        for token in ranks:
            if len(token) > 2:
                lengths.setdefault(token[:3], set()).add(len(token))
        self.lengths = {start: sorted(found, reverse=True) for start, found in lengths.items()}
        self.shorter = {rank: self._longest(token[:-1], 0) for token, rank in ranks.items()}

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens that the last merge of ``token`` joins; None for a single byte."""
        if token not in self.halves:
            parts = self.merged(self.tokens[token], token)
            self.halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.halves[token]

    def alone(self, token: int) -> bool:
        """Whether merging the token's bytes gives back the token."""
        return len(self.tokens[token]) == 1 or self._halves(token) is not None

    def _stands(self, before: int, token: int) -> bool:
        """Whether merging both tokens' bytes gives back just these two tokens.

        Their merges are undone, the latest first.  They stand unless, at some
        point, joining across their border would have come before the merge undone.
        """
        left, right, undone = before, token, len(self.ranks)
        while True:
            across = self.ranks.get(self.tokens[left] + self.tokens[right])
            if across is not None and across < undone:
                return False
            if (parts := self._halves(right)) and (right >= left or not self._halves(left)):
                # Of equal merges the one further left comes first.
                right, undone = parts[0], right + 1
            elif parts := self._halves(left):
                left, undone = parts[1], left
            else:
                return True

    def merged(self, text: bytes, below: int | None = None) -> list[bytes]:
        """Encoding by its definition: join the neighbours of lowest rank until none ``below`` a rank can be joined."""
        below = len(self.ranks) if below is None else below
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            options = [(self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
            rank, i = min(options)
            if rank >= below:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def extend(self, text: bytes, last: list[int]) -> list[int]:
        """Complete ``last``, the last tokens of the first prefixes of ``text``, for all prefixes."""
        for end in range(len(last) + 1, len(text) + 1):
            for start in range(max(0, end - self.longest), end):
                token = self.ranks.get(text[start:end])
                if token is not None and (self.stands(last[start - 1], token) if start else self.alone(token)):
                    last.append(token)
                    break
            else:
                raise ValueError("the vocabulary lacks single bytes of this text")
        return last

    def edit(self, text: bytes, last: list[int], start: int, stop: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replace ``text[start:stop]`` by ``new``; only last tokens near the edit are worked out again."""
        edited = text[:start] + new + text[stop:]
        shift, fresh, same = len(edited) - len(text), last[:start], 0
        while len(fresh) < len(edited):
            self.extend(edited[: len(fresh) + 1], fresh)
            old = len(fresh) - shift
            same = same + 1 if old > stop and fresh[-1] == last[old - 1] else 0
            if same >= self.longest:  # all that later tokens can look back to is as before
                return edited, fresh + last[old:]
        return edited, fresh

    def read(self, last: list[int]) -> list[int]:
        """The encoding that a table of last tokens holds."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[last[end - 1]])
        return ids[::-1]

    def _longest(self, text: bytes, start: int) -> int | None:
        """The longest token that ``text`` has at ``start``."""
        find = self.ranks.get
        for n in self.lengths.get(text[start : start + 3], ()):
            if (token := find(text[start : start + n])) is not None:
                return token
        token = find(text[start : start + 2])
        return find(text[start : start + 1]) if token is None else token

    def encode(self, piece: bytes) -> list[int]:
        """The encoding of ``piece``: the one row of tokens in which each stands after the one before.

        The longest token is tried first at every place, and a place from which no row
        reaches the end is never entered again, so the work grows with the length.
        """
        token = self.ranks.get(piece)
        if token is not None:
            return [token]
        ids, end, dead = [], 0, set()
        token = self._longest(piece, 0)
        while end < len(piece):
            if token is None:
                if not ids:
                    raise ValueError("the vocabulary lacks single bytes of this text")
                dead.add(end)
                last = ids.pop()
                end -= len(self.tokens[last])
                token = self.shorter[last]
                continue
            stop = end + len(self.tokens[token])
            if stop not in dead and (self.stands(ids[-1], token) if ids else self.alone(token)):
                ids.append(token)
                end = stop
                token = self._longest(piece, end)
            else:
                token = self.shorter[token]
        return ids


def load_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _memory(path: str) -> PieceMemory:
    """Encodes strings by the split pattern; a worker process keeps pieces from task to task."""
    split, encoder = regex.compile(SPLIT), PrefixEncoder(load_ranks(path))

    @lru_cache(maxsize=PIECES)
    def piece(text: str) -> bytes:
        return np.array(encoder.encode(text.encode()), dtype="<u4").tobytes()

    def encode(text: str) -> bytes:
        # A plain word, with or without the space before it, is one match.
        if text.isascii() and text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):
            return piece(text)
        return b"".join(map(piece, split.findall(text)))

    # Pieces are what recurs; the longer strings are only remembered for one stretch of text.
    return PieceMemory(lambda texts: list(map(encode, texts)), most=0)


def encode_texts(texts: pa.Array, memory: PieceMemory) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all rows, and how many each row has.

    A single space between two visible characters always begins a new match of the
    split pattern, so texts are cut there and every distinct cut is encoded once.
    Texts with other white space at a cut are encoded as a whole.
    """
    filled = texts.cast(pa.large_string()).fill_null("")
    split = pc.split_pattern(filled, " ")
    counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = split.flatten().dictionary_encode()
    names, picked = strings(cuts.dictionary), cuts.indices.to_numpy().astype(np.int64)
    odd = np.fromiter((not n or n[0].isspace() or n[-1].isspace() for n in names), bool, len(names))
    first = np.cumsum(counts) - counts
    inner = np.ones(len(picked), dtype=bool)
    inner[first] = False
    whole = np.add.reduceat(odd[picked], first) > 0 if len(first) else np.zeros(0, dtype=bool)
    # Entries: every cut with its space, then the first cut of regular texts, then texts taken whole.
    heads = [names[k] for k in picked[first[~whole]].tolist()]
    rest = filled.filter(pa.array(whole)).to_pylist()
    flat, lengths = memory.table([*(f" {n}" for n in names), *heads, *rest])
    entries = np.where(inner, picked, 0)
    entries[first[~whole]] = len(names) + np.arange(len(heads))
    entries[first[whole]] = len(names) + len(heads) + np.arange(len(rest))
    used = ~np.repeat(whole, counts) | ~inner
    entries, row = entries[used], np.repeat(np.arange(len(counts)), counts)[used]
    sizes = np.bincount(row, weights=lengths[entries], minlength=len(counts)).astype(np.int64)
    return expanded(flat, lengths, entries), sizes


def encode_documents(documents: DataFrame, ranks: str | None = None) -> DataFrame:
    """(doc_id, ids) for every row of ``documents`` (doc_id, text), in the ids of the rank file ``ranks``.

    Null text counts as empty and has no ids.  Repeated rows and null ids each give a
    row; an empty table gives none.  No control token is ever produced.
    """
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _memory(path)
        for batch in batches:
            for row, stop in stretches(batch.column("text"), CHUNK):
                rows = batch.slice(row, stop - row)
                ids, sizes = encode_texts(rows.column("text"), memory)
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), lists], ["doc_id", "ids"])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """``encoded`` (doc_id, ids) with the decoded bytes and digests of ids and bytes."""
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = [token for token, _ in sorted(load_ranks(path).items(), key=lambda x: x[1])]
        flat = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        for batch in batches:
            texts, counts = [], []
            for ids in batch.column("ids"):
                found = ids.values.to_numpy()
                texts.append(expanded(flat, lengths, found).tobytes())
                counts.append((len(found), hashlib.sha256(np.ascontiguousarray(found, dtype="<i4")).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([n for n, _ in counts], type=pa.int64()),
                    pa.array([h for _, h in counts], type=pa.string()),
                    pa.array([hashlib.sha256(t).hexdigest() for t in texts], type=pa.string()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = dict(encoded.dtypes)["doc_id"]
    return encoded.mapInArrow(decode, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def round_trip(documents: DataFrame, ranks: str | None = None) -> DataFrame:
    """Encode every text, decode the ids, and return the digests of both."""
    return decode_ids(encode_documents(documents, ranks), ranks)
