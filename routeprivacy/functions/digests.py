"""MD5 digests of many short texts at once, for draws that depend on nothing but a key.

Spark's ``md5`` takes one text at a time, which is too slow for dozens of draws per
row.  Here numpy takes each step of the digest for a whole batch of texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_TURNS = np.repeat([[7, 12, 17, 22], [5, 9, 14, 20], [4, 11, 16, 23], [6, 10, 15, 21]], 4, axis=0).reshape(4, 4, 4)[:, 0]
_STEPS = [
    (np.uint32(int(abs(math.sin(i + 1)) * 2**32)), np.uint32(_TURNS[i // 16, i % 4]), (i, 5 * i + 1, 3 * i + 5, 7 * i)[i // 16] % 16)
    for i in range(64)
]
_START = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)
# Texts taken together: enough to outweigh the cost of a numpy call, few enough to stay in a core's cache.
_TOGETHER = 4096


def _block(state: list[np.ndarray], words: np.ndarray) -> list[np.ndarray]:
    """The digests' ``state`` after 16 more ``words`` of every text."""
    a, b, c, d = (x.copy() for x in state)
    f, g = np.empty_like(a), np.empty_like(a)
    for i, (add, turn, word) in enumerate(_STEPS):
        if i < 16:
            np.bitwise_xor(c, d, out=f)
            np.bitwise_and(f, b, out=f)
            np.bitwise_xor(f, d, out=f)
        elif i < 32:
            np.bitwise_xor(b, c, out=f)
            np.bitwise_and(f, d, out=f)
            np.bitwise_xor(f, c, out=f)
        elif i < 48:
            np.bitwise_xor(b, c, out=f)
            np.bitwise_xor(f, d, out=f)
        else:
            np.bitwise_not(d, out=f)
            np.bitwise_or(f, b, out=f)
            np.bitwise_xor(f, c, out=f)
        f += a
        f += add
        f += words[word]
        np.left_shift(f, turn, out=g)
        np.right_shift(f, np.uint32(32) - turn, out=f)
        f |= g
        f += b
        # The array of a is free for the next step's f.
        a, d, c, b, f = d, c, b, f, a
    return [x + y for x, y in zip(state, (a, b, c, d), strict=True)]


def digests(texts: np.ndarray) -> np.ndarray:
    """First 15 hex digits of the MD5 digest of every row of ``texts`` (bytes, all rows equally long), as one number."""
    rows, length = texts.shape
    blocks = (length + 8) // 64 + 1
    out = np.empty(rows, dtype=np.int64)
    for at in range(0, rows, _TOGETHER):
        part = texts[at : at + _TOGETHER]
        padded = np.zeros((len(part), blocks * 64), dtype=np.uint8)
        padded[:, :length] = part
        padded[:, length] = 0x80
        padded[:, -8:] = np.frombuffer((8 * length).to_bytes(8, "little"), dtype=np.uint8)
        words = np.ascontiguousarray(padded.view("<u4").T)
        state = [np.full(len(part), x, dtype=np.uint32) for x in _START]
        for k in range(blocks):
            state = _block(state, words[16 * k : 16 * k + 16])
        high, low = (x.astype("<u4").view(">u4").astype(np.uint64) for x in state[:2])
        out[at : at + _TOGETHER] = (high << np.uint64(32) | low) >> np.uint64(4)
    return out


def headed_digests(heads: list[str], texts: pa.Array) -> np.ndarray:
    """The digests (see :func:`digests`) of every text after each of ``heads``: one row per text, one column per head."""
    out = np.empty((len(texts), len(heads)), dtype=np.int64)
    for rows, tails in _equally_long(texts):
        for k, head in enumerate(heads):
            start = np.frombuffer(head.encode(), dtype=np.uint8)
            out[rows, k] = digests(np.hstack([np.broadcast_to(start, (len(rows), len(start))), tails]))
    return out


def _equally_long(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``texts`` that have the same number of bytes, and these bytes, one row per text."""
    texts = texts.cast(pa.large_binary())
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)
    lengths = np.diff(ends)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, data[ends[rows][:, None] + np.arange(length)]
