"""Turning Arrow text columns into token ids by way of their distinct pieces."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text encoded at once, and how many pieces a worker remembers between stretches.
CHUNK = 6 << 20
REMEMBERED = 500_000


def stretches(texts: pa.Array, limit: int = CHUNK) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text; a longer text has a range of its own."""
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    row, done = 0, 0
    while row < len(sizes):
        stop = max(row + 1, int(np.searchsorted(sizes, done + limit, side="right")))
        yield row, stop
        row, done = stop, int(sizes[stop - 1])


def strings(texts: pa.Array) -> list[str]:
    """The entries of an array of texts; much faster than ``to_pylist`` for short ones."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def expanded(flat: np.ndarray, lengths: np.ndarray, picked: np.ndarray) -> np.ndarray:
    """The entries ``picked`` from a table of runs that lie end to end in ``flat``."""
    starts = np.cumsum(lengths) - lengths
    n = lengths[picked]
    ends = np.cumsum(n)
    return flat[np.repeat(starts[picked] - (ends - n), n) + np.arange(ends[-1] if len(ends) else 0)]


class PieceMemory:
    """Token ids of text pieces, each encoded once while it is remembered."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], most: int = REMEMBERED) -> None:
        self.encode, self.most = encode, most
        self.known: dict[str, bytes] = {}

    def table(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``pieces`` end to end, and how many each has."""
        if len(self.known) > self.most:
            self.known.clear()
        new = [p for p in pieces if p not in self.known]
        if new:
            self.known.update(zip(new, self.encode(new), strict=True))
        found = list(map(self.known.__getitem__, pieces))
        return np.frombuffer(b"".join(found), dtype="<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4
