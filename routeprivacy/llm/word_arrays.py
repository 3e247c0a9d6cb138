"""Words of Arrow text columns as NumPy arrays of hashes, for functions that Spark runs on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; a single longer text is handled whole.
CHUNK = 1 << 20
BASE = 0x9E3779B97F4A7C15

SPACES = np.ones(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = False
PLAIN = np.zeros(256, dtype=bool)
PLAIN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))



def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


POWERS = _powers(BASE, 1 << 12)


def text_chunks(texts: pa.Array, limit: int = CHUNK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows as (first row, their UTF-8 bytes, row bounds in them); null is empty."""
    flat = texts.cast(pa.large_string()).fill_null("")
    if not len(flat):
        return
    _, bounds, data = flat.buffers()
    ends = np.frombuffer(bounds, dtype=np.int64)[flat.offset : flat.offset + len(flat) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(flat):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1)
        yield row, raw[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def word_bounds(data: np.ndarray, bounds: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and how many words each row has.  Words never cross rows."""
    inside = letters[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    before = np.empty(len(data), dtype=bool)
    before[:1] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.empty(len(data), dtype=bool)
    after[-1:] = False
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.diff(np.searchsorted(starts, bounds))


def word_hashes(
    data: np.ndarray, bounds: np.ndarray, letters: np.ndarray, stems: tuple[int, ...] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word with A to Z in lower case, and how many words each row has.

    With ``stems``, each word gives one hash more per entry: of its first so many bytes.
    """
    starts, ends, counts = word_bounds(data, bounds, letters)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), counts * (1 + len(stems))
    sizes = ends - starts
    stops = np.cumsum(sizes)
    begins = stops - sizes
    place = np.arange(stops[-1]) - np.repeat(begins, sizes)  # of every letter in its word
    values = BYTE_VALUES[LOWER[data[letters[data]]]] * POWERS[place % len(POWERS)]
    if sizes.max() > len(POWERS):
        rounds = place // len(POWERS)
        values *= _powers(pow(BASE, len(POWERS), 1 << 64), int(rounds.max()) + 1)[rounds]
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, out=total[1:])
    # A stem that is the whole word hashes to the same value, which changes nothing in a set.
    parts = np.stack([stops, *(np.minimum(stops, begins + n) for n in stems)], axis=1)
    return mixed(total[parts] - total[begins, None]).ravel(), counts * (1 + len(stems))


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and how many each row has; shorter rows make one of all they have."""
    ends = np.cumsum(counts)
    room = np.repeat(ends, counts) - np.arange(len(words))
    total = np.zeros(len(words), dtype=np.uint64)
    for k in range(size):
        part = np.zeros(len(words), dtype=np.uint64)
        part[: len(words) - k] = words[k:] * np.uint64(pow(BASE, 2 * k + 3, 1 << 64))
        total += np.where(room > k, part, np.uint64(k + 1))
    first = np.zeros(len(words), dtype=bool)
    first[(ends - counts)[counts > 0]] = True
    return mixed(total[(room >= size) | first]), np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
