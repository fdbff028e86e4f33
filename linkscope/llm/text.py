"""Vectorised text primitives over Arrow columns: words, their hashes, characters.

Texts arrive as UTF-8 bytes.  A block holds the texts of some neighbouring rows
laid end to end, so that NumPy handles many short texts at once while memory
stays bounded; one text longer than the limit makes a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def random_words(n: int, seed: int) -> np.ndarray:
    """The first ``n`` numbers of a fixed sequence of odd 64-bit integers."""
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(steps + np.uint64(seed)) | np.uint64(1)


BYTE_VALUES = random_words(256, 1)
PLACE_VALUES = random_words(4096, 2)


@dataclass
class Block:
    """Texts of rows ``first`` to ``first + rows``; text i is data[bounds[i]:bounds[i + 1]]."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a binary Arrow column into blocks; a null text counts as empty."""
    if len(column) == 0:
        return
    if column.null_count:
        column = column.fill_null(b"")
    width = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        yield Block(row, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row])
        row = end


def runs(member: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each longest run of true bytes that stays within one text."""
    before = np.empty_like(member)
    before[:1] = False
    before[1:] = member[:-1]
    inner = bounds[:-1][bounds[:-1] < len(member)]
    before[inner] = False
    starts = np.flatnonzero(member & ~before)
    after = np.empty_like(member)
    after[-1:] = False
    after[:-1] = member[1:]
    after[inner[inner > 0] - 1] = False
    return starts, np.flatnonzero(member & ~after) + 1


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each run; runs are in order and don't overlap."""
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    places = np.arange(int(lengths.sum()))
    own = places - np.repeat(firsts, lengths)
    inside = data[own + np.repeat(starts, lengths)]
    longest = int(lengths.max())
    values = PLACE_VALUES if longest <= len(PLACE_VALUES) else random_words(longest, 2)
    return mix(np.add.reduceat(BYTE_VALUES[inside] * values[own], firsts) + lengths.astype(np.uint64))


def row_of(places: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The text that each byte place lies in."""
    return np.searchsorted(bounds, places, "right") - 1


def counts_per_row(rows: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(rows, minlength=n).astype(np.int64)


def sliding(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` neighbouring words of one text, and its first word's index."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    whole = np.flatnonzero(rows[:n] == rows[size - 1 :])
    joined = np.zeros(n, np.uint64)
    for k, factor in enumerate(random_words(size, 3)):
        joined += hashes[k : k + n] * factor
    return mix(joined[whole]), whole
