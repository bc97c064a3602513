"""Words and word hashes of Arrow text columns, computed for whole blocks at once.

A word is a run of bytes other than space and the controls 9 to 13. Hashes are
64-bit: equal words have equal hashes on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
_PRIME = 0x9E3779B97F4A7C15
_INVERSE = pow(_PRIME, -1, 1 << 64)

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, *range(9, 14)]] = True


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _byte_values(lower: bool) -> np.ndarray:
    values = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_PRIME))
    if lower:
        values[65:91] = values[97:123]
    return values


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2 ** 64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        filled = np.full(max(n, BLOCK_BYTES), base, dtype=np.uint64)
        filled[0] = 1
        have = _powers[base] = np.cumprod(filled, dtype=np.uint64)
    return have[:n]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offsets in them; null reads as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about BLOCK_BYTES of text, so memory stays bounded."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


@dataclass
class Words:
    """The words of a block: byte spans, hashes, and first word of each row (one more entry than rows)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Find and hash every word; ``lower`` treats A-Z as a-z."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(offsets), dtype=np.int64))
    inside = ~IS_SPACE[data]
    breaks = offsets[(offsets > 0) & (offsets < len(data))]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[breaks] = inside[breaks]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[breaks - 1] = inside[breaks - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_values(lower)[data] * powers(_PRIME, len(data)), out=sums[1:])
    hashes = mix64((sums[ends] - sums[starts]) * powers(_INVERSE, len(data))[starts])
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def spread(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """firsts[0], firsts[0] + 1, ... for counts[0] values, then the same for every further range."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(firsts - before, counts)


def shingles(found: Words, n: int, base: int = _PRIME) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words inside one row, and the index of each run's first word.

    Another odd ``base`` gives an independent hash of the same words.
    """
    total = len(found.hashes) - n + 1
    if total <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    value = np.zeros(total, dtype=np.uint64)
    for k in range(n):
        value = (value + found.hashes[k : k + total]) * np.uint64(base)
    last = np.repeat(found.first[1:], found.counts)[:total]
    starts = np.flatnonzero(np.arange(total) + n <= last)
    return mix64(value[starts]), starts
