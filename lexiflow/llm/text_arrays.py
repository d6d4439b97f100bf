"""Whole columns of text as byte arrays: slices of bounded size, words, and hashes of any byte range.

Tasks read Arrow batches; these helpers let them treat a few megabytes of text with one numpy call instead of
a Python step for each character or word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

# Byte classes: what separates words is ASCII white space; ASCII capitals fold to small letters.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)  # digits, ASCII letters and every byte of a non-ASCII character
for low, high in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    ALPHANUMERIC[low:high + 1] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows in slices of about `max_bytes` of UTF-8 text (one longer text is a slice of its own).

    Yields the rows, their bytes back to back, and the n + 1 offsets of the texts in them. NULL reads as empty.
    """
    few = (batch.slice(first, 256) for batch in batches for first in range(0, batch.num_rows, 256))
    for batch in few:  # what is copied below stays small, however large the batches are
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "").cast(pa.large_string())
        _, where, what = texts.buffers()
        offsets = np.frombuffer(where, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(what, np.uint8) if what is not None and what.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last
    pa.default_memory_pool().release_unused()


def free_name(name: str, columns: Iterable[str]) -> str:
    """`name`, with as many underscores after it as it takes to be none of `columns`."""
    taken = {column.lower() for column in columns}
    while name in taken:
        name += "_"
    return name


def word_bounds(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = NOT_SPACE
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of `kind` bytes, never across texts, and for each text the number of
    runs before it (n + 1 values)."""
    inside = kind[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[offsets] = False
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a fixed bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2^64."""
    global _powers
    if len(_powers[0]) < length:
        up = np.full(length, _BASE, np.uint64)
        down = np.full(length, pow(_BASE, -1, 2**64), np.uint64)
        up[0] = down[0] = 1
        _powers = np.cumprod(up), np.cumprod(down)
    return _powers


class RangeHashes:
    """64-bit hashes of any byte ranges of `data`, equal for equal bytes wherever they stand."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse = _power_tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=self.sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))

    def windows(self, length: int) -> np.ndarray:
        """Hash of the `length` bytes from each place on; unmixed, as good for equality."""
        count = max(0, len(self.sums) - length)
        return (self.sums[length:] - self.sums[:count]) * self.inverse[:count]


def word_runs(hashes: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of `width` words that stays in its text, and the index of its first word."""
    count = max(0, len(hashes) - width + 1)
    run = np.zeros(count, np.uint64)
    for place in range(width):
        run = run * np.uint64(0xD6E8FEB86659FD93) + hashes[place:place + count]
    text_end = np.repeat(firsts[1:], np.diff(firsts))[:count]
    at = np.flatnonzero(np.arange(count) + width <= text_end)
    return mix(run[at]), at
