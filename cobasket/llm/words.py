"""Words of whole Arrow text columns, found and hashed with numpy.

A word is a longest run of bytes other than space and the control characters
tab to carriage return.  Positions refer to the bytes of the column, so one
call handles all texts of a slice at once and no Python string is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15 | 1

_is_space = np.zeros(256, bool)
_is_space[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Bytes that part terms: ASCII other than digits and letters.
NOT_IN_TERMS = np.zeros(256, bool)
NOT_IN_TERMS[:128] = [not chr(b).isalnum() for b in range(128)]
_byte_values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_lower_bytes = np.arange(256, dtype=np.uint8)
_lower_bytes[65:91] += 32


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(MULTIPLIER, -1, 1 << 64)
    ups = np.full(size, MULTIPLIER, np.uint64)
    downs = np.full(size, inverse, np.uint64)
    ups[0] = downs[0] = 1
    return np.multiply.accumulate(ups), np.multiply.accumulate(downs)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the hash multiplier modulo 2**64, and their inverses."""
    ups, downs = _powers(1 << max(20, int(size).bit_length()))
    return ups[:size], downs[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    with np.errstate(over="ignore"):
        x = values.astype(np.uint64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hashes of ``values[start:end]`` for all ranges, from one prefix sum."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    ups, downs = powers(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * ups, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * downs[starts])


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each range of bytes."""
    return range_hashes(_byte_values[data], starts, ends)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """The hash of every window of ``width`` consecutive values."""
    starts = np.arange(max(0, len(values) - width + 1))
    return range_hashes(values, starts, starts + width)


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text; one longer text stays whole."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
    begin = 0
    while begin < batch.num_rows:
        before = sizes[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield batch.slice(begin, end - begin)
        begin = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text begins (one more entry than texts)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(bounds), np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


@dataclass
class Words:
    """Words of a text column: ``starts`` and ``ends`` in ``data``; text ``i`` has words ``first[i]:first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return byte_hashes(self.data, self.starts, self.ends)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def texts(self) -> np.ndarray:
        """The index of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def find_words(column: pa.Array, lower: bool = False, apart: np.ndarray = _is_space) -> Words:
    """The words of every text; ``lower`` turns A-Z into a-z first.  A null text has none.

    ``apart`` tells for each byte value whether it parts words.
    """
    data, bounds = text_bytes(column)
    if lower:
        data = _lower_bytes[data]
    inside = ~apart[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds))
