"""Words of whole texts as 64-bit numbers, computed column-wise on Arrow batches.

A word is a maximal run of characters other than the ASCII white space characters
(space and U+0009 to U+000D).  Operators on word sequences compare runs of words, so
each word becomes one 64-bit number and each run of ``k`` words another; equal runs
always agree, and two different ones agree with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space inside texts: the regular expression and its complement, for SQL expressions.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection on 64-bit numbers)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: One random-looking number per byte value, as written and with A-Z read as a-z.
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWERED = _BYTES.copy()
_LOWERED[65:91] = _BYTES[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_slices(column: pa.Array, most_bytes: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``most_bytes`` of text each (a longer text stands alone)."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(column), 0)))
    row, n = 0, len(column)
    while row < n:
        done = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, done + most_bytes, side="right")))
        yield row, stop
        row = stop


def word_bounds(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(data, starts, ends, first)``: the texts' bytes, each word's byte range in them and,
    per text and one past the last, the number of its first word.  NULL texts hold no words."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    cuts = offsets[1:-1]
    starts[cuts] |= inside[cuts]
    ends = np.zeros(len(data) + 1, dtype=bool)
    ends[1:] = inside[:-1] & ~inside[1:]
    ends[cuts[cuts > 0]] |= inside[cuts[cuts > 0] - 1]
    at, to = np.flatnonzero(starts), np.flatnonzero(ends)
    return data, at, to, np.searchsorted(at, offsets)


def word_numbers(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """``(numbers, first)``: a number per word of all texts, and per text (and one past the
    last) the position of its first word.  ``lower`` reads A-Z as a-z."""
    data, at, to, first = word_bounds(column)
    if not len(at):
        return np.zeros(0, np.uint64), first
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWERED if lower else _BYTES)[data] * _powers(_BASE, len(data)), out=sums[1:])
    back = _powers(pow(_BASE, -1, 1 << 64), len(data))
    return mix((sums[to] - sums[at]) * back[at] + (to - at).astype(np.uint64)), first


def run_numbers(numbers: np.ndarray, k: int) -> np.ndarray:
    """A number for every run of ``k`` consecutive entries (runs may cross texts; callers
    keep those that start at least ``k`` entries before their text's end)."""
    n = len(numbers) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i, factor in enumerate(mix(np.arange(1, k + 1, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)):
        total += numbers[i : i + n] * factor
    return mix(total)
