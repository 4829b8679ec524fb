"""Texts as byte arrays: word bounds, rolling hashes and sliding minima with numpy.

Tasks get texts as Arrow string columns.  These helpers work on the bytes of many
texts at once, so no Python code runs per word.  Memory is about 60 bytes per byte of
a slice (see ``slices``), or of the longest text where that is longer than a slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASES[0]))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def _power_table(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64; sizes are rounded up so that few tables are made."""
    return _powers(base % 2**64, 1 << max(16, int(size).bit_length()))[:size]


class RollingHash:
    """Hashes of any stretches of one sequence of 64-bit symbols, each in constant time."""

    def __init__(self, symbols: np.ndarray, salt: int = 0):
        base = _BASES[salt] | 1
        self._inverse = _power_table(pow(base, -1, 2**64), len(symbols) + 1)
        self._sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
        np.cumsum(symbols * _power_table(base, len(symbols) + 1)[:-1], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, bounds) of runs of texts; a run holds ``most`` bytes or one longer text.

    Text i of a run is ``bytes[bounds[i]:bounds[i + 1]]``.  Nulls count as empty texts.
    """
    if len(texts) == 0:
        return
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, side="right")) - 1)
        yield first, raw[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def token_bounds(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal stretches where ``inside`` holds, and the first one of each text."""
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    filled = bounds[:-1] < bounds[1:]
    edge = bounds[:-1][filled]
    starts[edge] = inside[edge]
    edge = bounds[1:][filled] - 1
    ends[edge] = inside[edge]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (stretches without ASCII white space), and each text's first word."""
    return token_bounds(data, bounds, ~_SPACE[data])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return RollingHash(_BYTE[data]).of(starts, ends)


def byte_symbols(data: np.ndarray) -> np.ndarray:
    return _BYTE[data]


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` values, the position of its smallest (leftmost of equals)."""
    packed = (values & ~np.uint64(0xFFFFFFFF)) | np.arange(len(values), dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        packed = np.minimum(packed[:-span], packed[span:])
        span *= 2
    rest = width - span
    if rest:
        packed = np.minimum(packed[:-rest], packed[rest:])
    return (packed & np.uint64(0xFFFFFFFF)).astype(np.int64)


def covered(first: np.ndarray, spans: pa.ListArray) -> np.ndarray:
    """Which symbols lie in the spans of their text; span ends are exclusive."""
    lists = spans.fill_null([]) if spans.null_count else spans
    bounds = lists.offsets.to_numpy()
    pairs = lists.values.slice(bounds[0], bounds[-1] - bounds[0])
    shift = np.repeat(first[:-1], np.diff(bounds))
    change = np.zeros(first[-1] + 1, dtype=np.int32)
    np.add.at(change, pairs.field("start").to_numpy() + shift, 1)
    np.add.at(change, pairs.field("end").to_numpy() + shift, -1)
    return np.cumsum(change[:-1]) > 0


def select_bytes(data: np.ndarray, bounds: np.ndarray, keep: np.ndarray) -> pa.LargeBinaryArray:
    """Each text without the bytes outside ``keep``."""
    sums = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(keep, out=sums[1:])
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(sums[bounds]), pa.py_buffer(data[keep])]
    )
