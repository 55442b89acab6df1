"""Whole texts as byte arrays inside Arrow tasks.

Operators that look at every word or byte of a corpus read the UTF-8 bytes of
an Arrow string column as one numpy array, a bounded slice of rows at a time,
and fingerprint any span of it in constant time: with ``C`` the running sum of
``value(byte) * BASE**position`` (modulo 2**64), a span's fingerprint is
``(C[end] - C[start]) * BASE**-start``, mixed so that every bit counts.
Fingerprints depend only on the span's bytes, so tasks agree on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
#: ASCII capitals share the value of their small letters.
FOLDED_BYTE_VALUES = BYTE_VALUES.copy()
FOLDED_BYTE_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]

_codes = np.arange(256)
#: Words of everything but ASCII white space.
SPACED = ~((_codes == 0x20) | ((_codes >= 0x09) & (_codes <= 0x0D)))
#: Words of ASCII letters and digits and of all other alphabets.
ALPHANUMERIC = (((_codes >= 0x30) & (_codes <= 0x39)) | ((_codes >= 0x41) & (_codes <= 0x5A))
                | ((_codes >= 0x61) & (_codes <= 0x7A)) | (_codes >= 0x80))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, BASE, np.uint64), np.full(n, BASE_INVERSE, np.uint64)
    up[:1] = down[:1] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class Fingerprints:
    """Fingerprints of any spans of one byte array."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        size = SLICE_BYTES
        while size < len(data) + 1:
            size *= 2
        up, self._down = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[:len(data)], dtype=np.uint64, out=self._sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start]
                   + (end - start).astype(np.uint64))


class TextSlice:
    """Some consecutive rows: their bytes, and where each row starts."""

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray):
        self.first, self.data, self.offsets = first, data, offsets
        self.rows = len(offsets) - 1

    def words(self, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end) of every word, and the index of each row's first word."""
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = word_bytes[self.data]
        starts = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        cut = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        starts[cut] = inside[cut + 1]
        ends[cut - 1] = inside[cut]
        start = np.flatnonzero(starts)
        return start, np.flatnonzero(ends) + 1, np.searchsorted(start, self.offsets)


def slices(texts: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Split a string column into runs of whole rows of at most ``max_bytes``
    (one row at least).  A null text is an empty one."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type)
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    bytes_ = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        own = offsets[row:last + 1]
        yield TextSlice(row, bytes_[own[0]:own[-1]], own - own[0])
        row = last


def signed(h: np.ndarray) -> np.ndarray:
    """Fingerprints as Spark's signed BIGINT."""
    return h.view(np.int64)
