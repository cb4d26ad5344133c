"""Whole texts as flat arrays of bytes and word hashes, for vectorised work inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; a longer text is handled alone.
SLICE_BYTES = 4 << 20
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
#: Lower case of the first code points (Latin, Greek, Cyrillic, Armenian), where it is a single one.
_LOWER = np.array([ord(chr(i).lower()) if len(chr(i).lower()) == 1 else i for i in range(0x590)], np.uint32)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTER = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _GOLDEN)
_FOLDED = _LETTER.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _LETTER[ord("a"):ord("z") + 1]
_powers: dict[str, np.ndarray] = {}


def _power(base: np.uint64, name: str, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    have = _powers.get(name)
    if have is None or len(have) < n:
        have = _powers[name] = np.concatenate(
            [np.ones(1, np.uint64), np.multiply.accumulate(np.full(max(n, SLICE_BYTES), base))])
    return have[:n]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end, and where each value begins (one more entry than values); NULL is empty."""
    column = pc.fill_null(column, "" if pa.types.is_string(column.type) else b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64) \
        if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``SLICE_BYTES`` of ``column``, or one row."""
    for batch in batches:
        ends = utf8(batch.column(column))[1][1:]
        at = 0
        while at < batch.num_rows:
            begun = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, begun + SLICE_BYTES, "right")))
            yield batch.slice(at, to - at)
            at = to


class Words(NamedTuple):
    """Words of several texts in order: 64-bit hash, first byte, end byte, and the text each belongs to."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray  # of each text, the position of its first word; one more entry than texts


def words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """Split texts at spaces and the control characters 0x09 to 0x0D; optionally treat A-Z as a-z.

    Different words share a hash with a probability of about 2**-60.
    """
    n = len(data)
    inside = ~_SPACE[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:n]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | cut[1:n]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _LETTER)[data] * _power(_BASE, "up", n), out=total[1:])
    back = _power(_INVERSE, "down", n)
    hashed = mix((total[end] - total[start]) * back[start]) if len(start) else np.zeros(0, np.uint64)
    first = np.searchsorted(start, offsets)
    return Words(hashed, start, end, np.repeat(np.arange(len(offsets) - 1), np.diff(first)), first)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each ``length`` consecutive values; the last ``length - 1`` positions have none."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power(_BASE, "up", len(hashes)), out=total[1:])
    return mix((total[length:] - total[:n]) * _power(_INVERSE, "down", n))


def letters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's code points end to end, lower-cased one by one, and where each value begins."""
    data, offsets = utf8(column)
    begins = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=begins[1:])
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    return np.where(points < len(_LOWER), _LOWER[np.minimum(points, len(_LOWER) - 1)], points), begins[offsets]
