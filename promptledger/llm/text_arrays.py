"""Words and rolling hashes of whole Arrow text columns, vectorised over many documents at once.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage return.
Hashes are 64-bit and depend only on content, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
RADIX = 0x9E3779B97F4A7C15
RADIX_INVERSE = pow(RADIX, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
IN_WORD = ~IS_SPACE
#: Letters and digits, with everything beyond ASCII.
IN_TERM = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Texts(NamedTuple):
    """Consecutive documents of a batch: their bytes end to end, and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of consecutive documents: byte range and hash of each, and each document's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a text column into runs of whole documents of about ``max_bytes``; nulls read as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield Texts(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash radix and of its inverse, modulo 2^64."""
    size = 1 << max(16, int(n).bit_length())
    if size not in _powers:
        _powers.clear()
        _powers[size] = tuple(
            np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size - 1, base, np.uint64))])
            for base in (RADIX, RADIX_INVERSE)
        )
    up, down = _powers[size]
    return up[:n], down[:n]


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Running polynomial sums from which ``range_hashes`` reads the hash of any range."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(len(codes))[0], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Content hashes of the ranges [start, end) of the sequence behind ``sums``."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def words_of(texts: Texts, lower: bool = False, within: np.ndarray = IN_WORD) -> Words:
    """Every word of every document of the slice: runs of bytes marked in ``within``; ``lower`` folds A-Z first."""
    data = LOWER[texts.data] if lower else texts.data
    inside = within[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    edges = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(data))]
    before[edges] = False
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[edges - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    hashes = range_hashes(prefix_sums(BYTE_CODES[data]), starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, texts.offsets))
