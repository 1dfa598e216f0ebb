"""Whole columns of text as arrays: bytes, words, and hashes of any stretch in constant time.

Hashing works on running sums: with H(i) the sum of T[byte] * B^j over j < i
(modulo 2^64, B odd, T random), the stretch from s to e has the hash
(H(e) - H(s)) * B^-s wherever it stands.  Every function is vectorised over a
slice of a column, so a text costs a few array operations, not a loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_TABLE = np.random.default_rng(20_24).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _TABLE.copy()
_FOLDED[65:91] = _TABLE[97:123]
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into slices of whole texts: first row, all bytes, and the rows' offsets in them.

    Null counts as empty.  A slice holds about a megabyte, or one longer text.
    """
    column = column.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    for row, end in row_slices(offsets):
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]


def row_slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """The first row of each slice and the one after its last, for texts that lie between these offsets."""
    row = 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        yield row, end
        row = end


def as_characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same texts as code points, one entry for each character, and their offsets.

    A byte that is no valid UTF-8 counts as a character.  ASCII comes back as it is.
    """
    if not (data & 0x80).any():
        return data, offsets
    texts = [data[a:b].tobytes().decode("utf-8", "surrogateescape").encode("utf-32-le", "surrogatepass") for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    return np.frombuffer(b"".join(texts), np.uint32), np.cumsum([0, *(len(text) // 4 for text in texts)])


def as_utf8(characters: np.ndarray) -> bytes:
    """The bytes that :func:`as_characters` made these characters from."""
    if characters.dtype == np.uint8:
        return characters.tobytes()
    return characters.tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogateescape")


@cache
def _character_weights() -> np.ndarray:
    """A fixed odd number for every code point, for ASCII the one of its byte."""
    return np.concatenate([_TABLE[:128], mixed(np.arange(128, 0x110000, dtype=np.uint64)) | np.uint64(1)])


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    """Powers 0 to 2^bits - 1 of ``base``."""
    powers = np.ones(1, np.uint64)
    step = base
    for _ in range(bits):
        powers = np.concatenate([powers, powers * np.uint64(step)])
        step = step * step % (1 << 64)
    return powers


def _first_powers(base: int, count: int) -> np.ndarray:
    return _powers(base, max(21, (count - 1).bit_length()))[:count]


def running_hash(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """H(0) to H(n) over bytes or characters; with ``fold_case`` A-Z count as a-z, in bytes only."""
    weights = _FOLDED if fold_case else _TABLE if data.dtype == np.uint8 else _character_weights()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(weights[data] * _first_powers(_BASE, len(data)), out=sums[1:])
    return sums


def stretch_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mixed((sums[ends] - sums[starts]) * _first_powers(_INVERSE, len(sums))[starts])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def common_prefix(sums: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many bytes from a and from b on are equal, at most ``most``."""
    low, high = np.zeros_like(a), most.copy()
    while (searched := low < high).any():
        middle = (low + high + 1) // 2
        equal = stretch_hash(sums, a, a + middle) == stretch_hash(sums, b, b + middle)
        low = np.where(searched & equal, middle, low)
        high = np.where(searched & ~equal, middle - 1, high)
    return low


def common_suffix(sums: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many bytes before a and before b are equal, at most ``most``."""
    low, high = np.zeros_like(a), most.copy()
    while (searched := low < high).any():
        middle = (low + high + 1) // 2
        equal = stretch_hash(sums, a - middle, a) == stretch_hash(sums, b - middle, b)
        low = np.where(searched & equal, middle, low)
        high = np.where(searched & ~equal, middle - 1, high)
    return low


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and per text the number of its first word (one more entry than texts)."""
    inside = ~_BLANK[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    at = np.flatnonzero(starts)
    return at, np.flatnonzero(ends) + 1, np.searchsorted(at, offsets)


def with_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of the stretches hold a word, that is anything but blanks."""
    inside = np.concatenate([[0], np.cumsum((data != 0x20) & ((data < 0x09) | (data > 0x0D)))])
    return inside[ends] > inside[starts]


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For every text the sorted distinct hashes of its runs of ``size`` words, A-Z as a-z.

    A text of fewer words has one shingle, its whole word sequence; one without words has none.
    """
    weights = mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    for _, data, offsets in text_slices(column):
        starts, ends, first = word_bounds(data, offsets)
        words = stretch_hash(running_hash(data, fold_case=True), starts, ends)
        runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for i in range(size):
            runs += words[i : i + len(runs)] * weights[i]
        runs = mixed(runs)
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= size:
                yield np.unique(runs[a : b - size + 1])
            elif b > a:
                yield mixed((words[a:b] * weights[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
