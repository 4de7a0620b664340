"""Words and word hashes of whole text columns, computed batch by batch.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, which is what ``bytes.split()`` gives.  Hashes are
polynomial (Rabin-Karp) hashes modulo 2**64 over numpy arrays: the hash of a
word follows from prefix sums over the bytes of a block, the hash of a window
of words from its word hashes.  They depend on the content only, so every task
and every run gives a sequence of words the same hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_STEP = np.uint64(0xD1342543DE82EF95)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WHITE_SPACE)] = True
_IS_MARK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a fixed bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = _CODES.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, kept between calls."""
    if not _powers or len(_powers[0]) < n:
        _powers.clear()
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            factors = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
            factors[0] = 1
            _powers.append(np.cumprod(factors, dtype=np.uint64))
    return _powers[0], _powers[1]


class Words(NamedTuple):
    """The words of the rows ``first`` to ``last`` (exclusive) of a text column."""

    first: int
    last: int
    row: np.ndarray  # row of each word, counted from ``first``
    hash: np.ndarray


def _hash_words(data: np.ndarray, cuts: np.ndarray, codes: np.ndarray,
                between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and hashes of the words in ``data``; ``cuts`` are offsets where a text begins."""
    inside = ~between[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = cuts[cuts < len(data)]
    begins[cuts] = inside[cuts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    before = cuts[cuts > 0] - 1
    ends[before] = inside[before]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * power[: len(data)], out=sums[1:])
    return start, mix((sums[end] - sums[start]) * inverse[start])


def utf8(texts: pa.Array) -> pa.Array:
    """A text column as bytes, null as the empty text."""
    kind = pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()
    return (texts.fill_null("") if texts.null_count else texts).cast(kind)


def grouped(texts: pa.Array, size: int) -> Iterator[list[bytes]]:
    """The texts as UTF-8 in lists of about ``size`` bytes each, null as the empty text."""
    group, total = [], 0
    for value in utf8(texts):
        group.append(value.as_py())
        total += len(group[-1])
        if total >= size:
            yield group
            group, total = [], 0
    if group:
        yield group


def hashed_words(texts: pa.Array, fold_case: bool = False, bare: bool = False) -> Iterator[Words]:
    """Word hashes of a text column in blocks of whole rows.

    A block holds about 256 kB of text, or one longer row, which is hashed
    in pieces cut at white space so that temporary arrays stay small.  Null is
    the empty text.  ``fold_case`` reads A-Z as a-z; ``bare`` reads all ASCII
    signs but letters and digits as white space.
    """
    raw = utf8(texts)
    codes, between = _FOLDED if fold_case else _CODES, _IS_MARK if bare else _IS_SPACE
    width = np.int64 if pa.types.is_large_binary(raw.type) else np.int32
    offsets = np.frombuffer(raw.buffers()[1], width)[raw.offset : raw.offset + len(raw) + 1].astype(np.int64)
    values = raw.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(raw):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        lo, hi = int(offsets[first]), int(offsets[last])
        if hi - lo <= BLOCK_BYTES:
            start, hashes = _hash_words(data[lo:hi], offsets[first:last] - lo, codes, between)
            row = np.searchsorted(offsets[first + 1 : last + 1] - lo, start, "right").astype(np.int32)
        else:
            parts = [_hash_words(piece, np.zeros(1, np.int64), codes, between)[1] for piece in _pieces(data[lo:hi])]
            hashes = np.concatenate(parts)
            row = np.zeros(len(hashes), np.int32)
        yield Words(first, last, row, hashes)
        first = last


def _pieces(data: np.ndarray) -> Iterator[np.ndarray]:
    """Consecutive slices of about a block, none of which cuts a word."""
    at = 0
    while at < len(data):
        to = min(at + BLOCK_BYTES, len(data))
        while to < len(data) and not _IS_SPACE[data[to]]:
            space = np.flatnonzero(_IS_SPACE[data[to : to + 4096]])
            to = to + int(space[0]) if len(space) else min(to + 4096, len(data))
        yield data[at:to]
        at = to


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of every window of ``size`` words within one row."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    rolled = np.zeros(n, np.uint64)
    for k in range(size):
        rolled = rolled * _STEP + words.hash[k : k + n]
    start = np.flatnonzero(words.row[:n] == words.row[size - 1 :])
    return start, mix(rolled[start])


def covered(start: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a window of ``size`` words beginning at ``start``."""
    edge = np.zeros(n_words + 1, np.int64)
    np.add.at(edge, start, 1)
    np.add.at(edge, np.minimum(start + size, n_words), -1)
    return np.cumsum(edge[:-1]) > 0
