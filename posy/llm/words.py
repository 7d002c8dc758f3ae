"""Words of whole Arrow text columns as 64-bit hashes, computed with NumPy over the raw UTF-8 bytes.

A word is a maximal run of bytes of a given class. Both
classes below are closed under UTF-8: every byte of a non-ASCII character is
a word byte. Equal words have equal hashes; with 64 bits, two different words
share one with a chance of about 5e-20 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Everything but space, tab, newline, vertical tab, form feed and carriage return.
NON_SPACE = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
#: ASCII digits and letters, and every non-ASCII character.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

#: Bytes hashed at a time, which bounds the memory of a call for texts of any length.
SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _folded(*ranges: tuple[int, int, int]) -> np.ndarray:
    """Byte values in which each range (first, last, as) counts as one byte or, from ``as`` on, as another range."""
    values = _byte_values()
    for first, last, as_byte in ranges:
        values[first : last + 1] = values[as_byte : as_byte + last + 1 - first] if as_byte > last else values[as_byte]
    return values


#: How words compare: A-Z as a-z.
CASELESS = _folded((65, 90, 97))
#: Only their form counts: small and non-ASCII letters, capitals and digits are one byte each.
FORM = _folded((98, 122, 97), (128, 255, 97), (66, 90, 65), (49, 57, 48))


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base and of its inverse, modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        p = np.full(n, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def _hash_slice(
    data: np.ndarray, breaks: np.ndarray, word_bytes: np.ndarray, byte_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """(start, hash) of each word in ``data``; no word spans a position in ``breaks``."""
    inside = word_bytes[data]
    before = np.concatenate(([False], inside[:-1]))
    before[breaks[breaks < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    n = SLICE_BYTES
    while n < len(data):
        n *= 2
    up, down = _powers(n)
    values = np.where(inside, byte_values[data], np.uint64(0))
    values *= up[: len(data)]
    return starts, mix(np.add.reduceat(values, starts) * down[starts])


def _slices(data: np.ndarray, ends: np.ndarray, word_bytes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about SLICE_BYTES that end at a text's end or, in a longer text, between words."""
    at = 0
    while at < len(data):
        stop = min(at + SLICE_BYTES, len(data))
        k = np.searchsorted(ends, stop, side="right")
        if k and ends[k - 1] > at:
            stop = int(ends[k - 1])
        else:
            while stop < len(data) and stop < ends[k] and word_bytes[data[stop]]:
                stop += 1
        yield at, stop
        at = stop


def word_hashes(
    texts: pa.Array, word_bytes: np.ndarray, byte_values: np.ndarray = CASELESS
) -> tuple[np.ndarray, np.ndarray]:
    """(words per text, hashes of all words in order); a null text has no words."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or content is None or bounds[-1] == bounds[0]:
        return np.zeros(len(texts), np.int64), np.empty(0, np.uint64)
    data = np.frombuffer(content, np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    counts, hashes = np.zeros(len(texts), np.int64), []
    for at, stop in _slices(data, bounds[1:], word_bytes):
        lo, hi = np.searchsorted(bounds, [at, stop])
        starts, found = _hash_slice(data[at:stop], bounds[lo:hi] - at, word_bytes, byte_values)
        rows = np.searchsorted(bounds, starts + at, side="right") - 1
        first = rows[0] if len(rows) else 0
        found_per_row = np.bincount(rows - first)
        counts[first : first + len(found_per_row)] += found_per_row
        hashes.append(found)
    return counts, np.concatenate(hashes)


def text_blocks(texts: pa.Array, max_bytes: int = 4 * SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of a text column, each of at most ``max_bytes`` or of a single text."""
    size = np.cumsum(np.nan_to_num(np.asarray(pc.binary_length(texts).fill_null(0)), nan=0).astype(np.int64))
    at = 0
    while at < len(texts):
        done = size[at - 1] if at else 0
        stop = max(int(np.searchsorted(size, done + max_bytes, side="right")), at + 1)
        yield texts.slice(at, stop - at)
        at = stop


def shingles(counts: np.ndarray, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every run of ``size`` words; a text of fewer words, but not none, is one shingle."""
    row = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))  # words to the text's end
    start = np.concatenate((np.cumsum(counts) - counts, [len(words)])).astype(np.int64)
    keep = (left >= size) | (np.arange(len(words)) == start[row] if len(row) else np.zeros(0, bool))
    h = np.zeros(len(words), np.uint64)
    for k in range(min(size, len(words))):
        there = left[: len(words) - k] > k
        part = h[: len(words) - k]
        part[there] = mix(part[there] * np.uint64(_BASE) + words[k:][there])
    return row[keep], h[keep]
