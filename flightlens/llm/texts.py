"""Array helpers for whole texts: byte buffers, word hashes and shingle sets.

Texts are hashed from their Arrow buffers, so no Python object is made per word.  Work
goes through a batch in slices of bounded size; one text is never cut, and takes about
thirty bytes of memory per byte of text while it is hashed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A"):ord("Z") + 1] += 32

#: Breaks words at white space only.
AT_SPACES = np.zeros(256, dtype=bool)
AT_SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Breaks words at every ASCII character that is no letter or digit.
AT_PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

BASE = np.uint64(0x9E3779B97F4A7C13)
CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of a text column; a null counts as an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    at = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or at[0] == at[-1]:
        return np.zeros(len(texts) + 1, dtype=np.int64), np.empty(0, dtype=np.uint8)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[at[0]:at[-1]]
    return at - at[0], data


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each; a range has at least one row."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, end
        row = end


class Powers:
    """Powers of the hash base and of its inverse, grown to the longest slice seen."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + 1)
            inverse = np.uint64(pow(int(BASE), -1, 2**64))
            cls.up = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, BASE)], dtype=np.uint64)
            cls.down = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, inverse)], dtype=np.uint64)
        return cls.up[:n], cls.down[:n]


def word_spans(offsets: np.ndarray, data: np.ndarray, breaks: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word index of every text (plus the total)."""
    inside = ~breaks[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][full], offsets[1:][full] - 1
    first[heads] = inside[heads]
    last[tails] = inside[tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(offsets: np.ndarray, data: np.ndarray, breaks: np.ndarray = AT_SPACES,
                heads: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word in ASCII lower case, and the first word index of every text.

    With ``heads``, a word has a row of hashes: its own, and that of its first bytes for each
    number given.
    """
    starts, ends, begin = word_spans(offsets, data, breaks)
    up, down = Powers.of(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(CODES[ASCII_LOWER[data]] * up[:-1], out=sums[1:])
    if not heads:
        return mix((sums[ends] - sums[starts]) * down[starts]), begin
    parts = [(ends, 0), *((np.minimum(starts + n, ends), n) for n in heads)]
    return np.stack([mix((sums[end] - sums[starts]) * down[starts] + np.uint64(n))
                     for end, n in parts], axis=1), begin


def shingles(words: np.ndarray, begin: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the first run of every text.

    A text with fewer words has one run, its whole word sequence; one without words has none.
    """
    counts = np.diff(begin)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.r_[0, np.cumsum(runs)]
    at = np.arange(first[-1]) + np.repeat(begin[:-1] - first[:-1], runs)
    end = np.repeat(begin[1:], runs)
    total = np.zeros(len(at), dtype=np.uint64)
    padded = np.r_[words, np.zeros(size, dtype=np.uint64)]
    short = bool((counts < size).any())
    for k in range(size):
        word = padded[at + k]
        if short:
            word = np.where(at + k < end, word, np.uint64(0))
        total = total * BASE + word
    return mix(total), first


def distinct(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and de-duplicate the values of every text."""
    values = values.copy()
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        values[a:b].sort()
    keep = np.ones(len(values), dtype=bool)
    keep[1:] = values[1:] != values[:-1]
    keep[first[:-1][first[1:] > first[:-1]]] = True
    return values[keep], np.r_[0, np.cumsum(keep)][first]


def shingle_sets(texts: pa.Array, size: int, breaks: np.ndarray = AT_SPACES
                 ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Distinct shingles of whole texts, slice by slice: row range, values, first value per row."""
    offsets, data = buffers(texts)
    for a, b in slices(offsets):
        own = offsets[a:b + 1] - offsets[a]
        words, begin = word_hashes(own, data[offsets[a]:offsets[b]], breaks)
        yield a, b, *distinct(*shingles(words, begin, size))
