"""Vectorised hashing of the words of many texts at once.

A word is a run of bytes other than space and the control characters 0x09 to 0x0D. Words that
differ only in the case of A-Z get the same hash. Everything works on the UTF-8 bytes of a whole Arrow
batch, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_CHUNK_BYTES = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_BYTE_VALUES[_SPACE] = 0


@dataclass
class Words:
    """Words of consecutive texts: text i owns words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    #: Byte position of each word in its own text.
    start: np.ndarray
    #: Rows of the batch that these texts are.
    rows: slice

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The text, counted from 0, of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


class _Powers:
    """Powers of a factor modulo 2**64, kept and grown as longer texts come."""

    def __init__(self, factor: np.uint64):
        self.factor, self.values = factor, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            steps = np.full(max(n, 2 * len(self.values)), self.factor, np.uint64)
            steps[0] = 1
            self.values = np.cumprod(steps, dtype=np.uint64)
        return self.values[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


def hash_words(texts: pa.Array) -> Iterator[Words]:
    """Hash the words of a string array, some megabytes of text at a time; a null has no words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + _CHUNK_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield _hash(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], slice(row, end))
        row = end


def _hash(data: np.ndarray, offsets: np.ndarray, rows: slice) -> Words:
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    start = np.flatnonzero(begins)
    first = np.searchsorted(start, offsets)
    if not len(start):
        return Words(np.zeros(0, np.uint64), first, start, rows)
    parts = _BYTE_VALUES[data] * _UP.upto(len(data))
    hashes = mix(np.add.reduceat(parts, start) * _DOWN.upto(len(data))[start])
    return Words(hashes, first, start - np.repeat(offsets[:-1], np.diff(first)), rows)


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words, and which start inside one text.

    Entry i is the run starting at word i; it is only meaningful where the second array is true.
    """
    size = len(words.hashes)
    out = np.zeros(size, np.uint64)
    factor = np.uint64(0xA24BAED4963EE407)
    for k in range(n):
        out[: size - k] = out[: size - k] * factor + words.hashes[k:]
    left = np.repeat(words.first[1:], words.counts()) - np.arange(size)
    return mix(out + np.uint64(n)), left >= n


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``n``-word shingles of each text, sorted, end to end, and where each text begins.

    A text of fewer than ``n`` words has its whole sequence as its one shingle; one without words has
    none.
    """
    hashes, whole = ngrams(words, n)
    for size in range(1, n):
        at = words.first[:-1][words.counts() == size]
        hashes[at], whole[at] = ngrams(words, size)[0][at], True
    owner, hashes = words.owners()[whole], hashes[whole]
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    owner, hashes = owner[new], hashes[new]
    return hashes, np.searchsorted(owner, np.arange(len(words.first)))
