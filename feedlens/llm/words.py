"""Word hashes of whole Arrow text columns, computed with numpy.

By default a word is a run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; A-Z count as a-z.  Every word becomes a 64-bit hash,
so operators that count, join or compare words move 8 bytes a word and never
loop over words in Python.

Texts are taken in slices of about a megabyte, which keeps the temporary
arrays small however long a batch is; one longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C13)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values over all bits (the splitmix64 finaliser)."""
    x = values + np.uint64((0x9E3779B97F4A7C15 * (salt + 1)) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(fold_case: bool) -> np.ndarray:
    """A fixed random-looking 64-bit value for each byte; capitals like small letters."""
    values = mix(np.arange(256, dtype=np.uint64), salt=77)
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_VALUES = {fold: _byte_values(fold) for fold in (True, False)}
_BYTES = np.arange(256)
SPACES = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
#: Everything in ASCII but letters and digits, so that punctuation is no part of a word.
NOT_LETTERS = (_BYTES < 128) & ~np.array([chr(b).isalnum() for b in _BYTES])
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse up to n, kept for the next slice."""
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = 1 << (n - 1).bit_length()
        steps = np.full(size, _MULTIPLIER)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps[1:] = _INVERSE
        _inverse_powers = np.multiply.accumulate(steps)
    return _powers[:n], _inverse_powers[:n]


@dataclass
class WordSlice:
    """The words of consecutive texts.  Words of text i are ``hashes[bounds[i]:bounds[i + 1]]``."""

    first: int  # position of the first text in the column
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text_of_word(self) -> np.ndarray:
        """For each word, its text's position in the slice."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's bounds in them; NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)), bounds


def text_slices(bounds: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``size`` bytes each, and at least one text."""
    first, n = 0, len(bounds) - 1
    while first < n:
        last = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def word_slices(texts: pa.Array, fold_case: bool = True, separators: np.ndarray = SPACES) -> Iterator[WordSlice]:
    """Hash every word of every text of a string column."""
    data, bounds = text_bytes(texts)
    for first, last in text_slices(bounds):
        part = data[bounds[first]:bounds[last]]
        starts_of_texts = bounds[first:last + 1] - bounds[first]
        if not len(part):
            yield WordSlice(first, np.empty(0, np.uint64), np.zeros(last - first + 1, np.int64))
            continue
        space = separators[part]
        opens = ~space
        opens[1:] &= space[:-1]
        inner = starts_of_texts[(starts_of_texts > 0) & (starts_of_texts < len(part))]
        opens[inner] = ~space[inner]
        starts = np.flatnonzero(opens)
        if not len(starts):
            yield WordSlice(first, np.empty(0, np.uint64), np.zeros(last - first + 1, np.int64))
            continue
        powers, inverses = _power_tables(len(part))
        values = _VALUES[fold_case][part]
        values[space] = 0
        values *= powers
        hashes = mix(np.add.reduceat(values, starts) * inverses[starts])
        yield WordSlice(first, hashes, np.searchsorted(starts, starts_of_texts))


def fingerprint(text: str) -> int:
    """Hash of one word, as ``word_slices`` gives it."""
    return int(next(word_slices(pa.array([text]))).hashes[0])
