"""A level of an n-gram trie in Elias-Fano form, read from a memory-mapped file.

A rising sequence of n numbers is kept in about two bits a number plus low
bytes: the low bytes stand side by side, the high parts are counted in unary.
A trie level holds three such parts: the contexts, where each context's
successors start, and the successors, each numbered from where the context
before left off, so that the whole level rises.  One byte per successor is its
quantised probability.
"""

from __future__ import annotations

import tempfile

import numpy as np

_ONE = np.uint64(1)
_STEP = 12 / 254  # codes 1 to 255 stand for log10 probabilities from 0 to -12


def quantise(log10_probability: np.ndarray) -> np.ndarray:
    """Codes 1 to 255; 0 is left for what was not seen."""
    return (np.clip(np.rint(-log10_probability / _STEP), 0, 254) + 1).astype(np.uint8)


def restore(codes: np.ndarray) -> np.ndarray:
    """The log10 probabilities that codes from 1 up stand for."""
    return (1.0 - codes) * _STEP


def _select(words: np.ndarray, before: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Positions of the set bits of the given ranks; ``before`` counts set bits ahead of each word."""
    at = np.searchsorted(before, rank, side="right") - 1
    left, word, shift = (rank - before[at]).astype(np.uint64), words[at], np.zeros(len(at), np.uint64)
    for width in (32, 16, 8, 4, 2, 1):
        low = (word >> shift) & np.uint64((1 << width) - 1)
        ones = np.bitwise_count(low).astype(np.uint64)
        skip = left >= ones
        left -= np.where(skip, ones, 0).astype(np.uint64)
        shift += np.where(skip, width, 0).astype(np.uint64)
    return at * 64 + shift.astype(np.int64)


class RisingSequence:
    """Numbers that never fall, with access by position and search for a successor."""

    def __init__(self, high: np.ndarray, low: np.ndarray, low_bits: int, size: int):
        self.high, self.low, self.low_bits, self.size = high, low, np.uint64(low_bits), size
        self.ones = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)])[:-1]
        self.zeros = np.arange(len(high)) * 64 - self.ones
        self.not_high = ~high

    @staticmethod
    def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """High bits, low parts and number of low bits of rising unsigned numbers."""
        spare = int(values[-1]) // max(len(values), 1) if len(values) else 0
        low_bits = next(b for b in (0, 8, 16, 32) if b == 32 or spare >> b <= 1)
        place = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(len(values))
        bits = np.zeros((int(place[-1]) // 64 + 2) * 64 if len(place) else 64, np.uint8)
        bits[place] = 1
        kind = {0: np.uint8, 8: np.uint8, 16: np.uint16, 32: np.uint32}[low_bits]
        low = (values & np.uint64((1 << low_bits) - 1)).astype(kind)
        return np.packbits(bits, bitorder="little").view(np.uint64), low, low_bits

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        high = (_select(self.high, self.ones, at) - at).astype(np.uint64)
        return (high << self.low_bits) | self.low[at].astype(np.uint64)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Position of the first number that is not below each value; ``size`` if there is none."""
        if not self.size:
            return np.zeros(len(values), np.int64)
        # Zeros in the high bits end runs of equal high parts, so two of them bound the run to search.
        last = len(self.high) * 64 - self.size
        high = np.minimum((values >> self.low_bits).astype(np.int64), last - 1)
        first = np.where(high > 0, _select(self.not_high, self.zeros, np.maximum(high - 1, 0)) - high + 1, 0)
        end = np.minimum(_select(self.not_high, self.zeros, high) - high, self.size)
        first = np.minimum(first, end)
        low = values & ((_ONE << self.low_bits) - _ONE)
        while (open_ := first < end).any():
            middle = (first + end) // 2
            below = self.low[np.minimum(middle, self.size - 1)] < low
            first, end = np.where(open_ & below, middle + 1, first), np.where(open_ & ~below, middle, end)
        return first


class TrieLevel:
    """Successors of contexts with their quantised probabilities."""

    def __init__(self, contexts: np.ndarray, successors: np.ndarray, codes: np.ndarray):
        """Build from rows sorted by context and then successor, without repeats, and map the file."""
        starts = np.flatnonzero(np.append(True, contexts[1:] != contexts[:-1])[:len(contexts)])
        ends = np.append(starts[1:], len(contexts))[:len(starts)]
        spans = successors[ends - 1].astype(np.uint64) + _ONE
        bases = np.cumsum(spans) - spans
        numbered = successors.astype(np.uint64) + np.repeat(bases, ends - starts)
        parts, layout = [codes], []
        for values in (contexts[starts].astype(np.uint64), np.append(starts, len(contexts)).astype(np.uint64), numbered):
            high, low, low_bits = RisingSequence.encode(values)
            parts += [high, low]
            layout.append((low_bits, len(values)))
        # The file has no name left once it is mapped, so it goes when the task ends, however it ends.
        with tempfile.TemporaryFile() as file:
            offsets = []
            for part in parts:
                file.write(b"\0" * (-file.tell() % 8))
                offsets.append(file.tell())
                file.write(part.tobytes())
            file.write(b"\0" * 8)
            file.flush()
            mapped = np.memmap(file, np.uint8, "r")
        views = [mapped[o:o + p.nbytes].view(p.dtype) for o, p in zip(offsets, parts, strict=True)]
        self.codes = views[0]
        self.contexts, self.starts, self.successors = (
            RisingSequence(views[1 + 2 * i], views[2 + 2 * i], *layout[i]) for i in range(3))

    def find(self, contexts: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """Positions of the given pairs, -1 for those not in the level.  A run of equal contexts is looked up once."""
        places = np.full(len(contexts), -1, np.int64)
        if not len(self.codes) or not len(contexts):
            return places
        new = np.flatnonzero(np.append(True, contexts[1:] != contexts[:-1]))
        runs, lengths = contexts[new].astype(np.uint64), np.diff(np.append(new, len(contexts)))
        at = self.contexts.successor(runs)
        held = at < self.contexts.size
        held[held] = self.contexts[at[held]] == runs[held]
        first, end = self.starts[at[held]].astype(np.int64), self.starts[at[held] + 1].astype(np.int64)
        # A context's successors are numbered from the last number of the context before.
        base = np.where(first > 0, self.successors[np.maximum(first - 1, 0)] + _ONE, np.uint64(0))
        known = np.flatnonzero(np.repeat(held, lengths))
        first, end, base = (np.repeat(x, lengths[held]) for x in (first, end, base))
        wanted = base + successors[known].astype(np.uint64)
        place = self.successors.successor(wanted)
        found = (place >= first) & (place < end)
        found[found] = self.successors[place[found]] == wanted[found]
        places[known[found]] = place[found]
        return places
