"""Find benchmark passages in documents, edits included, by q-gram counts and banded alignment.

An item with few edits still shares many of its q-grams (runs of eight bytes)
with the place where it stands, and their offsets differ by no more than the
edits.  So q-grams are counted in overlapping bands of diagonals; only bands
that reach the count which the edit budget leaves (the q-gram lemma) are
aligned, and the alignment stays within the band.  No occurrence within the
budget is missed.

Case (A-Z) and spacing do not count as edits.  The benchmark goes to every task
in parts of bounded size, and each part costs one pass over the documents;
documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sources.tables import read_table

Q = 8
EDIT_SHARE = 0.08
LEAST_BYTES = 32  # shorter items count only as exact runs of whole words
PART_BYTES = 8 << 20
SLICE_BYTES = 1 << 20
_FILTER_BITS = 22


def normalised(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z as a-z and one space between words."""
    return b" ".join((text or "").encode("utf-8", "replace").lower().split())


def qgrams(data: bytes) -> np.ndarray:
    """Each run of eight bytes as one number."""
    return np.ndarray(max(len(data) - Q + 1, 0), "<u8", data, strides=(1,))


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FILTER_BITS)


def edit_distance_within(item: bytes, text: bytes, diagonal: int, width: int) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a stretch of ``text``, and where that ends.

    Only alignments whose offset differs from ``diagonal`` by at most ``width``
    are looked at.  The stretch may start and end anywhere in the band.
    """
    pattern, padded = np.frombuffer(item, np.uint8), np.zeros(len(item) + 2 * width + 1, np.uint8)
    first = diagonal - width  # text position of column 0 in row 0
    a, b = max(first, 0), min(first + len(padded), len(text))
    if a < b:
        padded[a - first:b - first] = np.frombuffer(text, np.uint8)[a:b]
    places = np.arange(2 * width + 1)
    # Column c of row r stands for text position first + r + c.
    costs = np.where((first + places >= 0) & (first + places <= len(text)), 0, len(item))
    for row, char in enumerate(pattern):
        ahead = np.append(costs[1:], len(item)) + 1  # the item's byte is missing from the text
        costs = np.minimum(costs + (padded[row:row + len(places)] != char), ahead)
        costs = np.minimum.accumulate(costs - places) + places  # bytes added in the text
    end = int(costs.argmin())
    return int(costs[end]), first + len(item) + end


class _Search:
    """Search of a string column by a ``search`` over lists of texts."""

    def search_column(self, column: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """``search`` over a string column, about a megabyte at a time."""
        pending, size, first = [], 0, 0
        for n, text in enumerate(column.to_pylist(), 1):
            pending.append(normalised(text))
            size += len(pending[-1])
            if size >= SLICE_BYTES or n == len(column):
                yield from ((first + t, i, edits, end) for t, i, edits, end in self.search(pending))
                pending, size, first = [], 0, n


@dataclass
class ItemIndex(_Search):
    """q-grams of benchmark items with the items and offsets they come from."""

    ids: list
    items: list[bytes]

    def __post_init__(self) -> None:
        lengths = np.array([len(x) for x in self.items], np.int64)
        # At most so many edits that a whole occurrence still shares a q-gram.
        self.budgets = np.minimum((lengths * EDIT_SHARE).astype(np.int64), (lengths - Q) // Q)
        self.needed = lengths + 1 - Q * (self.budgets + 1)
        grams = np.concatenate([qgrams(x) for x in self.items] or [np.empty(0, np.uint64)])
        item = np.repeat(np.arange(len(self.items)), lengths - Q + 1)
        offset = np.concatenate([np.arange(n - Q + 1) for n in lengths] or [np.empty(0, np.int64)])
        order = np.argsort(grams, kind="stable")
        self.grams, starts = np.unique(grams[order], return_index=True)
        self.starts = np.append(starts, len(grams))
        self.item, self.offset = item[order], offset[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[_slot(self.grams)] = True
        # Items of similar length: the longest stretch one covers and the fewest q-grams in it.
        spans, group = lengths - Q + 1 + self.budgets, np.log2(lengths) * 2 // 1
        self.densities = [(int(spans[group == g].max()), int(self.needed[group == g].min())) for g in np.unique(group)]

    def dense_positions(self, grams: np.ndarray) -> np.ndarray:
        """Positions of q-grams of any item, where enough of them stand close together for an item."""
        hits = self.filter[_slot(grams)]
        total = np.concatenate([[0], np.cumsum(hits, dtype=np.int32)])
        edges = np.zeros(len(grams) + 1, np.int64)
        for span, needed in self.densities:
            span = min(span, len(grams))
            starts = np.flatnonzero(total[span:] - total[:-span] >= needed) if span else np.empty(0, np.int64)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + span, -1)
        return np.flatnonzero(hits & (np.cumsum(edges[:-1]) > 0))

    def bands(self, grams: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Rows (text, item, diagonal) of bands with enough shared q-grams.

        ``text`` tells for each position which text it is in.
        """
        at = self.dense_positions(grams)
        gram = np.searchsorted(self.grams, grams[at])
        same = self.grams[np.minimum(gram, len(self.grams) - 1)] == grams[at]
        at, gram = at[same], gram[same]
        copies = self.starts[gram + 1] - self.starts[gram]
        entry = np.repeat(self.starts[gram] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
        position, item = np.repeat(at, copies), self.item[entry]
        diagonal = position - self.offset[entry]
        width = self.budgets[item] + 1
        found = []
        for shift in (0, 1):  # bands of two widths, each overlapping the next by half
            band = (diagonal + shift * width) // (2 * width)
            key = np.stack([text[position], item, band * 2 * width - shift * width, self.offset[entry]], 1)
            if not len(key):
                continue
            key = key[np.lexsort(key.T[::-1])]
            key = key[np.append(True, (key[1:] != key[:-1]).any(1)), :3]  # an offset counts once
            new = np.flatnonzero(np.append(True, (key[1:] != key[:-1]).any(1)))
            counts = np.diff(np.append(new, len(key)))
            found.append(key[new][counts >= self.needed[key[new, 1]]])
        return np.concatenate(found) if found else np.empty((0, 3), np.int64)

    def search(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, edits, end) of the best occurrence of each item in each text."""
        gap = b"\0" * Q
        joined = gap.join(texts) + gap
        starts = np.cumsum([0] + [len(t) + Q for t in texts])
        text = np.repeat(np.arange(len(texts)), np.diff(starts))
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for t, i, diagonal in self.bands(qgrams(joined), text).tolist():
            if best.get((t, i), (1, 0))[0] == 0:
                continue
            whole = texts[t].find(self.items[i])
            if whole >= 0:
                best[t, i] = (0, whole + len(self.items[i]))
                continue
            width = int(self.budgets[i]) + 1
            edits, end = edit_distance_within(self.items[i], texts[t], diagonal - int(starts[t]) + width, 2 * width)
            if edits <= self.budgets[i] and edits < best.get((t, i), (edits + 1, 0))[0]:
                best[t, i] = (edits, end)
        return ((t, i, edits, end) for (t, i), (edits, end) in best.items())


@dataclass
class ShortItems(_Search):
    """Items too short for edits: found where their words stand in a row, unchanged."""

    ids: list
    items: list[bytes]

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds all items in one pass; items with the same text share an entry."""
        found = ahocorasick.Automaton()
        for i, item in enumerate(self.items):
            key = f" {item.decode('latin-1')} "
            found.add_word(key, [*found.get(key, []), i])
        found.make_automaton()
        return found

    def search(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, 0, end) of the first occurrence of each item in each text."""
        for t, text in enumerate(texts):
            first: dict[int, int] = {}
            for end, items in self.automaton.iter(f" {text.decode('latin-1')} "):
                for i in items:
                    first.setdefault(i, end - 1)
            yield from ((t, i, 0, end) for i, end in first.items())


def item_indexes(benchmark: DataFrame) -> Iterator[ItemIndex | ShortItems]:
    """The benchmark (item_id, text) as indexes of bounded size; NULL and blank texts are left out."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where(F.octet_length("text") > 0)
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // PART_BYTES)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        texts = [(r["item_id"], text) for r in rows if (text := normalised(r["text"]))]
        for kind, kept in ((ItemIndex, [x for x in texts if len(x[1]) >= LEAST_BYTES]), (ShortItems, [x for x in texts if len(x[1]) < LEAST_BYTES])):
            if kept:
                yield kind([k for k, _ in kept], [t for _, t in kept])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it within the edit budget.

    ``edits`` counts bytes changed, added or missing, at most ``EDIT_SHARE`` of the
    item and none for items under ``LEAST_BYTES``; ``end_byte`` is where the passage ends in the normalised text.  Empty
    tables and NULL texts give no rows; repeated documents are reported each.
    """
    number = F.lit(0).cast("long")
    schema = docs.select("doc_id", number.alias("item_id"), number.alias("edits"), number.alias("end_byte")).schema
    found = docs.sparkSession.createDataFrame([], schema)
    for index in item_indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = list(shared.value.search_column(batch.column("text")))
                at, item, edits, end = (list(x) for x in zip(*rows, strict=True)) if rows else ([], [], [], [])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(at, pa.int64())),
                     pa.array([shared.value.ids[i] for i in item], pa.int64()),
                     pa.array(edits, pa.int64()), pa.array(end, pa.int64())], ["doc_id", "item_id", "edits", "end_byte"])

        found = found.unionAll(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, all columns kept."""
    for index in item_indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                clean[[t for t, *_ in shared.value.search_column(batch.column("text"))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
