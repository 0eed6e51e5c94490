"""Ranked search for the documents that match given texts best by their words.

Documents are indexed once, in shards: a shard lists for each term the documents
that hold it and how often.  A query is answered shard by shard, one term at a
time and the rarest first.  Documents get a running score (an accumulator) only
while the terms still to come could lift a new one into the best k; from then on
only documents that have one are updated, so their scores stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.packing import packed, unpacked
from feedlens.llm.storage import stored
from feedlens.llm.words import NOT_LETTERS, word_slices
from feedlens.sources.tables import read_table

SHARD_TERMS = 2_000_000  # words indexed together; a longer document is a shard of its own
QUERY_BYTES = 8 << 20  # query texts answered in one pass over the index
LENGTH_SHARE = 90  # percent of a document's length penalty that depends on its length
SCALE = 1_000_000_000

SHARD_SCHEMA = """doc_id array<long>, n_docs long, n_terms long, lengths binary,
    terms binary, n_holders binary, holders binary, times binary"""


def _shard(ids: list, lengths: list[np.ndarray], terms: list[np.ndarray]) -> pa.RecordBatch:
    """Index consecutive documents; each term's postings are sorted by document."""
    sizes, words = np.concatenate(lengths), np.concatenate(terms)
    distinct, number = np.unique(words, return_inverse=True)
    postings, times = np.unique(number * len(sizes) + np.repeat(np.arange(len(sizes)), sizes), return_counts=True)
    term_of = postings // len(sizes)
    columns = [sizes, distinct.view(np.int64), np.bincount(term_of, minlength=len(distinct)), postings - term_of * len(sizes), times]
    packs = [pa.array([packed(column)], pa.binary()) for column in columns]
    totals = [pa.array([int(n)]) for n in (np.count_nonzero(sizes), len(words))]
    return pa.RecordBatch.from_arrays([pa.array([ids], pa.list_(pa.int64())), *totals, *packs],
                                      [field.split()[0] for field in SHARD_SCHEMA.split(",")])


def index_documents(docs: DataFrame) -> DataFrame:
    """Shards of an index over the whole ``text`` of all rows, to be stored and searched.

    Terms are runs of letters and digits, where every character beyond ASCII
    counts as a letter; A-Z count as a-z.  Terms are kept as 64-bit hashes.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, terms, size = [], [], [], 0
        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            for part in word_slices(batch.column("text"), separators=NOT_LETTERS):
                if size and size + len(part.hashes) > SHARD_TERMS:
                    yield _shard(ids, lengths, terms)
                    ids, lengths, terms, size = [], [], [], 0
                ids += names[part.first:part.first + len(part.counts)]
                lengths.append(part.counts)
                terms.append(part.hashes)
                size += len(part.hashes)
        if ids:
            yield _shard(ids, lengths, terms)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(build, SHARD_SCHEMA)


class Queries:
    """A block of queries: their ids and the terms of each, once each."""

    def __init__(self, ids: list, texts: list[str | None]):
        self.ids = ids
        self.terms: list[np.ndarray] = []
        for part in word_slices(pa.array(texts, pa.string()), separators=NOT_LETTERS):
            self.terms += [np.unique(part.hashes[i:j]).view(np.int64) for i, j in zip(part.bounds[:-1], part.bounds[1:])]
        self.vocabulary = np.unique(np.concatenate([*self.terms, np.empty(0, np.int64)]))


def _document_counts(index: DataFrame, queries: Queries) -> np.ndarray:
    """For each term of the queries, how many documents hold it.  Only terms and counts are read."""
    shared = index.sparkSession.sparkContext.broadcast(queries.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        totals = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for terms, holders in zip(*(batch.column(name).to_pylist() for name in ("terms", "n_holders"))):
                _, ours, theirs = np.intersect1d(vocabulary, unpacked(terms), assume_unique=True, return_indices=True)
                totals[ours] += unpacked(holders)[theirs]
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], ["term", "n"])

    counts = np.zeros(len(queries.vocabulary), np.int64)
    for row in index.select("terms", "n_holders").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        counts[row.term] = row.n
    return counts


def best_in_shard(postings: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The documents of a shard that can be among a query's best k, with their exact scores.

    ``postings`` has for each term, rarest first, the documents that hold it and
    what it adds to their scores.  ``floor`` is a score that k documents elsewhere reach.
    """
    most = [int(added.max(initial=0)) for _, added in postings]
    remaining = sum(most)
    scores = np.zeros(n_docs, np.int64)
    has_one = np.zeros(n_docs, bool)
    growing = True
    for (holders, added), bound in zip(postings, most):
        if growing:
            if n_docs > k and np.count_nonzero(has_one) >= k:
                floor = max(floor, int(np.partition(scores, n_docs - k)[n_docs - k]))
            growing = remaining >= floor  # an equal score can still win by its smaller id
        if growing:
            has_one[holders] = True
            scores[holders] += added
        else:
            alive = has_one[holders]
            scores[holders[alive]] += added[alive]
        remaining -= bound
    return (found := np.flatnonzero(scores)), scores[found]


def _best_of_block(index: DataFrame, queries: Queries, k: int) -> DataFrame:
    n_docs, n_terms = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    counts = _document_counts(index, queries)
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * counts + 1))).astype(np.int64)
    rarest_first = [found[np.argsort(counts[found], kind="stable")]
                    for found in (np.searchsorted(queries.vocabulary, terms) for terms in queries.terms)]
    shared = index.sparkSession.sparkContext.broadcast((queries.ids, queries.vocabulary, weights, rarest_first))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, vocabulary, weights, rarest_first = shared.value
        floors = [np.empty(0, np.int64)] * len(query_ids)  # each query's best k scores so far
        for batch in batches:
            for shard in batch.to_pylist():
                lengths, terms, n_holders, holders, times = (
                    unpacked(shard[name]) for name in ("lengths", "terms", "n_holders", "holders", "times"))
                ids = np.array([-1 if i is None else i for i in shard["doc_id"]], np.int64)
                penalty = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * n_docs // max(n_terms, 1)
                shares = SCALE * times // (1000 * times + 8 * penalty[holders])
                ends = np.cumsum(n_holders)
                _, ours, theirs = np.intersect1d(vocabulary, terms, assume_unique=True, return_indices=True)
                postings = {q: (holders[i:j], shares[i:j] * weights[q]) for q, i, j in
                            zip(ours.tolist(), (ends - n_holders)[theirs].tolist(), ends[theirs].tolist())}
                for q, order in enumerate(rarest_first):
                    own = [postings[term] for term in order.tolist() if term in postings]
                    floor = int(floors[q][0]) if len(floors[q]) == k else 0
                    found, scores = best_in_shard(own, len(lengths), k, floor)
                    best = np.lexsort((ids[found], -scores))[:k]
                    best = best[scores[best] >= floor]
                    if not len(best):
                        continue
                    floors[q] = np.sort(np.concatenate([floors[q], scores[best]]))[-k:]
                    docs = pa.array([shard["doc_id"][i] for i in found[best].tolist()], pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array([query_ids[q]] * len(best), pa.int64()), pa.array([q] * len(best), pa.int64()),
                                                      docs, pa.array(scores[best])], ["item_id", "query", "doc_id", "score"])

    return index.mapInArrow(search, "item_id long, query long, doc_id long, score long")


def _query_blocks(queries: DataFrame) -> Iterator[Queries]:
    """The queries in blocks of bounded size, brought to the driver one after the other."""
    ids, texts, size = [], [], 0
    for row in queries.select("item_id", "text").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text or "")
        if size >= QUERY_BYTES:
            yield Queries(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield Queries(ids, texts)


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k best documents of every query: (item_id, rank, doc_id, score), rank from 1.

    ``index`` comes from ``index_documents`` and should be stored; ``queries`` has
    item_id and text.  A term weighs more the fewer documents hold it, and counts
    more the more often a document has it for its length.  Equal scores rank by
    doc_id, NULL first.  Only scores above 0 count, so queries without a term in any
    document have no rows.  A query that is repeated is answered each time, under its id.
    """
    blocks = [_best_of_block(index, block, k).withColumn("block", F.lit(i)) for i, block in enumerate(_query_blocks(queries))]
    if not blocks:
        return index.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionByName, blocks).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def best_documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten ``documents`` that match each ``benchmark`` item best."""
    index = stored(index_documents(read_table(spark, tables_dir, "documents")), "search-index")
    return search(index, read_table(spark, tables_dir, "benchmark"))
