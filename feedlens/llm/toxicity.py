"""Toxicity scores from the nearest labelled examples by exact TF-IDF cosine.

All terms of the examples span the vector space; their document frequencies come
from all documents.  Terms that occur clearly more often in toxic than in other
examples weigh several times as much.  Cosines with all examples are first
computed in single precision, a table product for common terms and posting lists
for the others; those that can be among the nearest are then computed exactly.
The nearest examples vote, copies of the document far more than others, and the
vote is shrunk to the rate among examples without telling terms.

The index is made from a bounded sample of labelled documents and is therefore
small enough to send to every task; scoring is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.storage import stored
from feedlens.llm.text_columns import fold
from feedlens.llm.words import NOT_LETTERS, word_slices
from feedlens.sources.tables import read_table

MOST_EXAMPLES = 8_000  # labelled documents per label, about
MOST_BYTES = 64 << 20  # terms and counts of all examples together
LEAST_EXCESS = 4.0  # standard errors by which a term's toxic share must exceed its other share
LEAST_DOCS = 3
NEIGHBOURS = 15
PRIOR_VOTES = 0.5
EMPHASIS = 6.0  # weight of telling terms, where others have 1
COPY_DISTANCE = 0.02  # added to the distance from an example, by which its vote is divided
COMMON_TERMS = 1_024  # terms whose weights are kept for every example
ROUGH_ERROR = 1e-5  # more than single precision is off
BATCH = 128  # documents compared at once


def document_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct terms, words of letters and digits, of each text with their counts."""
    for part in word_slices(texts, separators=NOT_LETTERS):
        for start, end in zip(part.bounds[:-1], part.bounds[1:], strict=True):
            yield np.unique(part.hashes[start:end], return_counts=True)


@dataclass
class ToxicIndex:
    """Labelled examples by their terms, and terms by their examples."""

    terms: np.ndarray  # sorted term hashes
    idf: np.ndarray  # weight of each term
    labels: np.ndarray  # label of each example with a term
    ids: np.ndarray
    votes: np.ndarray  # documents that each example stands for
    rate: float  # toxic share of documents without telling terms

    def vector(self, found: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and unit-length TF-IDF weights of a document's terms."""
        at = np.searchsorted(self.terms, found)
        known = self.terms[np.minimum(at, len(self.terms) - 1)] == found if len(self.terms) else np.zeros(len(found), bool)
        at = at[known]
        weights = (1 + np.log(counts[known])) * self.idf[at]
        return at, weights / max(np.linalg.norm(weights), 1e-12)

    def add_examples(self, starts: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> None:
        """Keep the examples' vectors, one after the other."""
        self.starts, self.example_terms, self.example_weights = starts, terms.astype(np.int32, copy=False), weights

    def add_counts(self, starts: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> None:
        """The same for examples whose vectors are not made yet.  Only processes that search make them, from far smaller counts."""
        self.starts, self.example_terms, self.example_counts = starts, terms.astype(np.int32, copy=False), counts

    @cached_property
    def example_weights(self) -> np.ndarray:
        """Unit-length TF-IDF weights of the examples' terms."""
        weights = (1 + np.log(self.example_counts, dtype=np.float64)) * self.idf[self.example_terms]
        example_of = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        norms = np.sqrt(np.bincount(example_of, weights ** 2, len(self.starts) - 1))
        weights /= np.maximum(norms, 1e-12)[example_of]
        return weights

    @cached_property
    def postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each term the examples that have it and their weights: the terms' bounds, the examples and the weights."""
        order = np.argsort(self.example_terms, kind="stable")
        bounds = np.append(0, np.cumsum(np.bincount(self.example_terms, minlength=len(self.terms))))
        posted = np.repeat(np.arange(len(self.starts) - 1, dtype=np.int32), np.diff(self.starts))[order]
        return bounds, posted, self.example_weights[order].astype(np.float32)

    @cached_property
    def common(self) -> tuple[np.ndarray, np.ndarray]:
        """Each term's column in the table of common terms, -1 for others, and the table: weights by example and term."""
        bounds, posted, posted_weights = self.postings
        chosen = np.argsort(-np.diff(bounds), kind="stable")[:COMMON_TERMS]
        columns = np.full(len(self.terms), -1)
        columns[chosen] = np.arange(len(chosen))
        table = np.zeros((len(self.starts) - 1, len(chosen)), np.float32)
        for column, term in enumerate(chosen):
            part = slice(bounds[term], bounds[term + 1])
            table[posted[part], column] = posted_weights[part]
        return columns, table

    @cached_property
    def blank(self) -> np.ndarray:
        """A weight of 0 for every term, lent to one document at a time."""
        return np.zeros(len(self.terms))

    def __getstate__(self) -> dict:
        """What is sent: all but the parts that are made from the others."""
        made = ["common", "blank", "postings", *["example_weights"] * hasattr(self, "example_counts")]
        return {name: value for name, value in self.__dict__.items() if name not in made}

    def rough_cosines(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Cosines of documents with all examples, in single precision."""
        columns, table = self.common
        bounds, posted, posted_weights = self.postings
        dense = np.zeros((len(vectors), table.shape[1]), np.float32)
        for row, (at, weights) in zip(dense, vectors, strict=True):
            common = columns[at] >= 0
            row[columns[at[common]]] = weights[common]
        cosines = np.ascontiguousarray((table @ dense.T).T)
        for row, (at, weights) in zip(cosines, vectors, strict=True):
            rare = columns[at] < 0
            first, lengths = bounds[at[rare]], bounds[at[rare] + 1] - bounds[at[rare]]
            place = np.arange(lengths.sum()) + np.repeat(first - np.cumsum(lengths) + lengths, lengths)
            row += np.bincount(posted[place], np.repeat(weights[rare], lengths) * posted_weights[place], len(row))
        return cosines

    def nearest(self, at: np.ndarray, weights: np.ndarray, k: int, rough: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of highest cosine above 0 and their cosines, the first examples of those with the same.

        ``rough`` is the document's row of ``rough_cosines``, computed here if not given.
        """
        rough = self.rough_cosines([(at, weights)])[0] if rough is None else rough
        least = np.partition(rough, -k)[-k] - ROUGH_ERROR if len(rough) > k else 0
        near = np.flatnonzero((rough > 0) & (rough >= least))
        if not len(near):
            return near, np.empty(0)
        document = self.blank
        document[at] = weights
        lengths = self.starts[near + 1] - self.starts[near]
        first = np.cumsum(lengths) - lengths
        place = np.arange(lengths.sum()) + np.repeat(self.starts[near] - first, lengths)
        cosines = np.add.reduceat(document[self.example_terms[place]] * self.example_weights[place], first)
        document[at] = 0
        order = np.lexsort((near, -cosines.round(12)))[:k]
        return near[order], cosines[order]

    def scores(self, documents: Iterator[tuple[np.ndarray, np.ndarray]], k: int = NEIGHBOURS) -> Iterator[tuple[float, np.ndarray]]:
        """For the terms and counts of each document, the probability that it is toxic and the ids of the examples that say so."""
        while vectors := [self.vector(*document) for document in islice(documents, BATCH)]:
            for (at, weights), rough in zip(vectors, self.rough_cosines(vectors), strict=True):
                near, cosines = self.nearest(at, weights, k, rough)
                if not len(near):
                    yield self.rate, self.ids[:0]
                    continue
                votes = cosines / (1 + COPY_DISTANCE - np.minimum(cosines, 1)) * self.votes[near]
                prior = PRIOR_VOTES * self.votes[near].mean()
                yield float((votes @ self.labels[near] + prior * self.rate) / (votes.sum() + prior)), self.ids[near]


@dataclass
class Examples:
    """Labelled documents and their terms, those of document i from ``starts[i]`` up to ``starts[i + 1]``."""

    ids: np.ndarray
    labels: np.ndarray
    votes: np.ndarray  # labelled documents that each one stands for
    starts: np.ndarray
    vocabulary: np.ndarray  # sorted hashes of all terms
    terms: np.ndarray  # positions in the vocabulary
    counts: np.ndarray  # in the smallest type that holds them

    def term_sets(self) -> Iterator[np.ndarray]:
        """The distinct terms of each document."""
        return (self.terms[start:end] for start, end in pairwise(self.starts))


def labelled_examples(docs: DataFrame, labels: DataFrame, most: int, most_bytes: int = MOST_BYTES) -> Examples:
    """About ``most`` whole documents per label, fewer if their terms would take more than ``most_bytes``.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic.  Documents are drawn by a
    hash of their ids from the labels alone, so only texts that were drawn are moved.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("long").alias("toxic")).where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = F.create_map(*[F.lit(x) for label, n in sizes.items() for x in (label, min(1.0, most / n))]) if sizes else None
    position = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [found.tobytes() + counts.astype(np.uint32).tobytes() for found, counts in document_terms(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in ("doc_id", "toxic", "place")), pa.array(packed, pa.binary())],
                                             ["doc_id", "toxic", "place", "terms"])

    if not sizes:
        return Examples(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), *numbered_terms(pa.chunked_array([], pa.binary())))
    drawn = labels.withColumn("place", position / F.element_at(share, F.col("toxic"))).where("place < 1")
    found = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(drawn), "doc_id")
                   .select("doc_id", "toxic", "place", "text")
                   .mapInArrow(vectors, "doc_id long, toxic long, place double, terms binary"), "labelled-examples")
    fraction = min(1.0, most_bytes / ((found.agg(F.sum(F.octet_length("terms"))).first()[0] or 0) + 1))
    rows = found.where(F.col("place") < fraction).select("doc_id", "toxic", "terms").orderBy("doc_id", "toxic", "terms").toArrow()
    ids, toxic = (rows.column(name).to_numpy() for name in ("doc_id", "toxic"))
    votes = np.array([max(1.0, sizes[label] / most) / fraction for label in toxic.tolist()])
    return Examples(ids, toxic, votes, *numbered_terms(rows.column("terms")))


def numbered_terms(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, vocabulary, terms and counts of ``Examples`` from each document's packed hashes and counts.

    Documents are taken one by one from the Arrow buffers, so that there is no second copy of them all.
    """
    starts = np.append(0, np.cumsum(pc.binary_length(packed).to_numpy().astype(np.int64) // 12))
    hashes, counts = np.empty(starts[-1], np.uint64), np.empty(starts[-1], np.uint32)
    for (start, end), document in zip(pairwise(starts), packed, strict=True):
        hashes[start:end] = np.frombuffer(document.as_buffer(), np.uint64, end - start)
        counts[start:end] = np.frombuffer(document.as_buffer(), np.uint32, end - start, 8 * (end - start))
    hashes.sort()
    vocabulary = hashes[np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]]
    del hashes
    terms = np.empty(starts[-1], np.int32)
    for (start, end), document in zip(pairwise(starts), packed, strict=True):
        terms[start:end] = np.searchsorted(vocabulary, np.frombuffer(document.as_buffer(), np.uint64, end - start))
    return starts, vocabulary, terms, counts.astype(np.min_scalar_type(counts.max(initial=0)))


def telling_terms(examples: Examples) -> np.ndarray:
    """For each term of the vocabulary whether clearly more toxic than other examples have it."""
    is_toxic = examples.labels > 0
    n_toxic, n_other = np.count_nonzero(is_toxic), np.count_nonzero(~is_toxic)
    if not n_toxic or not n_other:
        return np.zeros(len(examples.vocabulary), bool)
    in_other, in_toxic = np.zeros((2, len(examples.vocabulary)), np.int64)
    for toxic, terms in zip(is_toxic, examples.term_sets(), strict=True):
        (in_toxic if toxic else in_other)[terms] += 1
    a, b = in_toxic / n_toxic, in_other / n_other
    pooled = (in_toxic + in_other) / (n_toxic + n_other)
    error = np.sqrt(pooled * (1 - pooled) * (1 / n_toxic + 1 / n_other)) + 1e-12
    return (in_toxic >= LEAST_DOCS) & (a > 3 * b) & (a - b >= LEAST_EXCESS * error)


def term_documents(texts: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int]:
    """How many of all texts hold each term, and the number of texts."""
    shared = texts.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, n = shared.value, 0
        found = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            n += len(batch)
            for part in word_slices(batch.column(0), separators=NOT_LETTERS):
                at = np.searchsorted(terms, part.hashes)
                known = np.flatnonzero(np.append(terms, 0)[at] == part.hashes)
                pairs = np.unique(part.text_of_word[known] * (len(terms) + 1) + at[known])
                found += np.bincount(pairs % (len(terms) + 1), minlength=len(terms) + 1)
        found[-1] = n
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["term", "docs"])

    rows = texts.mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    shared.destroy()
    found = np.zeros(len(terms) + 1, np.int64)
    found[rows.column("term").to_numpy()] = rows.column("docs").to_numpy()
    return found[:-1], int(found[-1])


def build_index(docs: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES) -> ToxicIndex:
    """Index documents (doc_id, text) that have a label (doc_id, toxic); all of ``docs`` give the document frequencies."""
    examples = labelled_examples(docs, labels, most_examples)
    telling = telling_terms(examples)
    found, n = term_documents(docs.select("text"), examples.vocabulary) if len(telling) else (np.empty(0), 0)
    weights = (np.log((n + 1) / (found + 1)) + 1) * np.where(telling, EMPHASIS, 1.0)
    plain = np.array([not telling[terms].any() for terms in examples.term_sets()], bool)
    rate = ((examples.labels * examples.votes)[plain].sum() + 0.05) / (examples.votes[plain].sum() + 1)
    kept = np.diff(examples.starts) > 0
    index = ToxicIndex(examples.vocabulary, weights, examples.labels[kept].astype(float), examples.ids[kept], examples.votes[kept], float(rate))
    index.add_counts(np.append(0, examples.starts[1:][kept]), examples.terms, examples.counts)
    return index


def score_toxicity(docs: DataFrame, index: ToxicIndex) -> DataFrame:
    """doc_id, ``score`` from 0 to 1 and ``evidence``, the ids of the nearest examples, nearest first.

    Texts that share no term with an example, as NULL and empty ones, get the rate
    among labelled documents without a telling term, and no evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scored = list(shared.value.scores(document_terms(batch.column("text"))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([s for s, _ in scored], pa.float64()),
                 pa.array([ids.tolist() for _, ids in scored], pa.list_(pa.int64()))], ["doc_id", "score", "evidence"])

    schema = docs.select("doc_id", F.lit(0.0).alias("score"), F.array().cast("array<long>").alias("evidence")).schema
    return docs.select("doc_id", "text").mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the fold that is held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    return score_toxicity(docs, build_index(docs, labels.where(fold(F.col("doc_id"), 5) != 0))).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
