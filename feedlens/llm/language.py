"""Language identification by sparse logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed character n-grams (one to three
characters).  Document frequencies come from all training documents.  The
weights are learned by follow-the-regularised-leader with an elastic-net
penalty, which leaves most of them zero, on a bounded sample of documents per
language; a temperature fitted on a part kept aside makes the probabilities
honest.  Prediction is one pass over the texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.text_columns import fold
from feedlens.sources.tables import read_table

BUCKETS = 1 << 16
SAMPLE_PER_LANGUAGE = 400  # documents the weights are learned from, about
EPOCHS = 4
SLICE_CHARS = 1 << 18
UNKNOWN = "und"


def ngram_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashed n-grams of consecutive texts: first text, buckets and each text's bounds in them.

    Case is folded.  Two line feeds after each text keep n-grams within it.
    """
    pending, size, first = [], 0, 0
    for i, text in enumerate(texts.to_pylist()):
        pending.append((text or "").lower())
        size += len(pending[-1])
        if size >= SLICE_CHARS or i == len(texts) - 1:
            codes = np.frombuffer(("\n\n".join(pending) + "\n\n\n\n").encode("utf-32-le", "replace"), np.uint32)
            one, two, three = codes[:-2], codes[1:-1], codes[2:]
            grams = np.empty((len(one), 3), np.uint32)
            grams[:, 0] = one * np.uint32(2654435761)
            grams[:, 1] = (grams[:, 0] ^ two) * np.uint32(2246822519)
            grams[:, 2] = (grams[:, 1] ^ three) * np.uint32(3266489917)
            ends = np.cumsum([len(t) + 2 for t in pending])
            yield first, (grams >> np.uint32(16)).ravel(), 3 * np.concatenate([[0], ends])
            pending, size, first = [], 0, i + 1


@dataclass
class LanguageModel:
    """Learned languages with the weight of each bucket for each of them."""

    languages: list[str]
    weights: np.ndarray  # (buckets, languages), document frequency and temperature included
    bias: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Most probable language (as a position) and its probability for each text."""
        best, probability = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for first, buckets, bounds in ngram_slices(texts):
            sums = np.stack([np.add.reduceat(w[buckets], bounds[:-1], dtype=np.float64) for w in self.weights.T], 1)
            logits = sums / np.diff(bounds)[:, None] + self.bias
            shares = np.exp(logits - logits.max(1, keepdims=True))
            shares /= shares.sum(1, keepdims=True)
            best[first:first + len(shares)] = shares.argmax(1)
            probability[first:first + len(shares)] = shares.max(1)
        return best, probability


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, and the number of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            n += len(batch)
            for _, buckets, bounds in ngram_slices(batch.column(0)):
                for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                    seen = np.zeros(BUCKETS, bool)
                    seen[buckets[start:end]] = True
                    found += seen
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(found[used], n))], ["bucket", "docs"])

    rows = texts.mapInArrow(count, "bucket long, docs long").groupBy("bucket").agg(F.sum("docs").alias("docs")).toPandas()
    found = np.zeros(BUCKETS + 1, np.int64)  # the last place holds the number of texts, sent as bucket -1
    found[rows["bucket"].to_numpy()] = rows["docs"].to_numpy()
    return found[:-1], int(found[-1])


def training_sample(labelled: DataFrame, per_language: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """(language, buckets, shares) of about ``per_language`` whole documents each, chosen by a hash of all columns."""
    counts = labelled.groupBy("lang").count().collect()
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for row in counts for x in (row["lang"], min(1.0, per_language / row["count"]))])
    position = F.pmod(F.xxhash64(*labelled.columns), F.lit(1 << 30)) / F.lit(float(1 << 30))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for _, buckets, bounds in ngram_slices(batch.column("text")):
                for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                    which, n = np.unique(buckets[start:end], return_counts=True)
                    packed.append(which.astype(np.uint32).tobytes() + (n / (end - start)).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(packed, pa.binary())], ["lang", "vector"])

    rows = (labelled.where(position < F.try_element_at(share, F.col("lang"))).select("lang", "text")
            .mapInArrow(vectors, "lang string, vector binary").collect())
    return [(r["lang"], np.frombuffer(r["vector"], np.uint32, len(r["vector"]) // 8),
             np.frombuffer(r["vector"], np.float32, offset=len(r["vector"]) // 2)) for r in sorted(rows)]


def follow_the_regularised_leader(examples: list[tuple[int, np.ndarray, np.ndarray]], classes: int,
                                  rate: float = 0.5, l1: float = 0.02, l2: float = 0.001) -> np.ndarray:
    """Weights (buckets + 1, classes) of a multinomial logistic regression; the last row is the bias."""
    used = np.unique(np.concatenate([at for _, at, _ in examples]))  # other buckets keep the weight 0
    z, squares = np.zeros((len(used), classes), np.float32), np.zeros((len(used), classes), np.float32)
    examples = [(label, np.searchsorted(used, at), values) for label, at, values in examples]

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((1 + np.sqrt(squares[at])) / rate + l2)

    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(examples)):
            label, at, values = examples[i]
            now = weights(at)
            logits = values @ now
            shares = np.exp(logits - logits.max())
            shares /= shares.sum()
            shares[label] -= 1
            gradient = np.outer(values, shares)
            new_squares = squares[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(new_squares) - np.sqrt(squares[at])) / rate * now
            squares[at] = new_squares
    learned = np.zeros((BUCKETS + 1, classes), np.float32)
    learned[used] = weights(slice(None))
    return learned


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits under which the labels are likeliest."""
    def loss(t: float) -> float:
        scaled = logits / t
        top = scaled.max(1)
        return float(np.mean(top + np.log(np.exp(scaled - top[:, None]).sum(1)) - scaled[np.arange(len(labels)), labels]))
    return min(np.geomspace(0.05, 20, 121), key=loss) if len(labels) else 1.0


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Learn every language of (text, lang) rows; rows with NULL in either are left out.  None without any.

    The weights take under a megabyte for each language.

    With a doc_id, copies of a text are sampled one by one, else all or none.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    found, n = document_frequencies(labelled.select("text"))
    sample = training_sample(labelled, per_language)
    if not sample:
        return None
    inverse = np.log((n + 1) / (found + 1)) + 0.1
    languages = sorted({lang for lang, _, _ in sample})
    scale = 30.0  # brings vectors of shares to about unit length
    examples = [(languages.index(lang), np.append(at, BUCKETS), np.append(share * inverse[at] * scale, 1.0))
                for lang, at, share in sample]
    aside = examples[::5] if len(examples) >= 50 else examples
    learned = follow_the_regularised_leader([e for i, e in enumerate(examples) if i % 5 or len(examples) < 50], len(languages))
    logits = np.array([values @ learned[at] for _, at, values in aside])
    temperature = fit_temperature(logits, np.array([label for label, _, _ in aside]))
    return LanguageModel(languages, (learned[:-1] * inverse[:, None] * scale / temperature).astype(np.float32),
                         learned[-1] / temperature)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` (doc_id, text, ...) as doc_id, lang_pred and score.

    NULL texts, texts without a letter, and all texts if there is no model give
    ``und`` with score 0.
    """
    rows = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    schema = rows.select("doc_id", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    if model is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in batches:
            known = batch.column("has_letter").to_numpy(zero_copy_only=False)
            best, probability = shared.value.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[np.where(known, best, -1)], pa.string()),
                 pa.array(np.where(known, probability, 0.0))], ["doc_id", "lang_pred", "score"])

    return rows.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned without the fold that is held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs.select("doc_id", "text", "lang").where(fold(F.col("doc_id"), 4) != 2))
    found = identify(docs, model)
    return found.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")
