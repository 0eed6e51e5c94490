"""Exact histogram of encoded document lengths, and what each context limit keeps.

Documents are encoded with a given tokenizer and counted by length.  The
histogram has one row per distinct length, however many documents there are.
Sums from the longest length down then answer, for every context limit, how
many documents are cut and how many tokens remain.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.sources.tables import read_table

# The split pattern that belongs to the byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WIDE_SPACE = re.compile(r"\s \s| $")
MOST_VOCABULARY_BYTES = 64 << 20
MOST_REMEMBERED = 300_000  # pieces a task keeps the length of
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"


def read_vocabulary(path: str) -> bytes:
    """The rank file's content, checked to be small enough to send to every task."""
    size = os.path.getsize(path)
    if size > MOST_VOCABULARY_BYTES:
        raise ValueError(f"{path} has {size} bytes; a vocabulary of at most {MOST_VOCABULARY_BYTES} is expected")
    with open(path, "rb") as file:
        return file.read()


class PieceLengths(dict):
    """Token count of a space and the run of text up to the next space, worked out once.

    No token reaches across the start of such a piece, so a text's length is the
    sum over its pieces; only white space on both sides of a space forms tokens
    across it, and such texts are encoded whole.  The memory starts afresh when
    it is full.
    """

    def __init__(self, vocabulary: bytes):
        import tiktoken
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, vocabulary.splitlines())}
        encoding = tiktoken.Encoding("lengths", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.encode = encoding.encode_ordinary

    def __missing__(self, piece: str) -> int:
        if len(self) >= MOST_REMEMBERED:
            self.clear()
        self[piece] = n = len(self.encode(" " + piece))
        return n

    def of(self, text: str) -> int:
        if WIDE_SPACE.search(text):
            return len(self.encode(text))
        first, *rest = text.split(" ")
        return len(self.encode(first)) + sum(map(self.__getitem__, rest))


def encoded_lengths(texts: DataFrame, vocabulary: bytes) -> DataFrame:
    """Number of documents per encoded length: (n_tokens, n_docs).

    ``texts`` has one string column.  NULL and empty texts have length 0.
    Each task adds up its own documents first.
    """
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = PieceLengths(shared.value)
        totals: dict[int, int] = {}
        for batch in batches:
            for text in batch.column(0):
                n = lengths.of(text.as_py() or "")
                totals[n] = totals.get(n, 0) + 1
        yield pa.RecordBatch.from_arrays([pa.array(np.fromiter(x, np.int64, len(totals))) for x in (totals, totals.values())],
                                         ["n_tokens", "n_docs"])

    return (texts.mapInArrow(count, "n_tokens long, n_docs long")
            .groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs")))


def context_totals(histogram: DataFrame) -> DataFrame:
    """For each length taken as the context limit, what a corpus cut there holds.

    ``docs_over`` and ``tokens_over`` count documents longer than the limit;
    ``kept_tokens`` is the total after cutting; ``docs_share`` is the share of
    documents that fit, so the first row with ``docs_share`` >= q is the
    q-quantile.  An empty histogram gives no rows.
    """
    longer = Window.orderBy(F.col("n_tokens").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    tokens = F.col("n_tokens") * F.col("n_docs")
    return (
        histogram.select("*", F.coalesce(F.sum("n_docs").over(longer), F.lit(0)).alias("docs_over"),
                         F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("tokens_over"),
                         F.sum("n_docs").over(everything).alias("all_docs"), F.sum(tokens).over(everything).alias("all_tokens"))
        .select("n_tokens", "n_docs", "docs_over", "tokens_over",
                (F.col("all_tokens") - F.col("tokens_over") + F.col("docs_over") * F.col("n_tokens")).alias("kept_tokens"),
                (1 - F.col("docs_over") / F.col("all_docs")).alias("docs_share"))
    )


def kept_at(totals: DataFrame, limit: int) -> int:
    """Tokens that remain when every document is cut at ``limit``, for any limit."""
    row = totals.agg(F.sum(F.col("n_docs") * F.least("n_tokens", F.lit(limit)))).first()
    return row[0] or 0


def document_token_lengths(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Length histogram of all documents with totals for each context limit.

    The vocabulary defaults to the byte-level one in the folder TOKENIZER_DIR names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    texts = read_table(spark, tables_dir, "documents").select("text")
    return context_totals(encoded_lengths(texts, read_vocabulary(path)))
