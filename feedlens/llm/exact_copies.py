"""Exact copies among documents, found by composable polynomial fingerprints.

A text's fingerprint is its UTF-8 bytes read as the coefficients of a polynomial,
evaluated at several points modulo a prime.  Fingerprints compose: that of two
joined texts follows from their own and the second one's length.  A text is
therefore hashed as many short chunks side by side, however long it is, and the
chunk hashes are added up, each shifted by the length of what follows it.

Texts with equal fingerprints are then compared chunk by chunk.  Should two unlike
texts share a fingerprint, other points are tried, so groups always are exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.marks import possibly_among
from feedlens.llm.storage import stored
from feedlens.llm.words import text_bytes, text_slices
from feedlens.sources.tables import read_table

PRIME = (1 << 31) - 1
CHUNK = 256  # bytes hashed in one go; sums stay below 2**64
COMPARED_BYTES = 1 << 16  # bytes of a text that are compared at once
HOT_SHARE = 1000  # a group with more than a 1000th of all rows is hot, so at most 1000 groups are
#: Points at which the polynomials are evaluated; the next ones are used if two unlike texts agree at the first.
POINTS = tuple(tuple(int(x) for x in np.random.default_rng(seed).integers(1 << 30, PRIME, 3)) for seed in range(8))

#: The same groups as a DuckDB statement.
COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY coalesce(text, '')) AS keep_id,
       count(*) OVER (PARTITION BY coalesce(text, '')) AS group_size,
       row_number() OVER (PARTITION BY coalesce(text, '') ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
"""


def _powers(point: int, n: int) -> np.ndarray:
    """The first n powers of a point modulo the prime, built by doubling."""
    powers = np.ones(1, np.uint64)
    while len(powers) < n:
        step = np.uint64(int(powers[-1]) * point % PRIME)
        powers = np.concatenate([powers, powers * step % np.uint64(PRIME)])
    return powers[:n]


def combined(first: Sequence[int], second: Sequence[int], second_bytes: int, points: Sequence[int]) -> list[int]:
    """The values of two joined texts from their own values and the length of the second."""
    return [(a * pow(point, second_bytes, PRIME) + b) % PRIME for a, b, point in zip(first, second, points)]


def polynomial_values(texts: pa.Array, points: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each text its length in bytes and its polynomial's value at every point; NULL is empty."""
    data, bounds = text_bytes(texts)
    sizes = np.diff(bounds)
    values = np.zeros((len(sizes), len(points)), np.uint64)
    weights = np.stack([_powers(point, CHUNK)[::-1] for point in points], axis=1)
    for first, last in text_slices(bounds):
        n = sizes[first:last]
        chunks = -(-n // CHUNK)
        if not chunks.sum():
            continue
        # Zeros in front of a text fill its first chunk and leave the value as it is.
        ends = np.cumsum(chunks)
        shift = ends * CHUNK - (bounds[first + 1:last + 1] - bounds[first])
        padded = np.zeros(int(ends[-1]) * CHUNK, np.uint8)
        padded[np.arange(int(n.sum())) + np.repeat(shift, n)] = data[bounds[first]:bounds[last]]
        hashes = padded.reshape(-1, CHUNK).astype(np.uint64) @ weights % np.uint64(PRIME)
        following = np.repeat(ends, chunks) - np.arange(ends[-1]) - 1
        filled = np.flatnonzero(chunks)
        for k, point in enumerate(points):
            shifts = _powers(pow(point, CHUNK, PRIME), int(chunks.max()))
            shifted = hashes[:, k] * shifts[following] % np.uint64(PRIME)
            values[first + filled, k] = np.add.reduceat(shifted, (ends - chunks)[filled]) % np.uint64(PRIME)
    return sizes, values


def with_fingerprints(texts: DataFrame, points: Sequence[int], keep_text: bool = False) -> DataFrame:
    """Add ``fingerprint`` (length and polynomial values) to rows with a ``text``, which is dropped unless wanted."""
    kept = [field for field in texts.schema if keep_text or field.name != "text"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, values = polynomial_values(batch.column("text"), points)
            prints = np.column_stack([sizes.astype(np.uint64), values])
            width = 8 * prints.shape[1]
            prints = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(prints), [None, pa.py_buffer(prints.tobytes())])
            yield pa.RecordBatch.from_arrays([*(batch.column(field.name) for field in kept), prints.cast(pa.binary())],
                                             [*(field.name for field in kept), "fingerprint"])

    return texts.mapInArrow(add, T.StructType([*kept, T.StructField("fingerprint", T.BinaryType())]))


def _with_groups(rows: DataFrame, groups: DataFrame, n_rows: int) -> DataFrame:
    """Each row with the columns of its group, NULL for rows in none.

    The few hot groups reach every task, so that their rows can stay spread out.
    """
    columns = [c for c in groups.columns if c != "fingerprint"]
    is_hot = F.col("group_size") * HOT_SHARE > n_rows
    hot = groups.where(is_hot).select("fingerprint", F.struct(*columns).alias("hot"))
    others = groups.where(~is_hot).select(F.col("fingerprint").alias("key"), F.struct(*columns).alias("other"))
    spread = F.concat("fingerprint", F.encode(F.xxhash64("doc_id").cast("string"), "UTF-8"))
    found = F.coalesce("hot", "other")
    return (rows.join(F.broadcast(hot), "fingerprint", "left")
            .withColumn("key", F.when(F.col("hot").isNull(), F.col("fingerprint")).otherwise(spread))
            .join(others, "key", "left")
            .select(*rows.columns, *(found[c].alias(c) for c in columns)))


def _unlike_texts_agree(texts: DataFrame, groups: DataFrame, points: Sequence[int]) -> bool:
    """Whether any group holds two different texts.

    Only texts that may belong to a group are compared.  Every task first drops the chunks it has seen, so a text with many copies is
    sent once per task.
    """
    members = possibly_among(with_fingerprints(texts.select("text"), points, keep_text=True), "fingerprint", groups.select("fingerprint"))
    data = F.col("text").cast("binary")
    starts = F.sequence(F.lit(1), F.greatest(F.octet_length("text"), F.lit(1)), F.lit(COMPARED_BYTES))
    chunks = F.transform(starts, lambda start: F.substr(data, start, F.lit(COMPARED_BYTES)))
    versions = members.select("fingerprint", F.posexplode(chunks).alias("chunk", "content")).distinct().groupBy("fingerprint", "chunk").count()
    return not versions.where("count > 1").isEmpty()


def exact_copies(docs: DataFrame, points: Sequence[Sequence[int]] = POINTS) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Documents with the same text form a group.  The one with the largest doc_id
    stays (``kept``) and the others name it in ``keep_id``.  A NULL text counts
    as empty.  A NULL doc_id counts as the smallest.  Of rows repeated under one
    doc_id with the same text, one stays.  Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for chosen in points:
        rows = stored(with_fingerprints(texts.withColumn("text_sha256", F.sha2("text", 256)), chosen)
                      .withColumn("row", F.monotonically_increasing_id()), "fingerprints")
        n_rows = rows.count()
        groups = stored(rows.groupBy("fingerprint").agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "row")).alias("keep"))
                        .where("group_size > 1"), "copies")
        if not _unlike_texts_agree(texts, groups, chosen):
            break
    else:
        raise RuntimeError("unlike texts agree at all points; pass further points")
    alone = F.col("group_size").isNull()
    return _with_groups(rows, groups, n_rows).select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("keep.row"))).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The copies among all ``documents``."""
    return exact_copies(read_table(spark, tables_dir, "documents"))
