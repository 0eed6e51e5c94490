"""Tokens of two tokenizers aligned over the same text, and how often their tokens meet.

Every text is encoded by a byte-level tokenizer (A) and by a piece tokenizer (B).
Tokens of both that overlap in the text are linked.  Where a token of A and one of
B end at the same byte, the text is cut, so linked tokens fall into groups.

Groups are found by pointer jumping: each token points to the token that overlaps
it and reaches farthest right, and all tokens follow the pointers of their targets
until none moves.  Each then names its group's last token.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.packing import packed, unpacked
from feedlens.llm.storage import stored
from feedlens.llm.token_lengths import SPLIT_PATTERN, read_vocabulary
from feedlens.llm.words import text_bytes, text_slices
from feedlens.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
BLOCK_BYTES = 4 << 20  # text aligned at once; a longer document is a block of its own
MOST_REMEMBERED = 250_000  # distinct stretches of text a task keeps the tokens of
MOST_IDS = 1 << 16  # ids of a vocabulary
UNUSUAL = re.compile("[^\\x00-\u024f]")  # beyond Latin letters, Unicode versions differ in what is a letter
# A space beside other white space may be part of a longer token, so it is no place to cut.
WIDE_SPACE = re.compile(r"^\s|\s | \s| $")
CUT = re.compile(r" (?<=\S )(?=\s*\S)")


@dataclass
class Ragged:
    """Lists of numbers one after the other: list i is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, lists: list[list[int]]) -> Ragged:
        bounds = np.append(0, np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists))))
        return cls(np.fromiter(chain.from_iterable(lists), np.int64, int(bounds[-1])), bounds)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def take(self, chosen: np.ndarray) -> Ragged:
        """The chosen lists, in that order."""
        sizes = self.sizes[chosen]
        bounds = np.append(0, np.cumsum(sizes))
        return Ragged(self.values[np.arange(int(bounds[-1])) + np.repeat(self.bounds[chosen] - bounds[:-1], sizes)], bounds)

    def joined(self, bounds: np.ndarray) -> Ragged:
        """Neighbouring lists put together: new list i holds the lists from ``bounds[i]`` to ``bounds[i + 1]``."""
        return Ragged(self.values, self.bounds[bounds])

    def followed_by(self, other: Ragged) -> Ragged:
        return Ragged(np.concatenate([self.values, other.values]), np.concatenate([self.bounds, other.bounds[1:] + self.bounds[-1]]))


EMPTY = Ragged(np.empty(0, np.int64), np.zeros(1, np.int64))


def _byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies.

    Printable Latin-1 characters but the space stand for themselves; the other
    bytes take the code points from 256 on, in order.
    """
    own = [b for b in range(256) if chr(b).isprintable() and b != 32]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


def group_labels(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of A and of B the number, from 0, of its group.

    Both sides are given by the bytes at which their tokens end, and cover the
    same text.  A token of A that ends where one of B ends points to itself; every
    other token points to the token of the other side that holds its last byte.
    """
    n = len(a_ends)
    if not n:
        return a_ends, b_ends
    over_a = np.searchsorted(b_ends, a_ends)
    target = np.concatenate([np.where(b_ends[over_a] == a_ends, np.arange(n), n + over_a), np.searchsorted(a_ends, b_ends)])
    while True:
        farther = target[target]
        if np.array_equal(farther, target):
            break
        target = farther
    is_last = np.zeros(n + 1, np.int64)
    is_last[1:][target[:n]] = 1
    numbers = np.cumsum(is_last)[target]  # a group's number is how many groups end before it
    return numbers[:n], numbers[n:]


def links(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all overlapping tokens of A and B.

    Each stretch between two neighbouring token ends of either side lies in one
    token of A and one of B, and no two stretches lie in the same two tokens.
    """
    ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
    ends = ends[np.append(True, ends[1:] != ends[:-1])] if len(ends) else ends
    return np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)


class Encoders:
    """Both tokenizers, with a memory of the tokens of every stretch of text between two cuts.

    No token of either reaches from one stretch into the next, so a text's tokens,
    groups and links are those of its stretches.  Stretches that a tokenizer does not
    reproduce byte by byte have no tokens and are not ``faithful``.
    """

    def __init__(self, byte_vocabulary: bytes, piece_vocabulary: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        import sentencepiece
        import tiktoken
        import tokenizers
        self.a = tokenizers.Tokenizer.from_buffer(byte_vocabulary)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_vocabulary)
        alphabet = _byte_alphabet()
        names = {i: name for name, i in self.a.get_vocab(with_added_tokens=False).items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError("this piece vocabulary joins words, so texts can't be encoded stretch by stretch")
        ranks = {bytes(alphabet[c] for c in name): i for i, name in names.items()}
        self.a_plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.content = (
            Ragged.of([[alphabet[c] for c in names.get(i, "")] for i in range(max(names) + 1)]),
            Ragged.of([[int(piece[3:5], 16)] if self.b.is_byte(i) else list(piece.replace("▁", " ").encode())
                       for i, piece in enumerate(pieces)]),
        )
        self.names = np.array([f"{i}{separator}" for separator in ",|;" for i in range(MOST_IDS)], object)
        self.name_sizes = np.fromiter(map(len, self.names), np.int64, len(self.names))
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.tokens = [EMPTY, EMPTY]  # ids of A and of B for each stretch
        self.pairs = EMPTY  # linked ids, that of A in the upper half of the number
        self.n_groups = np.empty(0, np.int64)
        self.faithful = np.empty(0, bool)
        self.written: list[str] = []

    def _reproduced(self, tokens: Ragged, content: Ragged, data: Ragged) -> np.ndarray:
        """Which lists of tokens have exactly the bytes in ``data``."""
        given = content.take(tokens.values).joined(tokens.bounds)
        right = given.sizes == data.sizes
        same = np.flatnonzero(right)
        given, wanted = given.take(same), data.take(same)
        right[same] = np.add.reduceat(given.values != wanted.values, given.bounds[:-1]) == 0 if len(same) else True
        return right

    def _encode_a(self, stretches: list[str]) -> list[list[int]]:
        """Tokens of A.  Where all libraries agree on what a letter is, the fastest one with the same merges is used."""
        if not UNUSUAL.search("".join(stretches)):
            return [self.a_plain.encode_ordinary(" " + s) for s in stretches]
        return [self.a.encode(" " + s, add_special_tokens=False).ids if UNUSUAL.search(s) else self.a_plain.encode_ordinary(" " + s)
                for s in stretches]

    def _write(self, a: Ragged, b: Ragged, labels: tuple[np.ndarray, np.ndarray]) -> list[str]:
        """Each stretch's groups as ``a1,a2|b1;a3|b2,b3``, with a semicolon after the last."""
        a_ends, b_ends = (np.searchsorted(label, np.arange(label[-1] + 1), side="right") if len(label) else label for label in labels)
        a_at = np.arange(len(a.values)) + np.append(0, b_ends)[labels[0]]
        b_at = np.arange(len(b.values)) + a_ends[labels[1]]
        named = np.empty(len(a_at) + len(b_at), np.int64)
        named[a_at], named[b_at] = a.values, b.values
        named[a_at[a_ends - 1]] += MOST_IDS
        named[b_at[b_ends - 1]] += 2 * MOST_IDS
        text = "".join(self.names[named].tolist())
        bounds = np.append(0, np.cumsum(self.name_sizes[named]))[a.bounds + b.bounds].tolist()
        return [text[i:j] for i, j in zip(bounds[:-1], bounds[1:])]

    def _learn(self, stretches: list[str]) -> None:
        encoded = [Ragged.of(self._encode_a(stretches)),
                   Ragged.of(self.b.encode(stretches, num_threads=1))]
        texts = [b" " + s.encode() for s in stretches]
        data = Ragged(np.frombuffer(b"".join(texts), np.uint8), np.append(0, np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))))
        faithful = self._reproduced(encoded[0], self.content[0], data) & self._reproduced(encoded[1], self.content[1], data)
        for tokens in encoded:
            sizes = tokens.sizes * faithful
            tokens.values = tokens.values[np.repeat(faithful, tokens.sizes)]
            tokens.bounds = np.append(0, np.cumsum(sizes))
        a, b = encoded
        ends = self.ends(0, a), self.ends(1, b)
        labels = group_labels(*ends)
        n = int(labels[0][-1]) + 1 if len(labels[0]) else 0
        first_groups = np.append(labels[0], n)[a.bounds]
        self.written += self._write(a, b, labels)
        a_at, b_at = links(*ends)
        pairs = Ragged(a.values[a_at] << 32 | b.values[b_at], np.searchsorted(a_at, a.bounds))
        self.known.update(zip(stretches, range(len(self.faithful), len(self.faithful) + len(stretches))))
        self.tokens = [known.followed_by(new) for known, new in zip(self.tokens, encoded)]
        self.pairs = self.pairs.followed_by(pairs)
        self.n_groups = np.append(self.n_groups, np.diff(first_groups))
        self.faithful = np.append(self.faithful, faithful)

    def ends(self, side: int, tokens: Ragged) -> np.ndarray:
        """Where each token ends, in bytes from the start of the first text."""
        return np.cumsum(self.content[side].sizes[tokens.values])

    def stretches(self, texts: list[str]) -> Ragged:
        """The numbers of each text's stretches; none for texts that are empty or not reproduced."""
        if len(self.known) > MOST_REMEMBERED:
            self._forget()
        cut = [CUT.split(text) if WIDE_SPACE.search(text) else text.split(" ") if text else [] for text in texts]
        new = {s for own in cut for s in own}.difference(self.known)
        if new:
            self._learn(list(new))
        numbers = Ragged.of([list(map(self.known.__getitem__, own)) for own in cut])
        text_of = np.repeat(np.arange(len(texts)), numbers.sizes)
        unfaithful = np.bincount(text_of, ~self.faithful[numbers.values], len(texts)) > 0
        return Ragged(numbers.values[~unfaithful[text_of]], np.append(0, np.cumsum(numbers.sizes * ~unfaithful)))


def _text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts of consecutive documents, about BLOCK_BYTES of text at a time."""
    for batch in batches:
        texts = batch.column("text")
        for first, last in text_slices(text_bytes(texts)[1], BLOCK_BYTES):
            yield batch.column("doc_id")[first:last], [text or "" for text in texts[first:last].to_pylist()]


def align_tokens(docs: DataFrame, byte_vocabulary: bytes, piece_vocabulary: bytes) -> DataFrame:
    """The aligned tokens of every document: (doc_id, groups), a group being (a_ids, b_ids).

    Texts are encoded with a space in front and without special tokens.  NULL and
    empty texts, and texts that a tokenizer doesn't reproduce byte by byte, have no
    groups.  Rows repeated under one doc_id each give a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_vocabulary, piece_vocabulary))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = Encoders(*shared.value)
        for ids, texts in _text_blocks(batches):
            stretches = encoders.stretches(texts)
            sides = [tokens.take(stretches.values).joined(stretches.bounds) for tokens in encoders.tokens]
            labels = group_labels(encoders.ends(0, sides[0]), encoders.ends(1, sides[1]))
            n = int(labels[0][-1]) + 1 if len(labels[0]) else 0
            lists = [pa.ListArray.from_arrays(pa.array(np.searchsorted(label, np.arange(n + 1)), pa.int32()), pa.array(side.values, pa.int32()))
                     for side, label in zip(sides, labels)]
            first_groups = np.append(labels[0], n)[sides[0].bounds]
            groups = pa.ListArray.from_arrays(pa.array(first_groups, pa.int32()), pa.StructArray.from_arrays(lists, ["a_ids", "b_ids"]))
            yield pa.RecordBatch.from_arrays([ids, groups], ["doc_id", "groups"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        align, f"doc_id {id_type}, groups array<struct<a_ids: array<int>, b_ids: array<int>>>")


BLOCK_SCHEMA = """block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>,
    groups_sha256 array<string>, n_pairs array<long>, pairs binary, times binary, a_id array<int>, b_id array<int>, n array<long>"""


def _aligned_blocks(docs: DataFrame, byte_vocabulary: bytes, piece_vocabulary: bytes) -> DataFrame:
    """One row per block of documents: their counts, their linked id pairs, and the block's distinct pairs.

    ``a_id``, ``b_id`` and ``n`` list the block's distinct pairs.  ``pairs`` are positions in that list, those
    of each document one after the other, and ``times`` how often the document has them.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_vocabulary, piece_vocabulary))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = Encoders(*shared.value)
        block = TaskContext.get().partitionId() << 32
        for ids, texts in _text_blocks(batches):
            stretches = encoders.stretches(texts)
            linked = encoders.pairs.take(stretches.values).joined(stretches.bounds)
            codes, position, counts = np.unique(linked.values, return_inverse=True, return_counts=True)
            doc_of = np.repeat(np.arange(len(texts)), linked.sizes)
            pairs, times = np.unique(doc_of * len(codes) + position, return_counts=True)
            doc_of_pair = pairs // max(len(codes), 1)
            numbers, bounds = stretches.values.tolist(), stretches.bounds.tolist()
            written = ["".join(map(encoders.written.__getitem__, numbers[i:j]))[:-1] for i, j in zip(bounds[:-1], bounds[1:])]
            digests = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in written]
            per_text = [np.append(0, np.cumsum(n[stretches.values]))[stretches.bounds]
                        for n in (encoders.tokens[0].sizes, encoders.tokens[1].sizes, encoders.n_groups)]
            columns = [*map(np.diff, per_text), linked.sizes, digests, np.bincount(doc_of_pair, minlength=len(texts)),
                       packed(pairs - doc_of_pair * len(codes)), packed(times), (codes >> 32).astype(np.int32), codes.astype(np.int32), counts]
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([ids.to_pylist()], pa.list_(pa.int64())), *(pa.array([c]) for c in columns)],
                                             [field.split()[0] for field in BLOCK_SCHEMA.split(",")])
            block += 1

    return docs.select("doc_id", "text").mapInArrow(align, BLOCK_SCHEMA)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """How many links hold each pair of ids, and whether no other pair of its ``b_id`` has more."""
    pairs = blocks.select(F.explode(F.arrays_zip("a_id", "b_id", "n")).alias("pair")).select("pair.*")
    totals = pairs.groupBy("a_id", "b_id").agg(F.sum("n").alias("total"))
    most = totals.groupBy("b_id").agg(F.max("total").alias("most"))
    return totals.join(most, "b_id").select("a_id", "b_id", "total", (F.col("total") == F.col("most")).alias("is_best"))


def alignment_digests(docs: DataFrame, byte_vocabulary: bytes, piece_vocabulary: bytes) -> DataFrame:
    """Per document the size of its alignment, its digest, and how usual its links are in all documents.

    Columns: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose
    pair of ids is the most frequent of its B id), count_sum (sum over the links
    of how many links in all documents have the same pair), groups_sha256.

    Documents without tokens (see ``align_tokens``) have zeros and an empty digest.

    Blocks of documents ask for the counts of their distinct pairs only, so what
    is moved grows with the number of blocks and not with the number of tokens.
    """
    blocks = stored(_aligned_blocks(docs, byte_vocabulary, piece_vocabulary), "aligned-tokens")
    totals = stored(pair_counts(blocks), "pair-counts")
    asked = blocks.select("block", F.posexplode(F.arrays_zip("a_id", "b_id")).alias("position", "pair"))
    answers = (asked.select("block", "position", "pair.*").join(totals, ["a_id", "b_id"])
               .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("position", "total", "is_best"))).alias("answers")))
    counts = ["n_a", "n_b", "n_groups", "n_links"]
    answered = (blocks.select("block", "doc_id", *counts, "groups_sha256", "n_pairs", "pairs", "times").join(answers, "block", "left")
                .select("doc_id", *counts, "groups_sha256", "n_pairs", "pairs", "times",
                        F.col("answers.total").alias("total"), F.col("answers.is_best").alias("is_best")))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                pairs, times = unpacked(row["pairs"].as_py()), unpacked(row["times"].as_py())
                own = row["n_pairs"].values.to_numpy()
                doc_of = np.repeat(np.arange(len(own)), own)
                sums = []
                for name in ("is_best", "total"):
                    total = np.zeros(len(own), np.int64)
                    if len(pairs):
                        values = row[name].values.to_numpy(zero_copy_only=False).astype(np.int64)
                        np.add.at(total, doc_of, values[pairs] * times)
                    sums.append(pa.array(total))
                yield pa.RecordBatch.from_arrays(
                    [row["doc_id"].values, *(row[name].values for name in counts), *sums, row["groups_sha256"].values],
                    ["doc_id", *counts, "n_best", "count_sum", "groups_sha256"])

    return answered.mapInArrow(add_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def document_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment digests of all ``documents``; the vocabularies lie in the folder that TOKENIZER_DIR names by default."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabularies = [read_vocabulary(os.path.join(folder, name)) for name in (BYTE_VOCABULARY, PIECE_VOCABULARY)]
    return alignment_digests(read_table(spark, tables_dir, "documents"), *vocabularies)
