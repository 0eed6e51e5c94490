"""Score texts with a trigram language model learned from the corpus itself.

The model is an n-gram trie cut into shards.  Documents are packed into blocks
with a vocabulary of their own.  Each block asks the shards once about every
distinct word, then about every distinct pair of words, then about every
distinct triple, and scores its documents from the answers.  The contexts of
triples are positions in the level of pairs.  So counts from all training documents are used,
no task holds the whole model, and a frequent word costs one entry per block.

Probabilities are smoothed towards shorter contexts in proportion to a context's
count: p(w | gh) = (c(ghw) + m p(w | h)) / (c(gh) + m), p(w | h) = (c(hw) + m p(w)) / (c(h) + m)
and p(w) = (c(w) + 1) / (N + V + 1).  The first word of a text has only its start as context.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.ngram_trie import TrieLevel, quantise, restore
from feedlens.llm.packing import packed as _packed, unpacked as _unpacked
from feedlens.llm.storage import short_shuffles, stored, stored_briefly
from feedlens.llm.text_columns import fold
from feedlens.llm.words import mix, word_slices
from feedlens.sources.tables import read_table

BLOCK_WORDS = 1_000_000
SHARD_WORDS = 1_500_000
SMOOTHING = 600.0  # m above
END = mix(np.array([0], np.uint64), salt=99)[0]  # ends every text and is the context of its first word

# Words are positions in the vocabulary.  Binary columns hold packed arrays.
BLOCKS = ("block long, doc_id array<long>, held_out binary, n_tokens binary, words binary, "
          "vocabulary binary, counts binary, end long, n_words long")
# Questions about n-grams: each context with its count and number of successors, then the successors.
QUESTIONS = ["contexts", "context_totals", "lengths", "successors", "codes", "counts"]


def _array(batch: pa.RecordBatch, name: str, row: int) -> np.ndarray:
    return _unpacked(batch.column(name)[row].as_py())


def _arrays(values: list[np.ndarray], rising: bool = False) -> pa.Array:
    return pa.array([_packed(x, rising) for x in values], pa.binary())


def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents (doc_id, text, held_out) as blocks of about ``BLOCK_WORDS`` words, as ``BLOCKS`` says."""
    def packed(parts: list[tuple]) -> pa.RecordBatch:
        ids, held_out, sizes, hashes = (np.concatenate(x) for x in zip(*parts, strict=True))
        vocabulary, words = np.unique(hashes, return_inverse=True)
        counts = np.bincount(words[np.repeat(~held_out, sizes)], minlength=len(vocabulary))
        return pa.RecordBatch.from_arrays(
            [pa.array([uuid.uuid4().int >> 65], pa.int64()),
             pa.array([[None if np.isnan(i) else int(i) for i in ids] if ids.dtype.kind == "f" else ids.tolist()], pa.list_(pa.int64())),
             *(_arrays([x]) for x in (held_out, sizes, words)), _arrays([vocabulary.view(np.int64)], rising=True), _arrays([counts]),
             pa.array([np.searchsorted(vocabulary, END)], pa.int64()), pa.array([len(words)], pa.int64())],
            ["block", "doc_id", "held_out", "n_tokens", "words", "vocabulary", "counts", "end", "n_words"])

    parts, size = [], 0
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        held_out = batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
        for part in word_slices(batch.column("text")):
            last = part.first + len(part.counts)
            hashes = np.insert(part.hashes, part.bounds[1:], END)
            parts.append((ids[part.first:last], held_out[part.first:last], part.counts + 1, hashes))
            size += len(hashes)
            if size >= BLOCK_WORDS:
                yield packed(parts)
                parts, size = [], 0
    if parts:
        yield packed(parts)


def _by_shard(shards: np.ndarray, n: int, contexts: np.ndarray | int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts entries by shard and context, and the bounds of each shard in it."""
    order = np.argsort(shards << 44 | contexts, kind="stable")
    return order, np.searchsorted(shards[order], np.arange(n + 1))


def _column(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The arrays of a column joined, and the bounds of each row's array."""
    parts = [_unpacked(x) for x in table.column(name).to_pylist()]
    return np.concatenate(parts), np.cumsum([0, *map(len, parts)])


def _word_shards(vocabulary: np.ndarray, shards: int) -> np.ndarray:
    """Ranges of hashes, so that a sorted vocabulary is in the order of its shards."""
    return ((vocabulary.view(np.uint64) >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def count_words(blocks: DataFrame, shards: int) -> DataFrame:
    """(block, shard, ids, totals): number and training count of each word a block asked about.

    ``words_seen`` and ``tokens_seen`` on one row of each shard add up to the
    size of the training vocabulary and text.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in enumerate(batch.column("block").to_pylist()):
                words, counts = _array(batch, "vocabulary", row), _array(batch, "counts", row)
                order, bounds = _by_shard(_word_shards(words, shards), shards)
                parts = [order[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(shards, block)), pa.array(np.arange(shards)), _arrays([words[p] for p in parts], rising=True),
                     _arrays([counts[p] for p in parts])], ["block", "shard", "words", "counts"])

    def answer(table: pa.Table) -> pa.Table:
        asked, bounds = _column(table, "words")
        words, at = np.unique(asked, return_inverse=True)
        totals = np.bincount(at, _column(table, "counts")[0], len(words)).astype(np.int64)
        parts = [at[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        shard = table.column("shard")[0].as_py()
        first = np.arange(len(parts)) == 0
        return pa.table({
            "block": table.column("block"), "shard": table.column("shard"),
            "ids": _arrays([shard << 24 | p for p in parts], rising=True), "totals": _arrays([totals[p] for p in parts]),
            "words_seen": pa.array(np.where(first, (totals > 0).sum(), 0)), "tokens_seen": pa.array(np.where(first, totals.sum(), 0))})

    asked = blocks.select("block", "vocabulary", "counts").mapInArrow(ask, "block long, shard long, words binary, counts binary")
    return asked.groupBy("shard").applyInArrow(
        answer, "block long, shard long, ids binary, totals binary, words_seen long, tokens_seen long")


def _pairs(words: np.ndarray, sizes: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs (context * 2**32 + word) of a block, and the pair at each position."""
    contexts = np.empty(len(words), np.int64)
    contexts[1:] = words[:-1]
    contexts[np.cumsum(sizes) - sizes] = end
    return np.unique(contexts << 32 | words, return_inverse=True)


def _pair_shards(contexts: np.ndarray, words: np.ndarray, totals: np.ndarray, tokens: int, shards: int) -> np.ndarray:
    """A context's successors stay together, unless it is too frequent for one shard."""
    spread = (totals * shards // max(tokens, 1) + 1).astype(np.uint64)
    return ((mix(contexts.astype(np.uint64)) + mix(words.astype(np.uint64)) % spread) % np.uint64(shards)).astype(np.int64)


def _triples(at: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct triples (first pair * 2**32 + second pair) of a block, the positions that end one, and the triple at each."""
    later = np.ones(len(at), bool)
    later[np.cumsum(sizes) - sizes] = False
    places = np.flatnonzero(later)
    return *np.unique(at[places - 1] << 32 | at[places], return_inverse=True), places


def _dealt(shard_of: np.ndarray, shards: int, contexts: np.ndarray, *columns: np.ndarray) -> Iterator[list[np.ndarray]]:
    """For each shard its ``QUESTIONS``, from n-grams: context, its count, successor, code and count."""
    order, bounds = _by_shard(shard_of, shards, contexts)
    totals, *others = columns
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        part = order[a:b]
        first = np.flatnonzero(np.append(True, np.diff(contexts[part]) != 0)[:len(part)])
        yield [contexts[part[first]], totals[part[first]], np.diff(np.append(first, len(part))), *(x[part] for x in others)]


def _questions(parts: list[np.ndarray]) -> list[pa.Array]:
    """``QUESTIONS`` as columns.  Contexts rise, and so do most successors of a context."""
    return [_arrays([part], rising=name in ("contexts", "successors")) for name, part in zip(QUESTIONS, parts, strict=True)]


def _smoothed(counts: np.ndarray, shorter: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Codes of n-grams from their counts, the codes of the n-grams one word shorter and the counts of their contexts."""
    return quantise(np.log10((counts + SMOOTHING * 10 ** restore(shorter.astype(float))) / (totals + SMOOTHING)))


def _answered(asked: DataFrame, shards: int) -> DataFrame:
    """Build each shard's trie level from the training n-grams and look up all questions in it, as one row of ``answers`` per block.

    ``found`` has the codes of n-grams, 0 for those not in training, ``ids``
    their positions in the level and ``totals`` twice their counts, plus one for those
    with a position.  N-grams that only one block asks about have none: all texts that
    go on from them are in that block.
    """
    def answer(table: pa.Table) -> pa.Table:
        lengths, (successors, bounds) = _column(table, "lengths")[0], _column(table, "successors")
        contexts, ranks = np.unique(_column(table, "contexts")[0], return_inverse=True)
        ranks, totals = np.repeat(ranks, lengths), np.repeat(_column(table, "context_totals")[0], lengths)
        counts = _column(table, "counts")[0]
        trained = np.flatnonzero(counts > 0)
        ngrams = ranks[trained] << int(successors.max(initial=0)).bit_length() | successors[trained]
        order = np.argsort(ngrams)
        new = np.flatnonzero(np.append(True, np.diff(ngrams[order]) != 0)[:len(order)])
        held = trained[order[new]]
        counts = np.add.reduceat(counts[trained[order]], new, dtype=np.int64) if len(new) else new
        level = TrieLevel(contexts[ranks[held]], successors[held], _smoothed(counts, _column(table, "codes")[0][held], totals[held]))
        place = level.find(contexts[ranks], successors)
        # What is not in the level has position -1, the zero put behind the others.
        shared = np.append(np.bincount(place[place >= 0], minlength=len(counts)) > 1, False)[place]
        found, totals = np.append(level.codes, np.uint8(0))[place], np.append(counts, 0)[place] << 1 | shared
        ids = place * shards + table.column("shard")[0].as_py()
        parts = [slice(a, b) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return pa.table({"block": table.column("block"), "shard": table.column("shard"), "found": _arrays([found[p] for p in parts]),
                         "ids": _arrays([ids[p][shared[p]] for p in parts], rising=True), "totals": _arrays([totals[p] for p in parts])})

    return (asked.select("block", "shard", *QUESTIONS).groupBy("shard")
            .applyInArrow(answer, "block long, shard long, found binary, ids binary, totals binary"))


def _gathered(batch: pa.RecordBatch, row: int, name: str, column: str = "answers") -> np.ndarray:
    """The answers to a block, in the order of the shards."""
    answers = sorted(batch.column(column)[row].as_py(), key=lambda answer: answer["shard"])
    return np.concatenate([_unpacked(answer[name]) for answer in answers])


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text, held_out), learning from those not held out.

    A text is its words (A-Z as a-z) and one end token; NULL is empty.  Returns
    doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    ``base_score`` (sum of log10 p(w)) and ``score`` (sum of log10 p(w | two words before)).
    """
    packed_docs = docs.select("doc_id", "text", "held_out").mapInArrow(pack_blocks, BLOCKS)
    with short_shuffles(docs.sparkSession), stored_briefly(packed_docs, "packed-texts") as packed:
        shards = (packed.agg(F.sum("n_words")).first()[0] or 0) // SHARD_WORDS + 1
        counted = stored(count_words(packed, shards), "word-counts")
        blocks = stored(packed.drop("vocabulary", "counts"), "text-blocks")
    vocabulary, tokens = (x or 0 for x in counted.agg(F.sum("words_seen"), F.sum("tokens_seen")).first())
    answers = counted.groupBy("block").agg(F.collect_list(F.struct("shard", "ids", "totals")).alias("answers"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in enumerate(batch.column("block").to_pylist()):
                ids, totals = _gathered(batch, row, "ids"), _gathered(batch, row, "totals")
                words, sizes = _array(batch, "words", row), _array(batch, "n_tokens", row)
                held_out = _array(batch, "held_out", row).astype(bool)
                pairs, at = _pairs(words, sizes, batch.column("end")[row].as_py())
                counts = np.bincount(at[np.repeat(~held_out, sizes)], minlength=len(pairs))
                contexts, successors = pairs >> 32, pairs & 0xFFFFFFFF
                codes = quantise(np.log10((totals + 1) / (tokens + vocabulary + 1)))
                base = np.log10((totals + 1) / (tokens + vocabulary + 1))[words]
                starts = np.cumsum(sizes) - sizes
                of_pair = _pair_shards(ids[contexts], ids[successors], totals[contexts], tokens, shards)
                dealt = _dealt(of_pair, shards, ids[contexts], totals[contexts], ids[successors], codes[successors], counts)
                for shard, questions in enumerate(dealt):
                    one = shard == 0
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([block]), pa.array([shard], pa.int64()), *_questions(questions), *(_arrays([x]) for x in (
                            # The first row also carries what the block needs to score its documents later.
                            np.add.reduceat(base, starts) if one else base[:0],
                            np.add.reduceat((totals > 0)[words], starts, dtype=np.int64) if one else words[:0],
                            totals if one else totals[:0])), _arrays([ids if one else ids[:0]], rising=True)],
                        ["block", "shard", *QUESTIONS, "base_score", "n_known", "totals", "ids"])

    questions = "block long, shard long, " + ", ".join(f"{name} binary" for name in QUESTIONS)
    pairs_asked = blocks.drop("doc_id").join(answers, "block").mapInArrow(
        ask, questions + ", base_score binary, n_known binary, totals binary, ids binary")
    with short_shuffles(docs.sparkSession), stored_briefly(pairs_asked, "pair-counts") as asked:
        pair_answers = stored(_answered(asked, shards), "pair-answers")
        known = stored(asked.where("shard = 0").select("block", "base_score", "n_known", "totals", "ids"), "known-words")

    def pair_scores(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, ...]:
        """A block's pair at each position, and of each pair the successor's id, log10 p(w | h), id and count."""
        words, sizes = _array(batch, "words", row), _array(batch, "n_tokens", row)
        totals, ids = _array(batch, "totals", row), _array(batch, "ids", row)
        pairs, at = _pairs(words, sizes, batch.column("end")[row].as_py())
        contexts, successors = pairs >> 32, pairs & 0xFFFFFFFF
        order = _by_shard(_pair_shards(ids[contexts], ids[successors], totals[contexts], tokens, shards), shards, ids[contexts])[0]
        codes, counts, pair_ids = np.empty(len(pairs), np.int64), np.empty(len(pairs), np.int64), np.full(len(pairs), -1)
        answered = _gathered(batch, row, "totals")
        codes[order], counts[order] = _gathered(batch, row, "found"), answered >> 1
        pair_ids[order[answered & 1 == 1]] = _gathered(batch, row, "ids")
        unseen = np.log10((totals[successors] + 1) / (tokens + vocabulary + 1) * SMOOTHING / (totals[contexts] + SMOOTHING))
        return at, ids[successors], np.where(codes > 0, restore(codes.astype(float)), unseen), pair_ids, counts

    def seen_triples(batch: pa.RecordBatch, row: int, at: np.ndarray, successors: np.ndarray, pair_ids: np.ndarray,
                     counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Triples, their places and training counts in the block, which of them have a trained context that other blocks share, and the shards of those."""
        sizes, held_out = _array(batch, "n_tokens", row), _array(batch, "held_out", row).astype(bool)
        triples, triple_at, places = _triples(at, sizes)
        times = np.bincount(triple_at[np.repeat(~held_out, sizes)[places]], minlength=len(triples))
        asked = np.flatnonzero(pair_ids[triples >> 32] >= 0)
        first, last = triples[asked] >> 32, triples[asked] & 0xFFFFFFFF
        return triples, triple_at, places, times, asked, _pair_shards(pair_ids[first], successors[last], counts[first], tokens, shards)

    def ask_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in enumerate(batch.column("block").to_pylist()):
                at, successors, scores, pair_ids, counts = pair_scores(batch, row)
                triples, _, _, times, asked, of_triple = seen_triples(batch, row, at, successors, pair_ids, counts)
                first, last = triples[asked] >> 32, triples[asked] & 0xFFFFFFFF
                dealt = _dealt(of_triple, shards, pair_ids[first], counts[first], successors[last], quantise(scores)[last], times[asked])
                for shard, parts in enumerate(dealt):
                    yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([shard], pa.int64()), *_questions(parts)],
                                                     ["block", "shard", *QUESTIONS])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                sizes = _array(batch, "n_tokens", row)
                at, successors, shorter, pair_ids, counts = pair_scores(batch, row)
                triples, triple_at, places, times, asked, of_triple = seen_triples(batch, row, at, successors, pair_ids, counts)
                codes = np.zeros(len(triples), np.int64)
                own = np.flatnonzero((pair_ids[triples >> 32] < 0) & (times > 0))
                codes[own] = _smoothed(times[own], quantise(shorter)[triples[own] & 0xFFFFFFFF], counts[triples[own] >> 32])
                codes[asked[_by_shard(of_triple, shards, pair_ids[triples[asked] >> 32])[0]]] = _gathered(batch, row, "found", "triple_answers")
                first, last = triples >> 32, triples & 0xFFFFFFFF
                unseen = shorter[last] + np.log10(SMOOTHING / (counts[first] + SMOOTHING))
                scores = shorter[at]
                scores[places] = np.where(codes > 0, restore(codes.astype(float)), unseen)[triple_at]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[row].values, pa.array(_array(batch, "held_out", row).astype(bool)), pa.array(sizes, pa.int64()),
                     pa.array(_array(batch, "n_known", row), pa.int64()), pa.array(np.full(len(sizes), tokens), pa.int64()),
                     pa.array(_array(batch, "base_score", row)), pa.array(np.add.reduceat(scores, np.cumsum(sizes) - sizes))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    with_pairs = blocks.join(known, "block").join(
        pair_answers.groupBy("block").agg(F.collect_list(F.struct("shard", "found", "ids", "totals")).alias("answers")), "block")
    # The questions are stored first, so that the files of the joins before them are gone when they are dealt to the shards.
    with short_shuffles(docs.sparkSession), stored_briefly(with_pairs.drop("doc_id").mapInArrow(ask_triples, questions), "triple-counts") as asked:
        triple_answers = stored(_answered(asked, shards).select("block", "shard", "found"), "triple-answers")
    return with_pairs.join(triple_answers.groupBy("block").agg(F.collect_list(F.struct("shard", "found")).alias("triple_answers")), "block").mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents, learning from six of seven folds."""
    docs = read_table(spark, tables_dir, "documents")
    return score_texts(docs.select("doc_id", "text", (fold(F.col("doc_id"), 7) == 2).alias("held_out")))
