"""The trie against a dictionary, and scores against counts made in plain Python."""

import math
from collections import Counter

import numpy as np
import pytest

from feedlens.llm import language_model as lm
from feedlens.llm.ngram_trie import RisingSequence, TrieLevel, quantise, restore
from feedlens.llm.packing import packed, unpacked
from feedlens.session import checkpoint_root, list_dir


@pytest.mark.parametrize("top", [5, 1000, 1 << 20, 1 << 45])
def test_rising_sequence(top):
    rng = np.random.default_rng(top)
    values = np.sort(rng.integers(0, top, 500).astype(np.uint64))
    sequence = RisingSequence(*RisingSequence.encode(values), len(values))
    assert (sequence[np.arange(500)] == values).all()
    asked = np.concatenate([values, rng.integers(0, top + top // 5 + 1, 2000).astype(np.uint64)])
    assert (sequence.successor(asked) == np.searchsorted(values, asked)).all()


def test_trie_level_finds_what_it_holds():
    rng = np.random.default_rng(3)
    pairs = np.unique(rng.integers(0, 300, (4000, 2)), axis=0)
    codes = rng.integers(1, 256, len(pairs)).astype(np.uint8)
    held = {tuple(p): i for i, p in enumerate(pairs.tolist())}
    asked = rng.integers(0, 310, (5000, 2))
    level = TrieLevel(pairs[:, 0], pairs[:, 1], codes)
    for questions in (asked, asked[np.argsort(asked[:, 0])]):
        found = level.find(questions[:, 0], questions[:, 1])
        assert found.tolist() == [held.get(tuple(p), -1) for p in questions.tolist()]
    assert (level.codes == codes).all()
    empty = np.empty(0, np.int64)
    assert TrieLevel(empty, empty, codes[:0]).find(asked[:, 0], asked[:, 1]).max() == -1


TEXTS = [None, "", "the cat sat on the mat", "The dog sat on the\tcat", "the cat", "a zebra", "the " * 30_000, "the cat", "on the mat"]


@pytest.mark.parametrize("shard_words", [3_000_000, 9_000])
def test_scores(spark, shard_words, monkeypatch):
    monkeypatch.setattr(lm, "SHARD_WORDS", shard_words)
    rows = [(i, t, i in (5, 8), 1) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean, score int").repartition(3)
    got = {r.doc_id: r for r in lm.score_texts(docs).collect()}
    texts = [(t or "").lower().split() + ["</s>"] for t in TEXTS]
    train = [t for t, row in zip(texts, rows, strict=True) if not row[2]]
    one = Counter(w for t in train for w in t)
    two = Counter(p for t in train for p in zip(["</s>", *t], t, strict=False))
    three = Counter(p for t in train for p in zip(["</s>", *t], t, t[1:], strict=False))
    n = sum(one.values())
    for (i, _, held_out, _), text in zip(rows, texts, strict=True):
        alone = [(one[w] + 1) / (n + len(one) + 1) for w in text]
        pair = [(two[h, w] + lm.SMOOTHING * p) / (one[h] + lm.SMOOTHING) for h, w, p in zip(["</s>", *text], text, alone, strict=False)]
        triple = pair[:1] + [(three[g, h, w] + lm.SMOOTHING * p) / (two[g, h] + lm.SMOOTHING)
                             for g, h, w, p in zip(["</s>", *text], text, text[1:], pair[1:], strict=False)]
        assert (got[i].held_out, got[i].n_tokens, got[i].train_tokens) == (held_out, len(text), n)
        assert got[i].n_known == sum(one[w] > 0 for w in text)
        assert got[i].base_score == pytest.approx(sum(map(math.log10, alone)))
        assert got[i].score == pytest.approx(sum(map(math.log10, triple)), abs=0.05 * len(text))


def test_the_word_before_last_counts(spark):
    # Texts made up for the test: after "b", x and y are equally frequent, but "a b" is always followed by x.
    rows = [(i, "a b x" if i % 2 else "c b y", False) for i in range(2000)] + [(5000, "a b x", True), (5001, "a b y", True)]
    got = {r.doc_id: r.score for r in lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    assert got[5000] - got[5001] > 0.3


def test_no_documents(spark):
    assert lm.score_texts(spark.createDataFrame([], "doc_id long, text string, held_out boolean")).count() == 0


def test_quantised_probabilities():
    values = np.linspace(0, -12, 1000)
    assert np.abs(restore(quantise(values).astype(float)) - values).max() < 0.025


def test_tables_of_questions_are_removed(spark):
    folder = f"{checkpoint_root(spark)}/feedlens"
    before = set(list_dir(spark, folder))
    docs = spark.createDataFrame([(1, "a b c", False), (2, "a b d", True)], "doc_id long, text string, held_out boolean")
    assert lm.score_texts(docs).count() == 2
    left = {name.rsplit("-", 1)[0] for name in set(list_dir(spark, folder)) - before}
    assert left == {"text-blocks", "word-counts", "pair-answers", "known-words", "triple-answers"}


@pytest.mark.parametrize("values", [[], [5], [3, 9, 9, 2, -7], [-2**63, 2**63 - 1, 0, -1]])
def test_packed_steps_give_the_numbers_back(values):
    assert unpacked(packed(np.array(values, np.int64), rising=True)).tolist() == values
