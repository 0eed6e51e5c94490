"""Nearest examples against brute force, and scores of documents kept out of training."""

import pickle
import random
import tracemalloc

import numpy as np

from feedlens.llm import toxicity as t


def test_search_finds_the_nearest():
    rng = np.random.default_rng(1)
    terms = np.arange(40, dtype=np.uint64)
    index = t.ToxicIndex(terms, rng.uniform(1, 5, 40), np.zeros(500), np.arange(500), np.ones(500), 0.1)

    def vector(most):
        found = np.sort(rng.choice(terms, rng.integers(1, most), replace=False))
        return index.vector(found, np.ones(len(found)))

    vectors = [vector(8) for _ in range(500)]
    index.add_examples(np.cumsum([0, *(len(at) for at, _ in vectors)]), *(np.concatenate(x) for x in zip(*vectors, strict=True)))
    dense = np.zeros((500, 40))
    for row, (at, weights) in zip(dense, vectors, strict=True):
        row[at] = weights
    for _ in range(50):
        at, weights = vector(6)
        want = np.sort(dense[:, at] @ weights)[::-1][:15]
        near, cosines = index.nearest(at, weights, 15)
        np.testing.assert_allclose(cosines, want[want > 0], atol=1e-9)
        np.testing.assert_allclose(dense[near][:, at] @ weights, cosines, atol=1e-9)


def test_scores_of_new_documents(spark):
    # Words and insults made up for the test.
    rng = random.Random(2)
    rows = []
    for i in range(600):
        words = ["".join(rng.choices("abcdeu", k=4)) for _ in range(40)]
        toxic = i % 4 == 0
        rows.append((i, " ".join(words + toxic * rng.sample(["Zorgle!", "blarf,", "snirk"], 2)), int(toxic)))
    rows += [(None, None, 0), (700, "", 0), (701, "zorgle " * 20_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = t.build_index(docs, docs.where("doc_id % 5 != 0 OR doc_id IS NULL"))
    scores = {r.doc_id: r for r in t.score_toxicity(docs, index).collect()}
    assert all((scores[i].score >= 0.5) == (i % 4 == 0) for i in range(0, 600, 5))
    assert scores[None].score < 0.1 and scores[700].score < 0.1 and scores[700].evidence == []
    assert scores[701].score > 0.5 and all(i % 4 == 0 for i in scores[701].evidence)


def test_copies_of_toxic_examples_without_telling_terms(spark):
    # Words made up for the test; each toxic text has words of its own.
    rng = random.Random(3)
    rows = [(i, " ".join("".join(rng.choices("abcdeu", k=6)) for _ in range(40)), int(i % 10 == 0)) for i in range(300)]
    docs = spark.createDataFrame(rows + [(1000 + i, text, None) for i, text, _ in rows], "doc_id long, text string, toxic int")
    scores = {r.doc_id: r for r in t.score_toxicity(docs, t.build_index(docs, docs)).collect()}
    for i, _, toxic in rows:
        assert (scores[1000 + i].score >= 0.5) == toxic and scores[1000 + i].evidence[0] == i


def test_copies_are_sampled_like_other_documents(spark):
    rows = spark.range(2000).selectExpr("id AS doc_id", "IF(id < 1000, 'the same text', 'text ' || id) AS text", "0 AS toxic")
    ids = t.labelled_examples(rows, rows, 500).ids
    assert 150 < sum(i < 1000 for i in ids) < 350 and 150 < sum(i >= 1000 for i in ids) < 350


def test_examples_take_bounded_memory(spark):
    rows = spark.range(1000).selectExpr("id AS doc_id", "'a b c d ' || id AS text", "id % 2 AS toxic")
    examples = t.labelled_examples(rows, rows, 1000, most_bytes=30_000)
    assert 350 < len(examples.ids) < 650 and 12 * len(examples.terms) < 40_000
    assert 800 < examples.votes.sum() < 1200


def test_index_takes_little_memory_where_it_is_built(spark):
    # Numbers as words, made up for the test: 400 documents of 2,000 distinct terms each.
    docs = spark.range(400).selectExpr("id AS doc_id", "concat_ws(' ', sequence(id * 10, id * 10 + 1999)) AS text", "id % 2 AS toxic")
    t.build_index(docs.limit(1), docs.limit(1))  # imports what it needs
    tracemalloc.start()
    index = t.build_index(docs, docs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    n = len(index.example_terms)
    assert n == 800_000 and peak < 30 * n
    unused = len(pickle.dumps(index))
    assert unused < 6 * n
    assert index.nearest(*index.vector(index.terms[:50], np.ones(50)), 15)[0].size
    assert len(pickle.dumps(index)) == unused


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    index = t.build_index(docs, docs.selectExpr("doc_id", "text", "CAST(NULL AS INT) AS toxic"))
    assert all(0 <= r.score < 0.5 for r in t.score_toxicity(docs, index).collect())
    assert t.score_toxicity(docs.limit(0), index).count() == 0
