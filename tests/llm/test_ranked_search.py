"""Ranked search against scores worked out for every document."""

import math
import random
import re
from collections import Counter

import numpy as np

from feedlens.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, k=10):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs = sum(bool(c) for _, c in counted)
    n_terms = sum(sum(c.values()) for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    for item_id, text in items:
        scores = []
        for doc_id, count in counted:
            m = 10 + 90 * sum(count.values()) * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 8 * m))
                        for t in set(terms(text)) if count[t])
            if score:
                scores.append((-score, doc_id is not None, doc_id))
        yield from ((item_id, i + 1, doc_id, -score) for i, (score, _, doc_id) in enumerate(sorted(scores)[:k]))


def odd_docs(n=500):
    rng = random.Random(4)
    words = ["the", "The", "a", "é", "É", "don't", "x1", "1", "ж", "a b", "--", "\n", "_", "ñu"] + [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([0, 1, 5, 40, 300])))) for i in range(n)]
    rows += [(n + i, "the w1 w2 w3") for i in range(200)]  # many equal scores
    return rows + [(3, rows[3][1]), (3, rows[3][1]), (None, "w1 w2"), (n + 300, None), (n + 301, ""), (n + 302, "w5 " * 20_000)]


ITEMS = [(1, "the w1 w2"), (2, "W7 é É the the"), (3, "unknown"), (4, None), (5, ""), (6, "w1"), (6, "w5"), (None, "ж w9"),
         (7, " ".join(f"w{i}" for i in range(60))), (8, "don't x1 ... a")]


def test_search(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD_TERMS", 3000)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 30)  # several blocks of queries
    docs = spark.createDataFrame([(i, t, 0) for i, t in odd_docs()], "doc_id long, text string, score int").repartition(3)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    index = ranked_search.index_documents(docs)
    assert Counter(map(tuple, ranked_search.search(index, items).collect())) == Counter(plain_search(odd_docs(), ITEMS))
    assert ranked_search.search(index, items.limit(0)).count() == 0
    assert ranked_search.search(ranked_search.index_documents(docs.limit(0)), items).count() == 0


def test_accumulators_stop_without_losing_a_best_document():
    rng = np.random.default_rng(5)
    stopped = 0
    for _ in range(200):
        n, k = 60, 5
        postings = []
        for size in sorted(rng.integers(1, n, 8)):
            holders = np.sort(rng.choice(n, size, replace=False))
            postings.append((holders, rng.integers(1, 1 + 3000 // size, size)))
        scores = np.zeros(n, np.int64)
        for holders, added in postings:
            scores[holders] += added
        found, got = ranked_search.best_in_shard(postings, n, k)
        best = sorted(zip(-scores, range(n)))[:k]
        assert sorted(zip(-got, found))[:k] == [b for b in best if b[0]]
        stopped += len(found) < np.count_nonzero(scores)
    assert stopped > 20


def test_documents(spark, sf_small):
    tables = [spark.read.parquet(f"{sf_small}/{name}.parquet").collect() for name in ("documents", "benchmark")]
    docs, items = [(r.doc_id, r.text) for r in tables[0]], [(r.item_id, r.text) for r in tables[1]]
    assert set(map(tuple, ranked_search.best_documents_for_items(spark, sf_small).collect())) == set(plain_search(docs, items))
