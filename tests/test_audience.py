"""Follower growth, retention, lookalike names and post search."""

import math
import re
from collections import Counter

import pytest
from feedlens.operators.audience import follower_growth, lookalike_posters
from feedlens.operators.post_search import search_posts
from feedlens.plans import audience


def test_months_without_posts(spark):
    posts = spark.createDataFrame([(1, "a", 5), (2, "a", 9), (3, "a", 7), (4, "a", None), (5, None, 1), (6, "b", 3)],
                                  "ind long, poster_name string, follower_count long")
    places = spark.sql("""SELECT * FROM VALUES (1, TIMESTAMP '2020-11-30 23:59:59'), (2, TIMESTAMP '2021-02-01 00:00:00'),
        (3, TIMESTAMP '2021-02-01 00:00:00'), (4, TIMESTAMP '2022-01-01 00:00:00'), (6, NULL) AS t(ind, timestamp)""")
    rows = [(str(r.month), r.posts, r.followers, r.change) for r in follower_growth(posts, places).orderBy("month").collect()]
    assert rows == [("2020-11-01", 1, 5, None), ("2020-12-01", 0, 5, 0), ("2021-01-01", 0, 5, 0), ("2021-02-01", 2, 9, 4)]


def one_apart(a, b):
    """Whether one inserted, deleted or replaced character makes two texts equal."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_lookalikes_match_brute_force(spark):
    names = ["anna", "Anna ", "ana", "annna", "anne", "an na", "a", "b", "é", "ab", "ba", "aab", "", " ", None, "😀nna", "ann", "hanna", "annah"]
    rows = [(name, None if i % 4 == 3 else i % 3) for i, name in enumerate(names)]
    posters = {}
    for name, followers in rows:
        label = re.sub(r"[ \t\r\n]+", " ", (name or "").strip(" \t\r\n")).lower()
        if label:
            posters[label] = max(posters.get(label, -1), -1 if followers is None else followers)
    want = Counter()
    for a in posters:
        for b in posters:
            if one_apart(a, b) and (-posters[a], a) < (-posters[b], b):
                want[a, b, *(None if posters[x] < 0 else posters[x] for x in (a, b))] += 1
    got = lookalike_posters(spark.createDataFrame(rows, "poster_name string, follower_count long"))
    assert Counter(tuple(r) for r in got.collect()) == want


def test_lookalikes_of_the_source(spark, sf_medium):
    rows = audience.run_lookalike_posters(spark, sf_medium).collect()
    assert rows and all(one_apart(r.poster_name, r.lookalike) for r in rows)


def test_search_matches_brute_force(spark):
    texts = ["Red shoes, red hat", "blue hat", None, "", "RED", "a blue-red Été", "hat " * 50, "red shoes", "red shoes", "...", "x1 y2"]
    phrases = ["red shoes", "hat", "été", "x1 hat hat", "nothing", "--"]
    words = [re.findall(r"[^\W_]+", (t or "").lower()) for t in texts]
    filled = [w for w in words if w]
    mean = sum(map(len, filled)) / len(filled)
    got = search_posts(spark.createDataFrame(list(enumerate(texts)), "ind long, text string"),
                       spark.createDataFrame([(p,) for p in phrases * 2], "phrase string"), 3)
    found = {}
    for row in got.orderBy("phrase", "rank").collect():
        found.setdefault(row.phrase, []).append((row.ind, row.score))
    for phrase in phrases:
        scores = Counter()
        for word in set(re.findall(r"[^\W_]+", phrase)):
            n = sum(word in w for w in words)
            for i, own in enumerate(words):
                if times := own.count(word):
                    scores[i] += math.log(1 + (len(filled) - n + 0.5) / (n + 0.5)) * 2.2 * times / (times + 0.3 + 0.9 * len(own) / mean)
        best = sorted(((i, s) for i, s in scores.items()), key=lambda x: (-round(x[1], 9), x[0]))[:3]
        assert [i for i, _ in found.get(phrase, [])] == [i for i, _ in best]
        assert [s for _, s in found.get(phrase, [])] == pytest.approx([s for _, s in best])


def test_search_of_no_posts(spark):
    posts = spark.createDataFrame([], "ind long, text string")
    assert search_posts(posts, spark.createDataFrame([("a",)], "phrase string")).count() == 0


def test_search_of_the_source(spark, sf_medium):
    rows = audience.run_search_posts(spark, sf_medium).collect()
    assert rows and max(r.rank for r in rows) == 10 and len({(r.phrase, r.ind) for r in rows}) == len(rows)
