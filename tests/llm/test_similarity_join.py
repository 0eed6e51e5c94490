"""The similarity join against all pairs compared one by one."""

import random

import numpy as np
import pytest

from feedlens.llm import similarity_join as s


def plain_groups(texts, width, percent):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1)))})
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(x), g) for x, g in zip(sets, group, strict=True)]


@pytest.fixture(scope="module")
def texts():
    # Near copies made up for the test: chains of small edits from a few originals.
    rng = random.Random(11)
    out = [None, "", " \n", "One", "one", "one two", "two one", "word " * 30_000]
    for _ in range(12):
        words = [rng.choice("abcdefghijklmnop") + rng.choice("xyz") for _ in range(rng.randint(8, 150))]
        for _ in range(15):
            out.append(" ".join(words))
            words = list(words)
            for _ in range(rng.randint(0, 1 + len(words) // 60)):
                words[rng.randrange(len(words))] = rng.choice("qrst")
    rng.shuffle(out)
    return out


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
@pytest.mark.parametrize("block", [1_500, 7])
def test_groups_match_brute_force(spark, texts, width, percent, block, monkeypatch):
    monkeypatch.setattr(s, "BLOCK_SETS", block)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    rows = s.similar_documents(docs.repartition(5), width, percent).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == plain_groups(texts, width, percent)


def signed(sets, percent):
    found, owners = s.signatures(sets, percent)
    return [set(found[owners == i].tolist()) for i in range(len(sets))]


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_signature(percent):
    rng = np.random.default_rng(0)
    for _ in range(3000):
        size = int(rng.integers(1, 400))
        base = np.unique(rng.integers(0, 1 << 62, size).astype(np.uint64))
        changes = int(rng.integers(0, 1 + len(base) * (100 - percent) // 100))
        other = np.unique(np.append(base[changes:], rng.integers(0, 1 << 62, int(rng.integers(0, changes + 1))).astype(np.uint64)))
        common = len(np.intersect1d(base, other))
        if 100 * common >= percent * (len(base) + len(other) - common):
            assert len(set.intersection(*signed([base, other], percent)))


def test_no_documents(spark):
    assert s.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sketches_differ_no_more_than_sets():
    rng = np.random.default_rng(3)
    for _ in range(300):
        a, b = (np.unique(rng.integers(0, 900, int(rng.integers(1, 700))).astype(np.uint64)) for _ in range(2))
        words = min(s.sketch_words(len(a)), s.sketch_words(len(b)))
        bits = [s.folded(s.sketch(x, s.sketch_words(len(x))), words) for x in (a, b)]
        assert np.array_equal(bits[0], s.sketch(a, words))
        assert np.bitwise_count(bits[0] ^ bits[1]).sum() <= len(np.setxor1d(a, b))


def test_large_sets_are_told_apart_beside_small_ones():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 1 << 62, n).astype(np.uint64)) for n in [60] + [9_000] * 12]
    sets.append(sets[-1][50:])
    sketches = [s.sketch(x, s.sketch_words(len(x))) for x in sets]
    links = s.linked_sets(sketches, np.array([len(x) for x in sets]), np.zeros(len(sets), int), 80)
    assert [(int(i), int(j)) for i, j in links] == [(12, 13)]


def test_signatures_of_several_ranges_travel_together(spark, texts, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = []
    for least in (24, 2):
        monkeypatch.setattr(s, "LEAST_SHARDS", least)
        found.append({tuple(r) for r in s.candidate_groups(docs, 3, 90, 12).collect()})
    assert found[0] == found[1] and len(found[0]) > 10
