"""Benchmark search against a plain edit distance over every place in every text."""

import random

from feedlens.llm import decontamination as d


def plain_distance(item, text):
    costs = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        previous, costs[0] = costs[0], i
        for j, b in enumerate(text, 1):
            previous, costs[j] = costs[j], min(previous + (a != b), costs[j] + 1, costs[j - 1] + 1)
    return min(costs)


def changed(rng, text, edits):
    text = bytearray(text)
    for _ in range(edits):
        at = rng.randrange(1, len(text) - 1)
        how = rng.randrange(3)
        if how == 0:
            text[at] = rng.choice(b"xyz")
        elif how == 1:
            del text[at]
        else:
            text.insert(at, rng.choice(b"xyz"))
    return bytes(text)


def words(rng, n):
    return b" ".join(bytes(rng.choices(b"abcdeu", k=rng.randint(2, 7))) for _ in range(n))


def test_every_occurrence_within_the_budget_is_found():
    rng = random.Random(3)
    items = [words(rng, rng.randint(9, 25)) for _ in range(12)]
    index = d.ItemIndex(list(range(12)), items)
    texts = []
    for i in range(60):
        item = items[i % 12]
        planted = changed(rng, item, rng.randint(0, len(item) // 7))
        texts.append(b" ".join([words(rng, rng.randint(0, 15)), planted, words(rng, rng.randint(0, 15))]))
    got = {(t, i): edits for t, i, edits, _ in index.search(texts)}
    want = {(t, i): n for t, text in enumerate(texts) for i, item in enumerate(items)
            if (n := plain_distance(item, text)) <= index.budgets[i]}
    assert got == want
    assert len(want) > 20


ITEM = "The quick brown fox jumps over the lazy dog near the river bank."
DOCS = [(1, None), (2, ""), (3, "before " + ITEM.upper().replace(" ", "\n ") + " after"), (4, "nothing of the kind here"),
        (4, ITEM[:30] + "X" + ITEM[31:]), (None, ITEM), (6, "filler " * 50_000 + ITEM)]


def test_tables(spark):
    docs = spark.createDataFrame([(*row, 1) for row in DOCS], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(7, ITEM), (8, None), (9, "short")], "item_id int, text string")
    found = d.find_leaks(docs, benchmark)
    assert sorted((r.doc_id or 0, r.item_id, r.edits) for r in found.collect()) == [(0, 7, 0), (3, 7, 0), (4, 7, 1), (6, 7, 0)]
    kept = d.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, None), (2, ""), (4, "nothing of the kind here")]
    assert d.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert d.without_leaks(docs.limit(0), benchmark).count() == 0


def test_short_items_are_found_as_whole_words(spark):
    docs = spark.createDataFrame([(1, "Is  2 + 2\nfour? Yes."), (2, "12 + 2 four? yes."), (3, "2 + 2 four"), (4, None), (5, "Été ICI")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "2 + 2 Four?"), (2, " "), (3, "été ici"), (4, "2 + 2 four?"), (5, ITEM)], "item_id long, text string")
    assert sorted(tuple(r) for r in d.find_leaks(docs, benchmark).collect()) == [(1, 1, 0, 14), (1, 4, 0, 14)]
    assert sorted(r.doc_id for r in d.without_leaks(docs, benchmark).collect()) == [2, 3, 4, 5]
