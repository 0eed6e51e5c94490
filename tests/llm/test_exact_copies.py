"""Fingerprints against plain arithmetic, and groups of copies against a dictionary."""

import hashlib
import random

import numpy as np
import pyarrow as pa

from feedlens.llm import exact_copies
from tests.compare import assert_same_rows


def plain_value(text, point):
    value = 0
    for byte in text.encode():
        value = (value * point + byte) % exact_copies.PRIME
    return value


def test_values_are_polynomials_and_compose():
    rng = random.Random(1)
    texts = ["", None, "a", "\0a", "\0\0a", "é" * 200, "x" * 256, "x" * 257, "abc" * 700_000]
    texts += ["".join(rng.choice("ab \nü😀") for _ in range(rng.randrange(900))) for _ in range(60)]
    points = exact_copies.POINTS[0]
    sizes, values = exact_copies.polynomial_values(pa.array(texts), points)
    assert sizes.tolist() == [len((t or "").encode()) for t in texts]
    assert values.tolist() == [[plain_value(t or "", p) for p in points] for t in texts]
    joined = exact_copies.combined(values[5].tolist(), values[8].tolist(), int(sizes[8]), points)
    assert joined == [plain_value(texts[5] + texts[8], p) for p in points]
    assert exact_copies.polynomial_values(pa.array(texts)[9:12], points)[1].tolist() == values[9:12].tolist()


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    return groups


def check(found, rows):
    groups = expected(rows)
    texts = {}
    for doc_id, text in rows:
        texts.setdefault(doc_id, set()).add(text or "")
    kept = {}
    for row in found:
        text = next(t for t in texts[row.doc_id] if hashlib.sha256(t.encode()).hexdigest() == row.text_sha256)
        assert row.group_size == len(groups[text])
        assert row.keep_id == max((i for i in groups[text] if i is not None), default=None)
        if row.kept:
            assert row.doc_id == row.keep_id
            kept[text] = kept.get(text, 0) + 1
    assert len(found) == len(rows) and kept == dict.fromkeys(groups, 1)


def odd_rows():
    rng = random.Random(2)
    rows = [(i, rng.choice(["ab", "ba", "Ab", "ab ", "", None, "one text", "é", "é", "x" * 70_000, "x" * 69_999 + "y"])) for i in range(400)]
    return rows + [(3, "ab"), (3, "ab"), (None, "ab"), (None, "alone"), (None, None), (900, "hot")] + [(1000 + i, "hot") for i in range(300)]


def test_groups(spark):
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in odd_rows()], "doc_id long, text string, row int, fingerprint string")
    check(exact_copies.exact_copies(table.repartition(5)).collect(), odd_rows())
    assert exact_copies.exact_copies(table.limit(0)).count() == 0


def test_unlike_texts_with_one_fingerprint_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "HOT_SHARE", 3)  # most groups take the path of groups that are not hot
    table = spark.createDataFrame(odd_rows(), "doc_id long, text string")
    tried = []
    compare = exact_copies._unlike_texts_agree
    monkeypatch.setattr(exact_copies, "_unlike_texts_agree", lambda *a: tried.append(compare(*a)) or tried[-1])
    # At point 1 a value is the sum of the bytes, so "ab" and "ba" agree.
    check(exact_copies.exact_copies(table, [(1, 1, 1), exact_copies.POINTS[0]]).collect(), odd_rows())
    assert tried == [True, False]


def test_documents_match_sql(spark, sf_small):
    assert_same_rows(exact_copies.document_copies(spark, sf_small), sf_small, exact_copies.COPIES_SQL)
