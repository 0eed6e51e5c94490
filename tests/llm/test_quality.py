"""Document statistics against a plain Python count, and the outlier verdicts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from feedlens.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered))


@pytest.fixture(scope="module")
def texts():
    # Random texts made up for the test, with odd spacing, repeats and accents.
    rng = random.Random(5)
    out = [None, "", "  \n\t ", "a", "a b", "a b c", "a b c a b c", "x x x x", "é# é# é#\n\né# é# é#\r\n b",
           "a\x0bb\x0cc\x85d e", "word " * 3000]
    for _ in range(60):
        out.append("".join(rng.choice(["a", "b", "cé", "d$"]) + rng.choice([" ", "  ", "\n", "\t"])
                           for _ in range(rng.randint(1, 120))))
    return out


def test_statistics_match_plain_count(spark, texts):
    docs = spark.createDataFrame([(i, t, "en", None) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
           for r in quality.document_statistics(docs).collect()}
    assert got == {i: plain_statistics(t) for i, t in enumerate(texts)}


def test_outliers_are_rejected_and_ordinary_documents_kept(spark):
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("aeiourstln", k=rng.randint(2, 8))) for _ in range(3000)]
    rows = []
    for i in range(400):
        words = rng.choices(vocabulary, k=rng.randint(60, 400))
        junk = i % 10 == 0
        rows.append((i, " ".join(w + "%%%" if junk else w for w in words), "en" if i % 3 else None, f"s{i % 2}", 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, distance int")
    verdicts = {r.doc_id: r.kept for r in quality.judge(docs).collect()}
    assert len(verdicts) == 400
    assert all(kept == bool(i % 10) for i, kept in verdicts.items())


def test_empty_table_and_texts_without_words(spark):
    schema = "doc_id long, text string, lang string, source string"
    assert quality.judge(spark.createDataFrame([], schema)).count() == 0
    rows = quality.judge(spark.createDataFrame([(1, None, None, None), (1, "", None, None)], schema)).collect()
    assert [(r.base_failed, r.kept) for r in rows] == [(True, False)] * 2


def plain_distances(values):
    """Squared distances to the ordinary mean and covariance, every variance raised as the rules do."""
    spread = np.cov(values.T, bias=True) + np.diag([f.least ** 2 for f in quality.FEATURES])
    apart = values - values.mean(0)
    return (apart @ np.linalg.inv(spread) * apart).sum(1)


def with_statistics(spark, groups):
    """Statistics that give exactly these features; groups are (lang, source, features)."""
    rows = []
    for lang, source, values in groups:
        for x0, x1, x2, x3, x4 in values.tolist():
            words, chars = np.exp(x0) - 1, np.exp(x0 + x1) - 1
            rows.append((len(rows), lang, source, float(words), float(chars), float(x2 ** 2 * max(chars, 1)), float(np.exp(x3) - 1),
                         float(x4 ** 2 * max(words, 1)), False))
    return spark.createDataFrame(rows, "doc_id long, lang string, source string, n_words double, word_chars double, n_symbols double, "
                                       "n_dup_lines double, n_repeat_words double, base_failed boolean")


def ordinary(rng, n, shift=0.0):
    mixing = np.tril(rng.uniform(0.5, 2.0, (5, 5)))
    return rng.normal(size=(n, 5)) @ mixing.T + np.array([20, 20, 20, 20, 20]) + shift


def test_distances_match_the_ordinary_covariance_of_clean_documents(spark):
    values = ordinary(np.random.default_rng(1), 6000)
    got = quality.outlier_distances(with_statistics(spark, [("en", "a", values)])).orderBy("doc_id").toPandas()["distance"].to_numpy()
    ratio = got / plain_distances(values)
    assert 0.93 < np.median(ratio) < 1.07
    assert (got > quality.MOST_DISTANCE).sum() <= 3


def test_small_sources_lean_on_their_language_by_size(spark):
    rng = np.random.default_rng(2)
    large = ordinary(rng, 10_000)
    odd = large[:1] + rng.normal(size=(1, 5)) * 0.01 + 20.0
    alone, few, many = (np.repeat(odd, n, 0) for n in (1, 150, 1500))
    groups = [("en", "large", large), ("en", "one", alone), ("en", "few", few), ("en", "many", many)]
    found = quality.outlier_distances(with_statistics(spark, groups)).groupBy("source").avg("distance").collect()
    distance = {r[0]: r[1] for r in found}
    assert distance["one"] > distance["few"] > distance["many"]
    assert distance["one"] > quality.MOST_DISTANCE > distance["many"]
