"""Language prediction on texts kept out of training."""

import random

from feedlens.llm import language

SYLLABLES = {"xa": ["tha", "wer", "ing", "sto"], "xb": ["él", "ño", "que", "ría"], "xc": ["ши", "на", "ко", "ве"]}


def made_up(rng, lang):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(5, 60)))


def test_languages_of_new_texts(spark):
    rng = random.Random(4)
    train = [(made_up(rng, lang), lang) for lang in SYLLABLES for _ in range(40)] + [(None, "xa"), ("x", None)]
    model = language.train(spark.createDataFrame(train, "text string, lang string"))
    assert model.languages == sorted(SYLLABLES)
    wanted = [lang for lang in SYLLABLES for _ in range(20)]
    rows = [(i, made_up(rng, lang).upper()) for i, lang in enumerate(wanted)]
    odd = [(-1, None), (-2, ""), (-3, "12 345 !?"), (-4, "thawer " * 40_000)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, model).collect()}
    assert all(found[i][0] == lang and 0.5 < found[i][1] <= 1 for i, lang in enumerate(wanted))
    assert [found[i] for i in (-1, -2, -3)] == [("und", 0.0)] * 3
    assert found[-4][0] == "xa"


def test_every_language_is_learned(spark):
    # Five hundred languages made up for the test, each written with letters of its own; the last is the rarest.
    letters = [chr(0x4E00 + i) for i in range(500)]
    rows = [(letter * (5 + j), f"l{i:03}") for i, letter in enumerate(letters) for j in range(1 if i == 499 else 2)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    assert len(model.languages) == 500


def test_copies_are_sampled_like_other_documents(spark):
    rows = spark.range(2000).selectExpr("id AS doc_id", "IF(id < 1000, 'same', 'other text ' || id) AS text", "'xa' AS lang")
    sizes = [len(buckets) for _, buckets, _ in language.training_sample(rows, 500)]
    assert 150 < sum(n < 20 for n in sizes) < 350 and 350 < len(sizes) < 650


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    assert language.train(docs.selectExpr("text", "CAST(NULL AS STRING) AS lang")) is None
    assert [tuple(r) for r in language.identify(docs, None).collect()] == [(1, "und", 0.0)]
