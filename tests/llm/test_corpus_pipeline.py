"""Each stage of the corpus pipeline takes effect on what the one before it kept."""

import random

import corpus_pipeline
from feedlens.llm.storage import stored
from feedlens.sources.tables import read_table

def document(i, extra=""):
    """Made-up text of 120 words that shares no passage with others."""
    rng = random.Random(i)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(120)]
    return " ".join(words) + ". " + extra


def test_stages(spark, sf_small):
    benchmark = read_table(spark, sf_small, "benchmark").first().text
    rows = [(i, document(i), "en", "web", 0) for i in range(30)]
    rows += [(100, document(3), "en", "web", 0), (101, document(4, benchmark), "en", "web", 0),
             (102, document(50, benchmark), "en", "web", 0), (103, document(51, "Write to jane.doe@example.org today."), "en", "web", 0), (104, "too short", "en", "web", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:4]:
        columns = docs.columns
        docs = stored(stage(spark, docs, sf_small), "stage-test")
        assert docs.columns == columns, name
        kept.append({r.doc_id: r.text for r in docs.collect()})
    good, distinct, unseen, private = kept
    assert 104 not in good and {*range(30), 100, 102, 103} <= good.keys()
    assert 100 not in distinct and {*range(30), 102, 103} <= distinct.keys()
    assert 102 not in unseen and {*range(30), 103} <= unseen.keys()
    assert private.keys() == unseen.keys() and "jane.doe@example.org" not in private[103]
    assert all(private[i] == document(i) for i in range(30))
