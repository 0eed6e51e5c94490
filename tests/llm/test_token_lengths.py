"""The length histogram and its totals against direct counts."""

import os

import pytest

from feedlens.llm import token_lengths as t


@pytest.fixture(scope="module")
def vocabulary():
    return t.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], t.DEFAULT_VOCABULARY))


def test_totals_for_every_limit(spark, vocabulary):
    import tokenizers
    reference = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    texts = [None, "", "Hello world", "Hello world", "étude <|endoftext|> 123", "word " * 20_000,
             "  a\n\n b \t c  ", "it's 'll  \u2003x…!!  ", "\r\n \r\n9 9"]
    lengths = [len(reference.encode(x or "", add_special_tokens=False).ids) for x in texts]
    totals = t.context_totals(t.encoded_lengths(spark.createDataFrame([(x,) for x in texts], "text string"), vocabulary))
    rows = {r.n_tokens: r for r in totals.collect()}
    assert set(rows) == set(lengths)
    for limit, row in rows.items():
        assert row.n_docs == lengths.count(limit)
        assert row.docs_over == sum(n > limit for n in lengths)
        assert row.kept_tokens == sum(min(n, limit) for n in lengths) == t.kept_at(totals, limit)
        assert row.docs_share == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))


def test_no_documents(spark, vocabulary):
    assert t.context_totals(t.encoded_lengths(spark.createDataFrame([], "text string"), vocabulary)).count() == 0
