"""Alignments against whole texts encoded at once and compared token by token."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from feedlens.llm import token_alignment as ta
from feedlens.llm.token_lengths import read_vocabulary
from feedlens.sources.tables import read_table


@pytest.fixture(scope="module")
def vocabularies():
    return [read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name)) for name in (ta.BYTE_VOCABULARY, ta.PIECE_VOCABULARY)]


def spans(encoders, text):
    """Tokens of the whole text as (id, start, end), for both tokenizers; none if the bytes differ."""
    data = (" " + text).encode()
    out = []
    for ids, table in zip((encoders.a.encode(" " + text, add_special_tokens=False).ids, encoders.b.encode(text)), encoders.content):
        content = {i: bytes(table.values[table.bounds[i]:table.bounds[i + 1]].tolist()) for i in ids}
        at, tokens = 0, []
        for i in ids:
            tokens.append((i, at, at := at + len(content[i])))
        if not text or b"".join(content[i] for i in ids) != data:
            return [], []
        out.append(tokens)
    return out


def plain_groups(a, b):
    cuts = sorted({end for _, _, end in a} & {end for _, _, end in b})
    first = 0
    for cut in cuts:
        yield [[i for i, _, end in side if first < end <= cut] for side in (a, b)]
        first = cut


def plain_digests(encoders, rows):
    aligned = [(doc_id, *spans(encoders, text or "")) for doc_id, text in rows]
    linked = [[(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] for _, a, b in aligned]
    counts = Counter(pair for own in linked for pair in own)
    best = defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    for (doc_id, a, b), own in zip(aligned, linked):
        groups = list(plain_groups(a, b))
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        yield (doc_id, len(a), len(b), len(groups), len(own), sum(counts[pair] == best[pair[1]] for pair in own),
               sum(counts[pair] for pair in own), hashlib.sha256(text.encode()).hexdigest() if text else "")


def odd_texts():
    rng = random.Random(3)
    pieces = ["a", "word", " ", "  ", "\n", " \n ", "\t", "é", "ñandú", "😀", "don't", "12345", "<s>", "<|endoftext|>", " ", "　",
              "\x1c", "\x00", ",", "...", "日本語", "x" * 50, "    "]
    return [None, "", " ", "  ", "\n", "a", " a", "a ", "a  b", "a▁b", "▁", "a" * 3000] + [
        "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 14))) for _ in range(400)]


def test_digests(spark, vocabularies, sf_small, monkeypatch):
    monkeypatch.setattr(ta, "BLOCK_BYTES", 5000)
    rows = list(enumerate(odd_texts())) + [(7, "a b"), (7, "a b"), (None, "word a")]
    texts = read_table(spark, sf_small, "documents").select("doc_id", "text").orderBy("doc_id").limit(40).collect()
    rows += [(1000 + r.doc_id, r.text[:3000]) for r in texts]
    table = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, block int")
    got = ta.alignment_digests(table.repartition(3), *vocabularies).collect()
    want = list(plain_digests(ta.Encoders(*vocabularies), rows))
    assert Counter(map(tuple, got)) == Counter(want)
    assert sum(row[1] > 0 for row in want) > 300
    assert ta.alignment_digests(table.limit(0), *vocabularies).count() == 0


def test_groups(spark, vocabularies):
    rows = list(enumerate(odd_texts()))
    table = spark.createDataFrame(rows, "doc_id int, text string")
    encoders = ta.Encoders(*vocabularies)
    for row in ta.align_tokens(table, *vocabularies).collect():
        assert [[g.a_ids, g.b_ids] for g in row.groups] == list(plain_groups(*spans(encoders, rows[row.doc_id][1] or "")))


def test_memory_starts_afresh(vocabularies, monkeypatch):
    texts = [t or "" for t in odd_texts()]

    encoders = ta.Encoders(*vocabularies)
    numbers = encoders.stretches(texts).values
    whole = encoders.tokens[0].take(numbers).values.tolist()
    monkeypatch.setattr(ta, "MOST_REMEMBERED", 5)
    encoders = ta.Encoders(*vocabularies)
    found = []
    for text in texts:
        numbers = encoders.stretches([text]).values
        found += encoders.tokens[0].take(numbers).values.tolist()
    assert found == whole
