"""Targets against resharing done step by step, and the words taken against them."""

import random

import pytest

from feedlens.llm import mixing


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        share = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / share for s in names}
        over = {s for s in names if target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def test_mix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "DOCUMENTS_PER_RANGE", 7)
    rng = random.Random(6)
    rows = [(i, rng.choice(["a", "b", "b", "b", "é", "z", None]), rng.choice([0, 3, rng.randint(1, 90)])) for i in range(300)]
    rows += [(7, "b", 3), (None, "b", 5), (301, "tiny", 2), (302, "none", 0)]
    sizes = {}
    for _, source, size in rows:
        sizes[source] = sizes.get(source, 0) + size
    table = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.mix(table).collect()
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(table.repartition(5)).collect()))
    assert len(got) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in got)
    for source, target in plain_targets(sizes).items():
        own = [r for r in got if r.source == source]
        assert own[0].target == pytest.approx(target)
        assert abs(sum(r.taken for r in own) - target) <= 0.5
