"""Related posts against a comparison of all pairs."""

import random

from feedlens.operators import related


def plain(posts, k):
    sets = {ind: {t.strip().lower() for t in (tags or "").split(",")} - {""} for ind, tags in posts if tags and "N/A" not in tags}
    for ind, own in sets.items():
        found = sorted(((len(own & other) / len(own | other)) for i, other in sets.items() if i != ind and own & other), reverse=True)
        yield ind, found[:k]


def check(spark, posts, k=5):
    table = spark.createDataFrame(posts, "ind long, tag_list string")
    tags = {ind: {t.strip().lower() for t in (text or "").split(",")} - {""} for ind, text in posts}
    got = {}
    for row in sorted(related.related_posts(table, k).collect(), key=lambda r: (r.ind, r.rank)):
        own, other = tags[row.ind], tags[row.related_ind]
        assert row.related_ind != row.ind and abs(row.similarity - len(own & other) / len(own | other)) < 1e-9
        got.setdefault(row.ind, []).append(row)
    for ind, want in plain(posts, k):
        rows = got.pop(ind, [])
        assert [r.rank for r in rows] == list(range(1, len(want) + 1)), ind
        assert len({r.related_ind for r in rows}) == len(rows)
        assert all(abs(r.similarity - s) < 1e-9 for r, s in zip(rows, want)), ind
    assert not got


def test_related_posts_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(related, "MOST_SUBSET_TAGS", 4)  # so that both ways are used
    rng = random.Random(8)
    tags = ["Rug", "rug ", "lamp", "é", "É", "art"] + [f"t{i}" for i in range(25)]
    posts = [(i, ",".join(["hot"] * (i % 3 == 0) + rng.choices(tags, k=rng.choice([0, 1, 2, 3, 3, 5, 7])))) for i in range(400)]
    posts += [(1000, None), (1001, "N/A"), (1002, " , ,"), (1003, "alone"), (1004, "hot"), (1005, "hot,HOT")]
    check(spark, posts)
    check(spark, posts[:40], k=2)
