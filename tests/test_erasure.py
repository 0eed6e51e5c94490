"""Erased posts are gone, everything else stays as it was."""

import json
from collections import Counter

from feedlens.plans import erasure
from feedlens.schemas import STREAM_RECORD
from feedlens.session import new_work_dir

# Made-up lines and payloads: topic or stream, text.
LINES = [("a.pin", '{"index": 1}'), ("a.pin", '{"index": 1}'), ("a.geo", '{"ind":1, "country":"x"}'), ("a.geo", '{"ind":2}'), ("a.user", '{"ind":3'),
         ("a.user", '{"ind":null}'), ("other", '{"ind":1}'), ("a.pin", "")]


def test_erase_posts(spark):
    lines = spark.createDataFrame([(i, *row, 7) for i, row in enumerate(LINES)], "n int, topic string, line string, post_key int")
    records = spark.createDataFrame([(topic.replace(".", "-"), "s", str(i), "k", None, bytearray(line.encode())) for i, (topic, line) in enumerate(LINES)],
                                    STREAM_RECORD)
    posts = spark.createDataFrame([(1,), (3,)], "post_key long")
    root = new_work_dir(spark, "erasure-test")
    report = erasure.erase_posts(lines, records, posts, root)
    want = {("pin", 1): 2, ("geo", 1): 1}
    assert {tuple(r) for r in report.collect()} == {(path, *key, n) for path in ("landed", "stream") for key, n in want.items()}
    assert spark.read.parquet(f"{root}/landed").collect() == [r for r in lines.collect() if r.n == 3]
    assert sorted(r.n for r in spark.read.parquet(f"{root}/landed_unreadable").collect()) == [4, 5, 6, 7]
    assert [r.sequence_number for r in spark.read.parquet(f"{root}/stream").collect()] == ["3"]
    assert spark.read.parquet(f"{root}/stream_unreadable").count() == 4
    again = erasure.erase_posts(spark.read.parquet(f"{root}/landed"), spark.read.parquet(f"{root}/stream"), posts, new_work_dir(spark, "erasure-test"))
    assert again.count() == 0


def test_posts_of_accounts(spark):
    users = spark.sql("""SELECT * FROM VALUES (1, 'a b', DATE '2020-01-01'), (2, 'a b', DATE '2020-01-01'), (3, 'a b', DATE '2021-01-01'),
        (4, '', DATE '2020-01-01'), (5, 'a b', NULL), (NULL, 'a b', DATE '2020-01-01') AS t(ind, user_name, date_joined)""")
    found = erasure.posts_of_accounts(users, users.where("ind IN (1, 4, 5)").select("user_name", "date_joined"))
    assert sorted(r.post_key for r in found.collect()) == [1, 2]


def test_erasing_from_the_tables(spark, sf_small):
    root = new_work_dir(spark, "erasure-test")
    report = erasure.run_erase_accounts(spark, sf_small, output_root=root).collect()
    lines = spark.read.parquet(f"{sf_small}/landed_lines.parquet")
    erased = {(r.feed, r.post_key): r.rows_erased for r in report if r.path == "landed"}
    found = Counter()
    for row in lines.select("topic", "line").collect():
        try:
            content = json.loads(row.line)
            found[row.topic.rsplit(".", 1)[1], content.get("index", content.get("ind"))] += 1
        except ValueError:
            pass
    assert erased and all(found[key] == n for key, n in erased.items())
    left = spark.read.parquet(f"{root}/landed").count() + spark.read.parquet(f"{root}/landed_unreadable").count()
    assert left + sum(erased.values()) == lines.count()
