"""Current posts against a plain pick of the newest lines, for any split into runs."""

import random

from feedlens.plans import current_posts
from feedlens.plans.current_posts import VERSION, merge_landed, newest_lines, posts_from_lines
from feedlens.schemas import FEEDS
from feedlens.session import new_work_dir
from feedlens.sources.landed import CLEANERS, parse_json_lines
from feedlens.sources.tables import read_table
from tests.compare import spark_rows


def plain_newest(lines):
    """Each feed's newest line by key, picked in Python."""
    newest = {}
    for feed, spec in FEEDS.items():
        own = parse_json_lines(lines.where(f"topic LIKE '%.{feed}'"), spec["landed"], keep=VERSION)
        for row in own.collect():
            key, version = (feed, row[spec["key"]]), (row.landed_at, row.kafka_offset, row.partition, row.line.encode())
            if key[1] is not None and version > newest.get(key, (version[0].min,)):
                newest[key] = version
    return newest


def test_any_order_gives_the_newest_lines(spark, sf_small):
    lines = read_table(spark, sf_small, "landed_lines").select("topic", *VERSION)
    want = plain_newest(lines)
    got = {(r.feed, r.ind): (r.landed_at, r.kafka_offset, r.partition, r.line.encode()) for r in newest_lines(lines).collect()}
    assert got == want

    rows, rng = lines.collect(), random.Random(7)
    rng.shuffle(rows)
    store = new_work_dir(spark, "posts-test")
    for part in (rows[:300], rows[300:], rows[:50]):  # the last run brings old lines again
        posts = merge_landed(spark.createDataFrame(part, lines.schema), store)
    assert sorted(map(repr, spark_rows(posts)[1])) == sorted(map(repr, spark_rows(posts_from_lines(newest_lines(lines)))[1]))
    assert posts.count() == len({ind for _, ind in want})


def test_feeds_side_by_side(spark):
    # Made-up lines: a late older line, a newer one with a NULL, and posts that miss a feed.
    lines = [("a.pin", "2026-03-02", 5, 0, '{"index":1,"category":"new","title":null}'),
             ("a.pin", "2026-03-01", 9, 0, '{"index":1,"category":"old","title":"t"}'),
             ("a.pin", "2026-03-03", 1, 0, '{"index":1,"category":"cut'),
             ("a.geo", "2026-03-02", 1, 1, '{"ind":1,"country":"X","timestamp":"2020-01-01 00:00:00"}'),
             ("a.user", "2026-03-02", 1, 1, '{"ind":2,"first_name":"A","age":30}')]
    table = spark.createDataFrame(lines, "topic string, day string, kafka_offset long, partition int, line string")
    table = table.selectExpr("topic", "cast(day AS timestamp) AS landed_at", "kafka_offset", "partition", "line")
    first, second = merge_landed(table, new_work_dir(spark, "posts-test")).orderBy("ind").collect()
    assert (first.ind, first.category, first.title, first.country, first.coordinates, first.user_name) == (1, "new", None, "X", [None, None], None)
    assert (second.ind, second.category, second.coordinates, second.user_name, second.age) == (2, None, None, "A", 30)
    assert first.asDict().keys() == {c for feed in CLEANERS for c in CLEANERS[feed](
        spark.createDataFrame([], FEEDS[feed]["landed"])).columns}


def test_a_run_reads_only_posts_with_landed_lines_again(spark, monkeypatch):
    # Made-up lines: two posts, then a newer line of the second and a place for it.
    lines = spark.sql("""SELECT 'a.' || feed AS topic, timestamp(day) AS landed_at, 1L AS kafka_offset, 0 AS partition, line FROM VALUES
        ('pin', '2026-03-01', '{"index":1,"category":"art"}'), ('pin', '2026-03-01', '{"index":2,"category":"art"}'),
        ('pin', '2026-03-02', '{"index":2,"category":"food"}'), ('geo', '2026-03-02', '{"ind":2,"country":"X"}') AS t (feed, day, line)""")
    read = []
    monkeypatch.setattr(current_posts, "posts_from_lines", lambda newest: read.append(
        {r.ind for r in newest.select("ind").collect()}) or posts_from_lines(newest))
    store = new_work_dir(spark, "posts-test")
    for day in ("2026-03-01", "2026-03-02"):
        posts = merge_landed(lines.where(f"to_date(landed_at) = '{day}'"), store)
    assert read == [{1, 2}, {2}]
    assert [(r.ind, r.category, r.country) for r in posts.orderBy("ind").collect()] == [(1, "art", None), (2, "food", "X")]
