"""Daily charts against a plain recount of all lines landed so far."""

import datetime as dt
import json
from collections import Counter

import pytest

from feedlens.plans.category_chart import publish_day, run_daily_category_chart
from feedlens.session import new_work_dir

# Made-up lines: day, topic, content.
LINES = [
    (1, "a.pin", {"index": 1, "category": "art"}), (1, "a.geo", {"ind": 1, "country": "X"}), (1, "a.pin", {"index": 2, "category": "art"}),
    (1, "a.pin", {"index": 3, "category": None}), (1, "a.geo", {"ind": 3, "country": "X"}), (1, "a.geo", {"ind": 3, "country": "X"}),
    (2, "a.geo", {"ind": 2, "country": "X"}), (2, "a.pin", {"index": 4, "category": "food"}), (2, "a.geo", {"ind": 4, "country": None}),
    (4, "a.pin", {"index": 1, "category": "food"}), (4, "a.user", {"ind": 9}), (4, "a.pin", {"index": 2, "category": "food"}),
]


def recount(day):
    newest = {}
    for when, topic, row in LINES:
        if when <= day:
            newest[topic, row.get("index", row.get("ind"))] = row
    posts = Counter((newest["a.geo", key]["country"], row["category"]) for (topic, key), row in newest.items()
                    if topic == "a.pin" and ("a.geo", key) in newest)
    return {group: (n, 1 + sum(m > n for (country, _), m in posts.items() if country == group[0])) for group, n in posts.items()}


def test_charts_day_by_day(spark):
    rows = [(dt.datetime(2026, 3, day, 12, tzinfo=dt.timezone.utc), i, 0, topic, json.dumps(row)) for i, (day, topic, row) in enumerate(LINES)]
    lines = spark.createDataFrame(rows, "landed_at timestamp, kafka_offset long, partition int, topic string, line string")
    store, before = new_work_dir(spark, "chart-test"), {}
    for day in (1, 2, 4, 4):
        chart = publish_day(lines, dt.date(2026, 3, day), store).collect()
        want = recount(day)
        assert {(r.country, r.category): (r.posts, r.position) for r in chart} == want and len(chart) == len(want)
        if day not in before:
            last = before[max(before)] if before else {}
            assert all(r.previous_position == last.get((r.country, r.category), (0, None))[1] for r in chart)
            before[day] = want
    with pytest.raises(ValueError):
        publish_day(lines, dt.date(2026, 3, 3), store)


def test_a_second_run_adds_nothing(spark, sf_small):
    store = new_work_dir(spark, "chart-test")
    first = sorted(map(str, run_daily_category_chart(spark, sf_small, store).collect()))
    assert first and sorted(map(str, run_daily_category_chart(spark, sf_small, store).collect())) == first
