"""Scalar rules on hand-made values, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.functions import (age_band_catch_all, age_band_strict, extract_save_path,
                                in_year_range, null_sentinel, parse_feed_time,
                                parse_followers_literal, parse_followers_scaled,
                                parse_stream_time, split_tags, user_name)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def values(session, items, fn, dtype="string"):
    df = session.createDataFrame([(i, v) for i, v in enumerate(items)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_sentinels_substring(session):
    got = values(session, ["", None, "N/A", "Lookup Error", "No title", "Nordic kitchen",
                           "Noor L23", "no fuss dinner", "error", " "], null_sentinel)
    assert got == [None] * 7 + ["no fuss dinner", "error", " "]


def test_sentinels_whole_word(session):
    words = ["Nordic nook", "Noodle bowl", "November planner", "Notebook cover", "No title available",
             "Profile Error", "N/A", "", "no", "error", "Noël", "x_No", "(No)"]
    got = values(session, words, lambda c: null_sentinel(c, "word"))
    assert got == ["Nordic nook", "Noodle bowl", "November planner", "Notebook cover", None, None,
                   None, None, "no", "error", "Noël", "x_No", None]


def test_followers_literal(session):
    got = values(session, ["12k", "613", "1.5k", "2M", "12K", "3000000k", " 246k", "+7", "1.",
                           ".5k", None, "abc"], parse_followers_literal)
    assert got == [12000, 613, 1, None, None, None, 246000, 7, 1, None, None, None]


def test_followers_scaled(session):
    got = values(session, ["613", "1.5k", "12K", "2.3M", "3000512k", "1B", "1.23456789012b",
                           " 2.5M ", "1.5 k", "-3", "99999999999999999999", None],
                 parse_followers_scaled)
    assert got == [613, 1500, 12000, 2300000, 3000512000, 1000000000, 1234567890, 2500000,
                   None, None, None, None]


def test_save_path(session):
    got = values(session, ["Local save in /data/art", "/data/art", None, "Local save in ",
                           "x Local save in /a Local save in /b"], extract_save_path)
    assert got == ["/data/art", "", None, "", "/a Local save in /b"]


def test_feed_times(session):
    got = values(session, ["2020-01-02 03:04:05", "2020-01-02T03:04:05", "unknown",
                           "0000-00-00 00:00:00", "2020-01-02 03:04:05.123456",
                           "2020-01-02 05:04:05+02:00", "2020-01-02", " 2020-01-02 03:04:05"],
                 parse_feed_time)
    want = dt.datetime(2020, 1, 2, 3, 4, 5)
    assert got[:4] == [want, want, None, None]
    assert got[4] == dt.datetime(2020, 1, 2, 3, 4, 5, 123456)
    assert got[5] == want and got[6] is None and got[7] is None


def test_stream_times_need_t(session):
    got = values(session, ["2020-07-23T23:23:31", "2020-07-23T23:23:31.5", "2020-07-23 23:23:31"],
                 parse_stream_time)
    assert got == [dt.datetime(2020, 7, 23, 23, 23, 31), dt.datetime(2020, 7, 23, 23, 23, 31, 500000),
                   None]


def test_user_name(session):
    df = session.createDataFrame([("A", "B"), ("A", None), (None, None), ("A ", "B")], "f string, l string")
    assert [r[0] for r in df.select(user_name(F.col("f"), F.col("l"))).collect()] == \
        ["A B", "A", "", "A  B"]


def test_age_bands(session):
    ages = [18, 24, 25, 35, 36, 50, 51, 17, None]
    assert values(session, ages, age_band_strict, "int") == \
        ["18-24", "18-24", "25-35", "25-35", "36-50", "36-50", "+50", None, None]
    assert values(session, ages, age_band_catch_all, "int") == \
        ["18-24", "18-24", "25-35", "25-35", "36-50", "36-50", "+50", "18-24", "+50"]


def test_year_range_edges(session):
    stamps = [dt.datetime(2017, 12, 31, 23, 59, 59), dt.datetime(2018, 1, 1),
              dt.datetime(2022, 12, 31, 23, 59, 59), dt.datetime(2023, 1, 1), None]
    df = session.createDataFrame([(s,) for s in stamps], "ts timestamp")
    assert [r[0] for r in df.select(in_year_range(F.col("ts"), 2018, 2022)).collect()] == \
        [False, True, True, False, None]


def test_split_tags(session):
    got = values(session, ["Rug, rug ,,Living Room", None, " ", "a,a"], split_tags)
    assert got == [["Rug", "rug", "Living Room"], None, [], ["a", "a"]]
