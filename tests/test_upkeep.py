"""Accounts, spellings, path comparison and resends."""

import json

import pytest

from feedlens import duckdb_sql
from feedlens.plans import upkeep
from feedlens.schemas import STREAM_RECORD
from feedlens.session import new_work_dir
from tests.compare import assert_same_rows
from tests.conftest import tables_in


@pytest.mark.parametrize("name", ["user_accounts", "standardise_labels"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, data_root, name, folder):
    tables = tables_in(data_root, folder)
    assert assert_same_rows(getattr(upkeep, f"run_{name}")(spark, tables), tables, duckdb_sql.statement(name))


def test_stored_tables_use_standard_spellings(spark):
    pins = spark.createDataFrame([(1, "Art", "a  b"), (2, "art", "A b "), (3, "art", None), (4, "ART ", "a b"), (5, None, "é"), (6, "", "É")],
                                 "ind long, category string, poster_name string")
    places = spark.createDataFrame([(1, "Côte"), (2, "Cote")], "ind long, country string")
    root = new_work_dir(spark, "labels-test")
    upkeep.store_standard_feeds(pins, places, root)
    assert [tuple(r) for r in spark.read.parquet(f"{root}/pin").orderBy("ind").collect()] == [
        (1, "art", "A b "), (2, "art", "A b "), (3, "art", None), (4, "art", "A b "), (5, None, "É"), (6, "", "É")]
    assert spark.read.parquet(f"{root}/geo").orderBy("ind").collect() == places.collect()


# Made-up deliveries of one post each: lines landed, stream payloads, and what the comparison says.
DELIVERIES = [
    ("pin", ['{"index":1,"title":"a","downloaded":1}'] * 2, ['{"downloaded":1,"index":1,"title":"a","extra":2}'], (2, 1, True)),
    ("pin", ['{"index":2,"title":"a"}'], ['{"index":2,"title":"a"}', '{"index":2,"title":"b"}'], (1, 2, False)),
    ("pin", ['{"index":3,"title":null}'], ['{"index":3,"title":""}'], (1, 1, False)),
    ("geo", ['{"ind":1,"timestamp":"2020-01-02 03:04:05","latitude":-0.0}'], ['{"ind":1,"timestamp":"2020-01-02T03:04:05","latitude":0}'], (1, 1, True)),
    ("geo", ['{"ind":2}'], [], (1, 0, None)),
    ("user", [], ['{"ind":9,"age":3}'] * 3, (0, 3, None)),
    ("user", ['{"age":1}', '{"ind":4'], ['{"ind":null}'], None),
]


def records(spark, payloads):
    return spark.createDataFrame([(f"streaming-a-b-{feed}", "s", "1", "k", None, bytearray(data.encode())) for feed, data in payloads], STREAM_RECORD)


def test_compare_paths(spark):
    lines = spark.createDataFrame([(f"app.{feed}", line) for feed, batch, _, _ in DELIVERIES for line in batch], "topic string, line string")
    found = upkeep.compare_paths(lines, records(spark, [(feed, data) for feed, _, stream, _ in DELIVERIES for data in stream]))
    got = {(r.feed, r.post_key): (r.batch_rows, r.stream_rows, r.same_content) for r in found.collect()}
    keys = [(feed, json.loads((batch or stream)[0]).get("index", json.loads((batch or stream)[0]).get("ind"))) for feed, batch, stream, _ in DELIVERIES]
    assert got == {key: want for key, (*_, want) in zip(keys, DELIVERIES) if want}


def test_missing_records_are_sent_once(spark):
    # Made-up posts: 1 reached all streams, 2 only one, 3 lacks a source row, 4 arrived as broken text only.
    sent = [("pin", '{"index":1}'), ("geo", '{"ind":1}'), ("user", '{"ind":1}'), ("user", '{"ind":1}'), ("geo", '{"ind":2}'), ("geo", '{"ind":3}'),
            ("user", '{"ind":3}'), ("pin", '{"index":4'), ("pin", '{"index":null}')]
    sources = {"pin": spark.createDataFrame([(1, "x"), (2, "y"), (4, "z")], "index long, title string"),
               "geo": spark.createDataFrame([(1,), (2,), (4,)], "ind long"), "user": spark.createDataFrame([(1, 5), (2, None)], "ind long, age int")}
    missing = upkeep.missing_messages(records(spark, sent), sources).collect()
    assert {(r.stream_name, r.post_key) for r in missing} == {("streaming-a-b-pin", 2), ("streaming-a-b-user", 2)} and len(missing) == 2
    arrived = [(r.stream_name.rsplit("-", 1)[1], json.dumps(json.loads(r.message)["Data"])) for r in missing]
    assert upkeep.missing_messages(records(spark, sent + arrived), sources).count() == 0
