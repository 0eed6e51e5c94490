"""Offsets, seeded draws and message encoding."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from feedlens import duckdb_sql
from feedlens.plans import producers
from feedlens.sources import publish, sampling
from tests.compare import assert_same_rows


def test_positions_match_sorted_order(spark):
    keys = [7, 3, 99, 15, 1, 42, 8, 1000, 64, 5]
    df = spark.createDataFrame([(k, f"r{k}") for k in keys], "k bigint, v string").repartition(3)
    got = {r.k: r.position for r in sampling.key_positions(df, "k", partitions=4).collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}


@pytest.mark.parametrize("kind", ["bigint", "string", "double"])
def test_only_ranges_with_wanted_positions_are_numbered(spark, monkeypatch, kind):
    keys = [None, None, *range(1000), 500, 500, 10**12]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint").select(F.col("k").cast(kind)).repartition(3)
    ordered = [r.k for r in df.orderBy("k").collect()]
    numbered, number = [], sampling.key_positions
    monkeypatch.setattr(sampling, "key_positions", lambda rows, key: numbered.append(rows.count()) or number(rows, key))
    for start, end in ((0, 1), (1, 4), (500, 506), (1003, 1010), (2000, 2001)):
        got = sampling.keys_between(df, "k", start, end).orderBy("position").collect()
        assert [(r.position, r.k) for r in got] == list(enumerate(ordered))[start:end]
    assert numbered[0] == 2 and numbered[-1] == 0


def test_slice_past_end(spark):
    df = spark.createDataFrame([(k,) for k in range(10)], "k bigint")
    assert [r.k for r in sampling.slice_by_offset(df, "k", 8, 5).orderBy("k").collect()] == [8, 9]
    assert sampling.slice_by_offset(df, "k", 10, 1).count() == 0


def test_draws_follow_md5_rule(spark):
    got = sampling.draw_offsets(spark, 50, seed=100, offsets=11001).orderBy("draw").collect()
    want = [int(hashlib.md5(f"100:{i}".encode()).hexdigest()[:8], 16) % 11001 for i in range(50)]
    assert [r.offset for r in got] == want


@pytest.mark.parametrize("name", ["slice_by_offset", "sample_aligned"])
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_matches_duckdb(spark, data_root, name, folder):
    tables = f"{data_root}/{folder}"
    job = {"slice_by_offset": producers.run_slice_by_offset,
           "sample_aligned": producers.run_sample_aligned}[name]
    assert_same_rows(job(spark, tables), tables, duckdb_sql.statement(name))


def test_topic_message_round_trip(spark):
    rows = [(1, "a", dt.datetime(2020, 1, 2, 3, 4, 5), None, 1.5),
            (2, None, dt.datetime(2020, 1, 2, 3, 4, 5, 120), "x", None)]
    df = spark.createDataFrame(rows, "ind bigint, s string, ts timestamp, n string, d double")
    topic = {r.post_key: json.loads(r.message) for r in publish.topic_messages(df, "geo", "ind", "app").collect()}
    assert topic[1] == {"records": [{"value": {"ind": 1, "s": "a", "ts": "2020-01-02 03:04:05",
                                               "n": None, "d": 1.5}}]}
    assert topic[2]["records"][0]["value"]["ts"] == "2020-01-02 03:04:05.000120"
    stream = {r.post_key: (r.stream_name, json.loads(r.message))
              for r in publish.stream_messages(df, "geo", "ind", "app").collect()}
    name, body = stream[2]
    assert name == "streaming-app-geo" and body["StreamName"] == name
    assert body["PartitionKey"] == "2" and body["Data"]["ts"] == "2020-01-02T03:04:05.000120"
    assert body["Data"]["s"] is None


def test_publish_delivers_every_message(spark):
    df = spark.createDataFrame([(i, f"m{i}") for i in range(1200)], "post_key bigint, message string")
    folder = tempfile.mkdtemp()
    publish.publish(df, publish.FileSender(folder), partitions=4)
    sent = []
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), encoding="utf-8") as f:
            sent += [json.loads(line)["post_key"] for line in f]
    assert sorted(sent) == list(range(1200))


def test_failed_send_fails_the_job(spark):
    def refuse(batch):
        raise IOError("endpoint down")

    df = spark.createDataFrame([(1, "m")], "post_key bigint, message string")
    with pytest.raises(Exception):
        publish.publish(df, refuse)


def test_producer_messages_follow_draws(spark, data_root):
    tables = f"{data_root}/sf0.001"
    sent_to = tempfile.mkdtemp()
    out = producers.run_produce_topic_messages(spark, tables, app="app", draws=300,
                                               sender=publish.FileSender(sent_to))
    rows = out.collect()
    draws = sampling.sample_aligned(*producers.source_tables(spark, tables).values(), draws=300).collect()
    expected = sum((r["index"] is not None) + (r.geo_ind is not None) + (r.user_ind is not None)
                   for r in draws)
    assert len(rows) == expected
    pins = [r for r in rows if r.topic == "app.pin"]
    assert all(json.loads(r.message)["records"][0]["value"]["index"] == r.post_key for r in pins)
    delivered = sum(1 for name in os.listdir(sent_to) for _ in open(os.path.join(sent_to, name)))
    assert delivered == expected


class _Reply:
    """Stand-in for an HTTP reply object; no connection is made."""

    def __init__(self, status):
        self.status = status

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_http_sender_posts_each_message_and_raises_on_refusal(monkeypatch):
    seen = []

    def fake_urlopen(request, timeout):
        seen.append((request.full_url, request.get_method(), request.data))
        return _Reply(200 if len(seen) < 3 else 503)

    monkeypatch.setattr(publish.urllib.request, "urlopen", fake_urlopen)
    sender = publish.HttpSender("http://proxy.invalid/topics/app.pin")
    sender([{"message": '{"a":1}'}, {"message": '{"a":2}'}])
    assert [m for _, _, m in seen] == [b'{"a":1}', b'{"a":2}'] and seen[0][1] == "POST"
    with pytest.raises(IOError):
        sender([{"message": "{}"}])


def test_scan_table_by_format_and_path(spark, sf_small):
    from feedlens.sources.tables import scan_table
    df = scan_table(spark, "parquet", f"{sf_small}/pin_source.parquet")
    assert df.count() == spark.read.parquet(f"{sf_small}/pin_source.parquet").count()


def test_topic_records_shape(spark):
    messages = spark.createDataFrame([("app.pin", 7, "{}")], "topic string, post_key bigint, message string")
    assert [tuple(r) for r in publish.topic_records(messages).collect()] == [("app.pin", "7", "{}")]


def test_sampled_rows_are_delivered_in_full(spark, sf_small):
    sources = producers.source_tables(spark, sf_small)
    drawn = sampling.sample_aligned(sources["pin"], sources["geo"], sources["user"], draws=500)
    paths = producers.deliver_sampled_rows(drawn, sources, tempfile.mkdtemp())
    keys = drawn.collect()
    pins = spark.read.parquet(paths["pin"])
    assert pins.columns == ["draw"] + sources["pin"].columns
    assert pins.count() == sum(r["index"] is not None for r in keys)
    by_draw = {r.draw: r["index"] for r in pins.collect()}
    assert all(by_draw.get(r.draw) == r["index"] for r in keys if r["index"] is not None)


def test_messages_from_any_source_tables(spark):
    pin = spark.createDataFrame([(i, f"p{i}") for i in range(5)], "index bigint, title string")
    other = spark.createDataFrame([(i, f"o{i}") for i in range(5)], "ind bigint, name string")
    sent = producers.produce_messages({"pin": pin, "geo": other, "user": other}, "topic", app="app", draws=2000)
    offsets = sampling.draw_offsets(spark, 2000).where("offset < 5").count()
    assert sent.count() == 3 * offsets
