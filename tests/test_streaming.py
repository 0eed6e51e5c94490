"""Stream ingestion from made-up records replayed from Parquet files."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from feedlens.schemas import STREAM_RECORD
from feedlens.streaming import ingest, monitors
from feedlens.streaming.sinks import CheckpointMismatch, run_to_end

T0 = dt.datetime(2026, 3, 2, 0, 0)

# Made-up stream payloads, including broken and odd ones.
PAYLOADS = [
    ("pin", json.dumps({"index": 1, "title": "café", "follower_count": 12, "downloaded": 1,
                        "category": "art", "client_version": "2"}).encode()),
    ("pin", '{"index": 2, "title": "caf\xe9", "category": "art"}'.encode("latin-1")),
    ("pin", b'{"index": "3", "category": "x"}'),
    ("pin", b'{"index": 4, "title": "cut'),
    ("geo", b'{"ind": 1, "timestamp": "2020-07-23T23:23:31.5", "latitude": 1, "longitude": 2, "country": "X"}'),
    ("geo", b'{"ind": 2, "timestamp": "2020-07-23 23:23:31", "country": "Y"}'),
    ("user", b'{"ind": 1, "first_name": "A", "age": 30, "date_joined": "2016-01-01T00:00:00"}'),
]


def _records(spark, copies_of_first: int = 2) -> str:
    rows = []
    for i, (feed, data) in enumerate(PAYLOADS):
        rows.append((f"streaming-app-{feed}", "shard-0", str(i), "partition_key",
                     T0 + dt.timedelta(minutes=37 * i), bytearray(data)))
    rows += [rows[0]] * (copies_of_first - 1)
    folder = tempfile.mkdtemp(prefix="records-")
    for i, row in enumerate(rows):
        spark.createDataFrame([row], STREAM_RECORD).write.mode("append").parquet(folder)
    return folder


def _stream(spark, folder):
    return ingest.read_records(spark, "parquet", folder, {"maxFilesPerTrigger": "2"})


def _run(spark, feed, folder, **kw):
    work = tempfile.mkdtemp()
    run_to_end(ingest.start_ingest(_stream(spark, folder), feed, f"{work}/t", f"{work}/c",
                                   available_now=True, **kw))
    return spark.read.parquet(f"{work}/t")


def test_pin_decoding_rules(spark):
    decoded = _run(spark, "pin", _records(spark)).collect()
    assert len(decoded) == 5
    by_index = {r["index"]: r for r in decoded if r["index"] is not None}
    assert by_index[1]["title"] == "café" and by_index[1]["follower_count"] == "12"
    assert by_index[2]["title"] == "caf\ufffd" and by_index[2]["category"] == "art"
    unkeyed = [r for r in decoded if r["index"] is None]
    assert sorted(r["category"] or "" for r in unkeyed) == ["", "x"]
    assert all(v is None for r in unkeyed if r["category"] is None for v in r.asDict().values())


def test_geo_time_layout(spark):
    rows = {r["ind"]: r for r in _run(spark, "geo", _records(spark)).collect()}
    assert rows[1]["timestamp"] == dt.datetime(2020, 7, 23, 23, 23, 31, 500000)
    assert rows[1]["latitude"] == 1.0
    assert rows[2]["timestamp"] is None and rows[2]["country"] == "Y"


def test_clean_on_the_way(spark):
    rows = _run(spark, "pin", _records(spark), clean=True).collect()
    assert rows and all("downloaded" not in r.asDict() for r in rows)
    assert {r["follower_count"] for r in rows if r["ind"] == 1} == {12}


def test_guard_refuses_new_checkpoint_over_table(spark):
    folder = _records(spark)
    work = tempfile.mkdtemp()
    run_to_end(ingest.start_ingest(_stream(spark, folder), "pin", f"{work}/t", f"{work}/c",
                                   available_now=True))
    with pytest.raises(CheckpointMismatch):
        ingest.start_ingest(_stream(spark, folder), "pin", f"{work}/t", f"{work}/other")


def test_resume_appends_only_new_records(spark):
    folder = _records(spark)
    work = tempfile.mkdtemp()
    run_to_end(ingest.start_ingest(_stream(spark, folder), "pin", f"{work}/t", f"{work}/c",
                                   available_now=True))
    first = spark.read.parquet(f"{work}/t").count()
    run_to_end(ingest.start_ingest(_stream(spark, folder), "pin", f"{work}/t", f"{work}/c",
                                   available_now=True))
    assert spark.read.parquet(f"{work}/t").count() == first
    extra = spark.createDataFrame([("streaming-app-pin", "shard-1", "9", "9", T0,
                                    bytearray(b'{"index": 9}'))], STREAM_RECORD)
    extra.write.mode("append").parquet(folder)
    run_to_end(ingest.start_ingest(_stream(spark, folder), "pin", f"{work}/t", f"{work}/c",
                                   available_now=True))
    assert spark.read.parquet(f"{work}/t").count() == first + 1


def test_replay_needs_new_locations(spark):
    folder = _records(spark)
    work = tempfile.mkdtemp()
    os.makedirs(f"{work}/taken")
    with pytest.raises(FileExistsError):
        ingest.start_replay(_stream(spark, folder), "pin", f"{work}/taken", f"{work}/c")
    run_to_end(ingest.start_replay(_stream(spark, folder), "pin", f"{work}/new", f"{work}/c",
                                   available_now=True))
    assert spark.read.parquet(f"{work}/new").count() == 5


def test_ingest_all_keeps_streams_apart(spark):
    folder = _records(spark)
    work = tempfile.mkdtemp()
    tables = {f: f"{work}/{f}" for f in ingest.FEED_NAMES}
    checks = {f: f"{work}/{f}-c" for f in ingest.FEED_NAMES}
    for q in ingest.start_ingest_all(_stream(spark, folder), tables, checks, available_now=True).values():
        run_to_end(q)
    assert {f: spark.read.parquet(p).count() for f, p in tables.items()} == {"pin": 5, "geo": 2, "user": 1}


def test_monitors(spark):
    folder = _records(spark, copies_of_first=3)
    work = tempfile.mkdtemp()
    run_to_end(monitors.start_dedup(_stream(spark, folder), f"{work}/d", f"{work}/dc", available_now=True))
    assert spark.read.parquet(f"{work}/d").count() == len(PAYLOADS)
    run_to_end(monitors.start_quarantine(_stream(spark, folder), f"{work}/q", f"{work}/qc",
                                         available_now=True))
    assert [r.sequence_number for r in spark.read.parquet(f"{work}/q").collect()] == ["3"]
    run_to_end(monitors.start_running_result(monitors.arrivals_per_hour(_stream(spark, folder)),
                                             f"{work}/h", f"{work}/hc", available_now=True))
    hours = spark.read.parquet(f"{work}/h")
    assert hours.groupBy().sum("records").first()[0] == len(PAYLOADS) + 2
    run_to_end(monitors.start_running_result(monitors.category_counts(_stream(spark, folder)),
                                             f"{work}/k", f"{work}/kc", available_now=True))
    counts = {r.category: r.records for r in spark.read.parquet(f"{work}/k").collect()}
    assert counts == {"art": 4, "x": 1, None: 1}
    repeats = monitors.repeat_payloads(spark.read.parquet(folder)).collect()
    assert len(repeats) == 1 and repeats[0].copies == 3 and repeats[0].distinct_sequences == 1


def _brute_force_decode(data: bytes, feed: str):
    """Independent decoding written directly from the rules, in plain Python."""
    import re
    schema = ingest.FEEDS[feed]["stream"]
    text = bytes(data).decode("utf-8", errors="replace")
    stripped = text[1:] if text.startswith("﻿") else text
    try:
        obj = json.loads(stripped, parse_int=lambda s: ("int", s), parse_float=lambda s: ("float", s),
                         parse_constant=lambda s: ("const", s))
    except ValueError:
        obj = None
    if not isinstance(obj, dict) or not re.fullmatch(r"\s*\{[\s\S]*\}\s*", stripped):
        return tuple(None for _ in schema.fields)
    out = []
    for f in schema.fields:
        v = obj.get(f.name)
        kind = f.dataType.simpleString()
        if v is None:
            out.append(None)
        elif kind in ("bigint", "int"):
            bits = 63 if kind == "bigint" else 31
            ok = isinstance(v, tuple) and v[0] == "int" and -2**bits <= int(v[1]) < 2**bits
            out.append(int(v[1]) if ok else None)
        elif kind == "double":
            out.append(float(v[1]) if isinstance(v, tuple) and v[0] in ("int", "float") else None)
        elif kind == "timestamp":
            ok = isinstance(v, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?", v)
            try:
                out.append(dt.datetime.fromisoformat(v) if ok else None)
            except ValueError:
                out.append(None)
        elif isinstance(v, tuple):
            out.append(v[1])
        elif isinstance(v, bool):
            out.append("true" if v else "false")
        elif isinstance(v, str):
            out.append(v)
        else:
            out.append(json.dumps(v, separators=(",", ":"), ensure_ascii=False))
    return tuple(out)


@pytest.mark.parametrize("feed", ingest.FEED_NAMES)
def test_decoding_matches_brute_force_on_stored_records(spark, data_root, feed):
    records = spark.read.parquet(f"{data_root}/sf0.1/stream_records.parquet")
    mine = records.where(records.stream_name.endswith(f"-{feed}"))
    got = sorted((tuple(r) for r in ingest.decode_payloads(mine, feed).collect()), key=repr)
    want = sorted((_brute_force_decode(r.data, feed) for r in mine.select("data").collect()), key=repr)
    assert len(got) == len(want)
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:3]


def test_bounded_dedup_drops_close_copies(spark):
    folder = _records(spark, copies_of_first=3)
    work = tempfile.mkdtemp()
    run_to_end(monitors.start_dedup(_stream(spark, folder), f"{work}/d", f"{work}/dc",
                                    available_now=True, within="1 day"))
    assert spark.read.parquet(f"{work}/d").count() == len(PAYLOADS)


def test_stream_tables_give_the_batch_report(spark, data_root):
    from feedlens.plans import reports_from_streams
    records = spark.read.parquet(f"{data_root}/sf0.01/stream_records.parquet")
    folder = tempfile.mkdtemp(prefix="records-") + "/files"
    records.repartition(3).write.parquet(folder)
    work = tempfile.mkdtemp()
    stream = ingest.read_records(spark, "parquet", folder, {"maxFilesPerTrigger": "1"})
    for feed in ("pin", "geo"):
        run_to_end(ingest.start_ingest(stream, feed, f"{work}/{feed}", f"{work}/{feed}-c",
                                       available_now=True))
    streamed = reports_from_streams.top_category_by_country_from_stream_tables(
        spark.read.parquet(f"{work}/pin"), spark.read.parquet(f"{work}/geo"))
    batch = reports_from_streams.top_category_by_country_from_stream_tables(
        ingest.decode_payloads(ingest.feed_records(records, "pin"), "pin"),
        ingest.decode_payloads(ingest.feed_records(records, "geo"), "geo"))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_append_to_named_table(spark):
    folder = _records(spark)
    work = tempfile.mkdtemp()
    from feedlens.streaming.sinks import append_to_table
    query = append_to_table(ingest.decoded_feed(_stream(spark, folder), "user"), f"{work}/t",
                            f"{work}/c", table_name="user_stream_rows", available_now=True)
    run_to_end(query)
    assert spark.table("user_stream_rows").count() == 1


def test_records_from_a_topic_shaped_source(spark):
    topic_rows = spark.createDataFrame(
        [("k1", bytearray(b'{"ind": 5, "country": "X"}'), "streaming-app-geo", 0, 17, T0)],
        "key string, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    records = ingest.normalize_records(topic_rows)
    assert records.columns == [f.name for f in STREAM_RECORD.fields]
    row = ingest.decoded_feed(records, "geo").first()
    assert (row.ind, row.country) == (5, "X")


def test_clean_geo_and_user_streams(spark):
    folder = _records(spark)
    geo = {r.ind: r for r in _run(spark, "geo", folder, clean=True).collect()}
    assert geo[1].coordinates == [1.0, 2.0] and geo[1].timestamp == dt.datetime(2020, 7, 23, 23, 23, 31, 500000)
    user = _run(spark, "user", folder, clean=True).collect()
    assert [(r.user_name, r.age) for r in user] == [("A", 30)]


def test_new_table_refuses_a_used_checkpoint(spark):
    folder, work = _records(spark), tempfile.mkdtemp()
    run_to_end(ingest.start_ingest(_stream(spark, folder), "pin", f"{work}/t", f"{work}/c", available_now=True))
    with pytest.raises(CheckpointMismatch):
        ingest.start_ingest(_stream(spark, folder), "pin", f"{work}/other", f"{work}/c", available_now=True)
    assert not os.path.exists(f"{work}/other")


def test_streams_can_be_named(spark):
    folder, work = tempfile.mkdtemp(prefix="records-"), tempfile.mkdtemp()
    rows = [(name, "s", "1", "k", T0, bytearray(b'{"index": 1, "ind": 2}')) for name in ("posts", "app.geo", "app.user")]
    spark.createDataFrame(rows, STREAM_RECORD).write.mode("append").parquet(folder)
    feeds = ("pin", "geo", "user")
    for query in ingest.start_ingest_all(_stream(spark, folder), {f: f"{work}/{f}" for f in feeds}, {f: f"{work}/c-{f}" for f in feeds},
                                         available_now=True, streams={"pin": "posts", "geo": ".geo", "user": ".user"}).values():
        run_to_end(query)
    run_to_end(ingest.start_replay(_stream(spark, folder), "pin", f"{work}/again", f"{work}/c-again", available_now=True, stream="posts"))
    assert [spark.read.parquet(f"{work}/{name}").count() for name in (*feeds, "again")] == [1, 1, 1, 1]
