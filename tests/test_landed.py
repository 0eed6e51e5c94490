"""Landed topic files: typed scan, partition selection, quarantine, daily job
and the incremental loader, on small files written by the test."""

from __future__ import annotations

import os
import tempfile
import time

from pyspark.sql import functions as F

from feedlens.operators.cleaning import clean_pin
from feedlens.schemas import FEEDS
from feedlens.sources import landed
from feedlens.streaming.landed_load import load_landed_files

# Made-up landed lines; several are deliberately broken.
GOOD = '{"index": 1, "title": "Nordic nook", "follower_count": "12k", "downloaded": 1, "save_location": "Local save in /data/a", "category": "art"}'
BOM = '﻿{"index": 2, "title": "b", "category": "art"}'
KEY_AS_TEXT = '{"index": "3", "title": 12, "category": "x"}'
TRUNCATED = '{"index": 4, "title": "cut'
ERROR_PAGE = "Internal Server Error"
ARRAY = '[{"index": 5}]'
BARE = "5"
TRAILING = '{"index": 6} more'


def _land(root: str, topic: str, partition: int, name: str, lines: list[str]) -> None:
    folder = os.path.join(root, "topics", topic, f"partition={partition}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")


def _landing() -> str:
    root = tempfile.mkdtemp(prefix="landing-")
    _land(root, "app.pin", 0, "app.pin+0+0000000000.json",
          [GOOD, BOM, KEY_AS_TEXT, TRUNCATED, GOOD])
    _land(root, "app.pin", 1, "app.pin+1+0000000000.json", [ERROR_PAGE, ARRAY, BARE, TRAILING])
    _land(root, "app.geo", 0, "app.geo+0+0000000000.json",
          ['{"ind": 1, "timestamp": "2020-01-02 03:04:05", "latitude": 1, "longitude": 2.5, "country": "X"}'])
    _land(root, "app.user", 0, "app.user+0+0000000000.json",
          ['{"ind": 1, "first_name": "A", "last_name": null, "age": 30, "date_joined": "2016-01-01 00:00:00"}'])
    return root


def test_scan_keeps_every_line_with_its_rules(spark):
    root = _landing()
    rows = landed.scan_landed(spark, root, "pin").collect()
    assert len(rows) == 9
    by_line = {r["_corrupt_record"]: r for r in rows if r["_corrupt_record"]}
    assert set(by_line) == {KEY_AS_TEXT, TRUNCATED, ERROR_PAGE, ARRAY, BARE, TRAILING}
    typed = by_line[KEY_AS_TEXT]
    assert typed["index"] is None and typed["title"] == "12" and typed["category"] == "x"
    for bad in (TRUNCATED, ERROR_PAGE, ARRAY, BARE, TRAILING):
        assert all(by_line[bad][c] is None for c in ("index", "title", "category"))
    good = [r for r in rows if r["_corrupt_record"] is None]
    assert sorted(r["index"] for r in good) == [1, 1, 2]


def test_geo_integer_latitude_converts(spark):
    row = landed.scan_landed(spark, _landing(), "geo").collect()[0]
    assert row["latitude"] == 1.0 and row["timestamp"] == "2020-01-02 03:04:05"


def test_one_partition_reads_only_its_folder(spark):
    root = _landing()
    df = landed.scan_landed(spark, root, "pin", partition=0)
    assert df.count() == 5
    assert all("partition=0" in f for f in df.inputFiles())
    assert landed.scan_landed(spark, root, "pin", partition=7).count() == 0


def test_quarantine_keeps_original_text(spark):
    root = _landing()
    out = landed.quarantine_landed(spark, root, tempfile.mkdtemp() + "/q").collect()
    assert sorted(r.line for r in out) == sorted([TRUNCATED, ERROR_PAGE, ARRAY, BARE, TRAILING])
    assert {r.topic for r in out} == {"app.pin"}
    assert all(r.file_name.startswith("topics/app.pin/partition=") for r in out)


def test_daily_job_counts_and_tables(spark):
    root = _landing()
    out_root = tempfile.mkdtemp()
    report = {r.feed: r for r in landed.clean_landed_feeds(spark, root, out_root).collect()}
    assert (report["pin"].lines_read, report["pin"].malformed_lines, report["pin"].rows_written) == (9, 5, 9)
    assert report["geo"].rows_written == 1 and report["user"].malformed_lines == 0
    pins = spark.read.parquet(f"{out_root}/pin")
    assert pins.columns[0] == "ind" and pins.count() == 9
    assert pins.where("ind = 1").first()["follower_count"] == 12000


def test_incremental_load_takes_each_file_once(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    table, checkpoint = tempfile.mkdtemp() + "/t", tempfile.mkdtemp() + "/c"
    _land(root, "app.pin", 0, "a.json", [GOOD, GOOD])
    load_landed_files(spark, root, "pin", table, checkpoint)
    _land(root, "app.pin", 1, "b.json", [BOM, TRUNCATED])
    load_landed_files(spark, root, "pin", table, checkpoint)
    load_landed_files(spark, root, "pin", table, checkpoint)
    rows = spark.read.parquet(table).collect()
    assert sorted((r.ind or 0) for r in rows) == [0, 1, 1, 2]


def test_generic_json_lines_reader(spark):
    root = _landing()
    pattern = f"{root}/topics/*.pin/partition=*/*.json"
    declared = landed.read_json_lines(spark, pattern, landed.FEEDS["pin"]["landed"])
    assert "_corrupt_record" in declared.columns and declared.count() >= 8
    # One line carries the key as text, so inference widens the key to string.
    inferred = landed.read_json_lines(spark, pattern)
    assert dict(inferred.dtypes)["index"] == "string" and "_corrupt_record" in inferred.columns
    good_only = landed.read_json_lines(spark, f"{root}/topics/*.geo/partition=*/*.json")
    assert dict(good_only.dtypes)["ind"] == "bigint"


def test_incremental_load_survives_a_stop_midway(spark):
    from feedlens.streaming.landed_load import start_landed_load
    root = tempfile.mkdtemp(prefix="landing-")
    table, checkpoint = tempfile.mkdtemp() + "/t", tempfile.mkdtemp() + "/c"
    for i in range(6):
        _land(root, "app.pin", i % 3, f"f{i}.json", [GOOD.replace('"index": 1', f'"index": {10 + i}')] * 3)
    query = start_landed_load(spark, root, "pin", table, checkpoint, max_files_per_batch=1,
                              available_now=False)
    while query.isActive and query.lastProgress is None:
        query.awaitTermination(0.2)
    query.stop()
    load_landed_files(spark, root, "pin", table, checkpoint, max_files_per_batch=2)
    load_landed_files(spark, root, "pin", table, checkpoint)
    keys = sorted(r.ind for r in spark.read.parquet(table).collect())
    assert keys == sorted([10 + i for i in range(6)] * 3)


def test_one_feed_reads_only_its_topic(spark):
    df = landed.scan_landed(spark, _landing(), "geo")
    assert df.inputFiles() and all("/app.geo/" in f for f in df.inputFiles())


def test_quarantine_reruns_and_streams(spark):
    from feedlens.streaming.landed_load import start_landed_quarantine
    from feedlens.streaming.sinks import run_to_end
    root = _landing()
    path = tempfile.mkdtemp() + "/q"
    landed.quarantine_landed(spark, root, path)
    assert landed.quarantine_landed(spark, root, path).count() == 5
    table, checkpoint = tempfile.mkdtemp() + "/t", tempfile.mkdtemp() + "/c"
    run_to_end(start_landed_quarantine(spark, root, table, checkpoint))
    _land(root, "app.geo", 1, "app.geo+1+0000000000.json", [TRUNCATED])
    run_to_end(start_landed_quarantine(spark, root, table, checkpoint))
    rows = spark.read.parquet(table).collect()
    assert sorted(r.line for r in rows) == sorted([TRUNCATED, ERROR_PAGE, ARRAY, BARE, TRAILING, TRUNCATED])
    assert {r.topic for r in rows} == {"app.pin", "app.geo"}


def test_checking_lines_costs_little_beside_parsing_them(spark):
    # Made-up posts of about 500 characters, checked in several tasks at once.
    text = F.concat(F.lit('{"index": '), F.col("id").cast("string"), F.lit(', "follower_count": "12k", "description": "' + "a few words " * 40 + '"}'))
    lines = spark.range(0, 100_000, 1, 8).select(text.alias("line")).cache()
    assert lines.count() == 100_000

    def seconds(rows):
        runs = []
        for _ in range(2):
            start = time.monotonic()
            rows.write.format("noop").mode("overwrite").save()
            runs.append(time.monotonic() - start)
        return min(runs)

    schema = FEEDS["pin"]["landed"]
    parsing = seconds(lines.select(F.from_json("line", schema)))
    # Other expressions run first, as in a session that has cleaned posts before.
    seconds(clean_pin(landed.parse_json_lines(lines, schema)))
    checking = seconds(lines.select(landed.is_malformed(F.col("line"))))
    lines.unpersist()
    assert checking < 5 * parsing + 1, (checking, parsing)
