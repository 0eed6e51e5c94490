"""Nothing that lands is lost, and only whole JSON objects count as rows.  All lines are made up for the test."""

import os
import time

import pytest

from feedlens.operators.joins import row_digest
from feedlens.functions.times import parse_feed_time
from feedlens.sources import landed, publish
from feedlens.streaming import ingest, landed_load
from feedlens.streaming.sinks import CheckpointMismatch

BAD = ['{"index":1}{"index":2}', '{"index":1} junk}', "{'index':1}", '{"index":1', "[]", ""]


def land(root, name, lines, age_days=0):
    folder = os.path.join(root, "topics", "app.pin", "partition=0")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as file:
        file.write("\n".join(lines) + "\n")
    then = time.time() - age_days * 86_400
    os.utime(path, (then, then))


def test_only_one_whole_object_is_a_row(spark, tmp_path):
    land(tmp_path, "a.json", ['{"index":7,"title":"a\\rb"} \r', *BAD])
    rows = landed.scan_landed(spark, str(tmp_path), "pin").collect()
    assert len(rows) == 1 + len(BAD)
    assert [r["index"] for r in rows if r["_corrupt_record"] is None] == [7]


def test_stream_payloads_are_checked_alike(spark):
    records = spark.createDataFrame([("app.pin", bytearray(x, "utf-8")) for x in ['{"index":7}', *BAD]], "stream_name string, data binary")
    rows = ingest.decoded_feed(records, "pin", stream="app.pin").collect()
    assert sorted(r["index"] or 0 for r in rows) == [0] * len(BAD) + [7]
    assert ingest.decoded_feed(records, "pin").count() == 0


def test_old_files_load_and_batches_are_counted(spark, tmp_path):
    land(tmp_path, "new.json", ['{"index":1}'])
    land(tmp_path, "old.json", ['{"index":2}'], age_days=10)
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    assert landed_load.load_landed_files(spark, str(tmp_path), "pin", table, checkpoint, 1) == 2
    assert sorted(r.ind for r in spark.read.parquet(table).collect()) == [1, 2]
    assert landed_load.load_landed_files(spark, str(tmp_path), "pin", table, checkpoint, 1) == 0


def test_a_table_keeps_its_checkpoint(spark, tmp_path):
    land(tmp_path, "a.json", ['{"index":1}'])
    for name in "ab":
        landed_load.load_landed_files(spark, str(tmp_path), "pin", str(tmp_path / f"table_{name}"), str(tmp_path / f"checkpoint_{name}"))
    with pytest.raises(CheckpointMismatch):
        landed_load.load_landed_files(spark, str(tmp_path), "pin", str(tmp_path / "table_a"), str(tmp_path / "checkpoint_b"))
    land(tmp_path, "b.json", ['{"index":2}'])
    assert landed_load.load_landed_files(spark, str(tmp_path), "pin", str(tmp_path / "table_a"), str(tmp_path / "checkpoint_a")) == 1


def test_row_digests_and_times(spark):
    rows = spark.sql("SELECT timestamp'2020-01-01 00:00:00.000001' t, 0.0D d UNION ALL "
                     "SELECT timestamp'2020-01-01 00:00:00.000002', 0.0D UNION ALL SELECT timestamp'2020-01-01 00:00:00.000002', -0.0D")
    assert rows.select(row_digest(rows)).distinct().count() == 2
    times = spark.createDataFrame([("2020-07-23 23:23:31",), ("2020-07-23 23:23:31\n",)], "t string")
    assert [r[0] is None for r in times.select(parse_feed_time(times.t)).collect()] == [False, True]


def test_messages_write_times_without_zone_alike(spark):
    row = spark.sql("SELECT timestamp_ntz'2020-07-23 23:23:31' at, 1 index")
    assert '"at":"2020-07-23 23:23:31"' in publish.topic_messages(row, "pin", "index", "app").first().message


def test_file_sender_needs_a_mounted_folder():
    with pytest.raises(ValueError, match="no path"):
        publish.FileSender("hdfs://name/shared")
