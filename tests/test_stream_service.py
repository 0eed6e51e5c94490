"""Reading shards of a stream service, with pages made up for the test."""

import datetime as dt
import json

from pyspark.sql import functions as F

from feedlens.session import new_work_dir
from feedlens.sources.landed import is_malformed
from feedlens.streaming.stream_service import ShardReader, ShardRange, load_streams

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
STREAMS = {"pin": "posts", "geo": "places", "user": "people"}
# Made-up payloads; the second of each pair says whether it is exactly one JSON object.
PAYLOADS = [
    (b'{"index": 1, "ind": 1, "title": "a } b", "age": 3}', True), (b' {"ind": {"a": [1, {}]}}\n', True), (b"{}", True),
    (b'{"ind": 1}] }', False), (b'{"ind": 1}],[{"ind": 2}', False), (b'{"ind": 1} }', False), (b'{"ind": 1}{"ind": 2}', False),
    (b'{"ind": 1},{"ind": 2}', False), (b'{"ind": 1}, "b": {}', False), (b"{'ind': 1}", False), (b'{"ind": NaN}', False), (b'{"ind": 1', False), (b"[{}]", False),
    (b"null", False), (b"", False), (None, False), (b"Internal Server Error", False), (b'{"ind": "\xff"}', True), (b'{"ind": 1} x', False),
]


class Client:
    """Two shards per stream.  Pages hold up to three records and some are empty."""

    def __init__(self):
        self.pages = {}
        for s, stream in enumerate(STREAMS.values()):
            for shard in range(2):
                records = [{"SequenceNumber": str(i), "PartitionKey": "k", "Data": data,
                            "ApproximateArrivalTimestamp": T0 + dt.timedelta(minutes=i, microseconds=s)}
                           for i, (data, _) in enumerate(PAYLOADS) if i % 2 == shard]
                self.pages[stream, f"shard-{shard}"] = [[], records[:3], [None], [], records[3:4], records[4:7], [], records[7:], []]

    def list_shards(self, StreamName=None, NextToken=None):
        if NextToken:
            return {"Shards": [{"ShardId": "shard-1"}]}
        return {"Shards": [{"ShardId": "shard-0"}], "NextToken": "more"}

    def get_shard_iterator(self, StreamName, ShardId, ShardIteratorType, Timestamp=None):
        return {"ShardIterator": (StreamName, ShardId, 0, Timestamp or T0)}

    def get_records(self, ShardIterator):
        stream, shard, at, since = ShardIterator
        pages = self.pages[stream, shard]
        return {"Records": [r for r in pages[at] if r is None or r["ApproximateArrivalTimestamp"] >= since],
                "MillisBehindLatest": 1000 * (len(pages) - 1 - at), "NextShardIterator": (stream, shard, at + 1, since)}


def test_every_record_is_stored_once_over_several_runs(spark):
    folder = new_work_dir(spark, "service-test")
    for minutes in (0, 7, 7, None):  # runs that end before any record, within the shards, without news, and at the end
        records = load_streams(spark, Client, STREAMS, folder, until=None if minutes is None else T0 + dt.timedelta(minutes=minutes))
    got = sorted((r.stream_name, int(r.sequence_number), r.data and bytes(r.data), r.malformed) for r in records.collect())
    assert got == sorted((stream, i, data, not good) for stream in STREAMS.values() for i, (data, good) in enumerate(PAYLOADS))
    assert spark.read.parquet(f"{folder}/malformed").count() == 3 * sum(not good for _, good in PAYLOADS)
    pins = spark.read.parquet(f"{folder}/pin").where("index = 1").collect()
    assert [row.title for row in pins] == ["a } b"]


def test_neighbouring_ranges_split_a_shard():
    reader = ShardReader(Client, ["posts"], None)
    ms = int(T0.timestamp() * 1000)
    whole = list(reader.read(ShardRange("posts", "shard-0", 0, ms + 10**7)))
    middle = ms + 4 * 60_000
    parts = [list(reader.read(ShardRange("posts", "shard-0", since, until))) for since, until in ((0, middle), (middle, ms + 10**7))]
    assert parts[0] + parts[1] == whole and all(parts)


def test_malformed_matches_a_json_parser(spark):
    cases = [data.decode("utf-8", "replace") for data, _ in PAYLOADS if data is not None]
    found = spark.createDataFrame([(c,) for c in cases], "line string").select("line", is_malformed(F.col("line")).alias("bad")).collect()

    def one_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=lambda name: 1 / 0), dict)
        except (ValueError, ZeroDivisionError):
            return False

    assert {r.line: r.bad for r in found} == {c: not one_object(c) for c in cases}
