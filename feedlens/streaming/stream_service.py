"""Read streams from the stream service itself, shard by shard.

The service answers reads of a shard with pages of records.  Progress is kept per
shard as the arrival time up to which its records were taken.  A batch covers the
records that arrived since then; every shard is read by a task of its own, and no
record passes through the driver.  A restarted query repeats its last unfinished
batch with the same bounds, so no record is lost or repeated.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from feedlens.schemas import STREAM_RECORD
from feedlens.sources.landed import is_malformed
from feedlens.streaming import ingest
from feedlens.streaming.sinks import append_to_table, run_to_end

#: Records may show up this long after their arrival stamp, and slightly out of order.
SETTLE_MS = 10_000


def kinesis(region: str, **credentials: str) -> Callable[[], object]:
    """Connects to Kinesis in a region; needs boto3 on all machines.  ``credentials`` are those of ``boto3.client``."""
    def connect():
        import boto3
        return boto3.client("kinesis", region_name=region, **credentials)
    return connect


@dataclass
class ShardRange(InputPartition):
    """The records of a shard that arrived from ``since`` to before ``until``, in milliseconds since 1970."""

    stream: str
    shard: str
    since: int
    until: int


def _millis(time_of_arrival: dt.datetime) -> float:
    return time_of_arrival.timestamp() * 1000


class ShardReader(DataSourceStreamReader):
    """Plans one task per shard and reads its pages until the records of the batch are complete."""

    def __init__(self, connect: Callable[[], object], streams: list[str], until: dt.datetime | None):
        self.connect, self.streams = connect, streams
        self.until = None if until is None else int(_millis(until))
        self.latest = 0

    def initialOffset(self) -> dict:
        return {stream: {} for stream in self.streams}

    def latestOffset(self) -> dict:
        now = int(time.time() * 1000) - SETTLE_MS
        self.latest = max(self.latest, now if self.until is None else min(now, self.until))
        return {stream: dict.fromkeys(self._shards(stream), self.latest) for stream in self.streams}

    def _shards(self, stream: str) -> Iterator[str]:
        client, asked = self.connect(), {"StreamName": stream}
        while asked:
            answer = client.list_shards(**asked)
            yield from (shard["ShardId"] for shard in answer["Shards"])
            asked = {"NextToken": answer["NextToken"]} if answer.get("NextToken") else None

    def partitions(self, start: dict, end: dict) -> list[ShardRange]:
        ranges = [ShardRange(stream, shard, start.get(stream, {}).get(shard, 0), until)
                  for stream, shards in end.items() for shard, until in shards.items()]
        return [r for r in ranges if r.since < r.until]

    def read(self, partition: ShardRange) -> Iterator[tuple]:
        client = self.connect()
        start = {"ShardIteratorType": "TRIM_HORIZON"} if not partition.since else {
            "ShardIteratorType": "AT_TIMESTAMP",
            "Timestamp": dt.datetime.fromtimestamp((partition.since - SETTLE_MS) / 1000, dt.timezone.utc)}
        position = client.get_shard_iterator(StreamName=partition.stream, ShardId=partition.shard, **start)["ShardIterator"]
        while position:
            page = client.get_records(ShardIterator=position)
            arrived = partition.since
            for record in filter(None, page["Records"]):
                arrived = _millis(record["ApproximateArrivalTimestamp"])
                if partition.since <= arrived < partition.until:
                    yield (partition.stream, partition.shard, record["SequenceNumber"], record["PartitionKey"],
                           record["ApproximateArrivalTimestamp"], record["Data"])
            # An empty page says nothing; a shard is read up when the service says so.
            caught_up = page["MillisBehindLatest"] == 0 or arrived > partition.until + SETTLE_MS
            position = None if caught_up else page.get("NextShardIterator")


def read_service(spark: SparkSession, connect: Callable[[], object], streams: list[str],
                 until: dt.datetime | None = None) -> DataFrame:
    """A stream of the records of the named streams, from the earliest on.

    ``connect`` gives a client with the calls ``list_shards``, ``get_shard_iterator``
    and ``get_records``, and is called wherever the service is read.  With ``until``
    records that arrived later are left for another run.
    """
    name = f"stream_service_{uuid.uuid4().hex[:8]}"

    class StreamService(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self):
            return STREAM_RECORD

        def streamReader(self, schema) -> DataSourceStreamReader:
            return ShardReader(connect, streams, until)

    spark.dataSource.register(StreamService)
    return spark.readStream.format(name).load()


def is_malformed_payload(data: str = "data") -> Column:
    """True when a record's bytes, read as UTF-8, are not exactly one JSON object; so is NULL."""
    return F.coalesce(is_malformed(ingest.payload_text(data)), F.lit(True))


def load_streams(spark: SparkSession, connect: Callable[[], object], streams: dict[str, str], folder: str,
                 table_names: dict[str, str] | None = None, until: dt.datetime | None = None) -> DataFrame:
    """Take in all records that the streams hold and no earlier run took; returns the table of records.

    ``streams`` names the stream of each feed.  Under ``folder`` are stored the
    records as they came with a ``malformed`` mark (``records``), the malformed ones
    once more (``malformed``), and each feed's decoded rows under its own name.
    ``table_names`` registers these tables in the catalog.  The service is read
    once; the other tables are filled from the stored records.
    """
    names = table_names or {}
    received = read_service(spark, connect, list(streams.values()), until).withColumn("malformed", is_malformed_payload())
    run_to_end(append_to_table(received, f"{folder}/records", f"{folder}/checkpoints/records", names.get("records"), available_now=True))
    stored = ingest.read_records(spark, "parquet", f"{folder}/records", schema=received.schema)
    queries = [append_to_table(stored.where("malformed"), f"{folder}/malformed", f"{folder}/checkpoints/malformed",
                               names.get("malformed"), available_now=True)]
    queries += ingest.start_ingest_all(stored, {feed: f"{folder}/{feed}" for feed in streams},
                                       {feed: f"{folder}/checkpoints/{feed}" for feed in streams},
                                       available_now=True, table_names=table_names, streams=streams).values()
    for query in queries:
        run_to_end(query)
    return spark.read.parquet(f"{folder}/records")
