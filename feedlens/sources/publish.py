"""Publish feed rows as topic messages or stream records.

Messages are built as column expressions (``to_json`` over a struct), so
encoding runs inside the JVM; sending happens per partition through a
caller-given sender.  A sender raises on any failed delivery, Spark then
retries the task, and delivery is therefore at least once.
"""

from __future__ import annotations

import json
import os
import urllib.parse
import urllib.request
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_SIZE = 500


def _time_text(ts: Column, separator: str) -> Column:
    """'YYYY-MM-DD HH:MM:SS' (or with 'T') in UTC, '.ffffff' only when the
    microseconds are not zero."""
    ts = ts.cast("timestamp")
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    base = F.date_format(ts, f"yyyy-MM-dd'{separator}'HH:mm:ss")
    return F.when(ts.isNotNull(), F.concat(base, F.when(
        micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))))


def row_struct(df: DataFrame, separator: str = " ", exclude: tuple[str, ...] = ()) -> Column:
    """Every column under its own name (except ``exclude``); timestamps as text."""
    cols = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = _time_text(c, separator)
        cols.append(c.alias(f.name))
    return F.struct(*cols)


_JSON = {"ignoreNullFields": "false"}


def topic_message_columns(source: DataFrame, feed: str, key: str, app: str,
                          exclude: tuple[str, ...] = ()) -> list[Column]:
    """``topic, post_key, message`` with message ``{"records":[{"value":ROW}]}``."""
    row = row_struct(source, " ", exclude)
    envelope = F.struct(F.array(F.struct(row.alias("value"))).alias("records"))
    return [F.lit(f"{app}.{feed}").alias("topic"), F.col(key).cast("bigint").alias("post_key"),
            F.to_json(envelope, _JSON).alias("message")]


def stream_message_columns(source: DataFrame, feed: str, key: str, app: str,
                           exclude: tuple[str, ...] = ()) -> list[Column]:
    """``stream_name, post_key, message`` with message
    ``{"StreamName":..., "Data":ROW, "PartitionKey":"<post key>"}``."""
    name = f"streaming-{app}-{feed}"
    envelope = F.struct(F.lit(name).alias("StreamName"),
                        row_struct(source, "T", exclude).alias("Data"),
                        F.col(key).cast("string").alias("PartitionKey"))
    return [F.lit(name).alias("stream_name"), F.col(key).cast("bigint").alias("post_key"),
            F.to_json(envelope, _JSON).alias("message")]


def topic_messages(source: DataFrame, feed: str, key: str, app: str) -> DataFrame:
    return source.select(*topic_message_columns(source, feed, key, app))


def stream_messages(source: DataFrame, feed: str, key: str, app: str) -> DataFrame:
    return source.select(*stream_message_columns(source, feed, key, app))


class FileSender:
    """Deliver message batches as JSON-lines files in a folder that all executors mount.

    Each call writes one new file, so a retried task writes its batch again
    under a new name (at least once)."""

    def __init__(self, folder: str):
        scheme, _, path = folder.rpartition(":")
        if scheme not in ("", "file"):
            raise ValueError(f"{folder} is no path of a mounted folder")
        self.folder = path

    def __call__(self, batch: list[dict]) -> None:
        os.makedirs(self.folder, exist_ok=True)
        target = os.path.join(self.folder, f"{uuid.uuid4().hex}.jsonl")
        with open(target + ".tmp", "w", encoding="utf-8") as out:
            for record in batch:
                out.write(json.dumps(record, ensure_ascii=False) + "\n")
        os.replace(target + ".tmp", target)


class HttpSender:
    """Send each message to a REST endpoint (for example a topic proxy);
    any reply whose status is not in ``accepted`` (2xx by default) raises so
    Spark retries the task.

    ``url`` may hold ``{topic}`` or ``{stream_name}``, which each message fills
    in, so one sender serves several topics or streams.  ``method`` is POST or PUT.
    """

    def __init__(self, url: str, headers: dict[str, str] | None = None, timeout: float = 30, method: str = "POST",
                 accepted: Iterable[int] = range(200, 300)):
        self.url, self.headers, self.timeout, self.method = url, headers or {}, timeout, method
        self.accepted = frozenset(accepted)

    def __call__(self, batch: list[dict]) -> None:
        for record in batch:
            request = urllib.request.Request(
                self.url.format_map({k: urllib.parse.quote(str(v), safe="") for k, v in record.items()}),
                data=record["message"].encode("utf-8"), method=self.method,
                headers={"Content-Type": "application/json", **self.headers})
            with urllib.request.urlopen(request, timeout=self.timeout) as reply:
                if reply.status not in self.accepted:
                    raise IOError(f"delivery failed with status {reply.status}")


def publish(messages: DataFrame, sender, spread_by: str | None = None,
            partitions: int | None = None) -> None:
    """Send every message row through ``sender`` (called with lists of row
    dicts of at most ``BATCH_SIZE``) from the tasks that hold them.  Stream
    records carry the post key as partition key, which spreads them over
    shards; ``spread_by`` optionally hash-partitions the rows first (one
    shuffle) when the input partitions are uneven."""
    if spread_by or partitions:
        cols = [spread_by] if spread_by else []
        messages = (messages.repartition(partitions, *cols) if partitions
                    else messages.repartition(*cols))

    def send_partition(rows: Iterable) -> None:
        batch: list[dict] = []
        for row in rows:
            batch.append(row.asDict())
            if len(batch) >= BATCH_SIZE:
                sender(batch)
                batch = []
        if batch:
            sender(batch)

    messages.foreachPartition(send_partition)


def topic_records(messages: DataFrame) -> DataFrame:
    """``topic, key, value`` rows as Spark's Kafka sink expects them: the post
    key as text keys the record, so one post's messages share a partition."""
    return messages.select("topic", F.col("post_key").cast("string").alias("key"),
                           F.col("message").alias("value"))


def write_to_topics(messages: DataFrame, options: dict[str, str], fmt: str = "kafka") -> None:
    """Publish topic messages through Spark's own topic sink (for example
    ``kafka.bootstrap.servers`` in ``options``); delivery is at least once and
    every task writes its own rows.  Needs the sink's package on the cluster."""
    topic_records(messages).write.format(fmt).options(**options).save()
