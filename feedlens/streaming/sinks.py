"""Streaming sinks that keep a table and its checkpoint together.

A file sink writes a ``_spark_metadata`` commit log beside its data and
skips batch ids it has already committed.  A fresh checkpoint over a table
that already has such a log would restart batch ids at 0, and the sink would
silently drop the new rows; ``guard_checkpoint`` refuses that combination.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedlens.session import list_dir, path_exists, read_text, shuffle_partitions, write_text


# Spark's file source skips files a week older than the newest one unless told
# otherwise.  In return it remembers the name of every file it has seen.
FILE_SOURCE = {"maxFileAge": "36500d"}
_OWNER = "_written_by"


class CheckpointMismatch(RuntimeError):
    """A table was paired with a checkpoint that never wrote it."""


def _query_id(spark: SparkSession, checkpoint: str) -> str | None:
    """The id a checkpoint gave its query when it first started."""
    path = f"{checkpoint.rstrip('/')}/metadata"
    return json.loads(read_text(spark, path))["id"] if path_exists(spark, path) else None


def tie_to_table(query: StreamingQuery, spark: SparkSession, table_path: str) -> StreamingQuery:
    """Note in the table's folder which query writes it, for ``guard_checkpoint``."""
    note = f"{table_path.rstrip('/')}/{_OWNER}"
    if not path_exists(spark, note):
        write_text(spark, note, query.id)
    return query


def guard_checkpoint(spark: SparkSession, table_path: str, checkpoint: str) -> None:
    """Raise if the table was written from another checkpoint.

    Its folder notes the query that writes it; a table without that note must
    have no sink log yet, or the checkpoint must have progress.  A table without
    a sink log needs a checkpoint that has committed nothing."""
    note = f"{table_path.rstrip('/')}/{_OWNER}"
    if path_exists(spark, note) and read_text(spark, note) != _query_id(spark, checkpoint):
        raise CheckpointMismatch(f"{table_path} is not written from checkpoint {checkpoint}; "
                                 "resume with the table's own checkpoint or write a new table")
    has_log = bool(list_dir(spark, f"{table_path.rstrip('/')}/_spark_metadata"))
    has_progress = bool(list_dir(spark, f"{checkpoint.rstrip('/')}/commits")) or \
        bool(list_dir(spark, f"{checkpoint.rstrip('/')}/offsets"))
    if has_log and not has_progress:
        raise CheckpointMismatch(
            f"{table_path} already holds a streaming sink log but checkpoint {checkpoint} "
            "has no progress; resume with the table's own checkpoint or write a new table")
    # Every committed batch leaves an entry in the table's sink log.
    if not has_log and list_dir(spark, f"{checkpoint.rstrip('/')}/commits"):
        raise CheckpointMismatch(f"checkpoint {checkpoint} has written another table than {table_path}; "
                                 "give a new table a new checkpoint")


def append_to_table(stream: DataFrame, table_path: str, checkpoint: str,
                    table_name: str | None = None, available_now: bool = False,
                    query_name: str | None = None,
                    state_partitions: int | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table at ``table_path`` (optionally
    registered as ``table_name``), tracking progress in ``checkpoint``.
    ``state_partitions`` sizes the state store of a stateful stream when it
    first starts (default: the session's shuffle partitions)."""
    guard_checkpoint(spark=stream.sparkSession, table_path=table_path, checkpoint=checkpoint)
    writer = (stream.writeStream.format("parquet").outputMode("append")
                    .option("checkpointLocation", checkpoint).option("path", table_path))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with shuffle_partitions(stream.sparkSession, state_partitions):
        query = writer.toTable(table_name) if table_name else writer.start()
    return tie_to_table(query, stream.sparkSession, table_path)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its error."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query
