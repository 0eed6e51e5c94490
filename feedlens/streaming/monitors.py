"""Running checks over raw stream records.

* ``dedup_records`` drops redeliveries (same stream, shard and sequence
  number).  No watermark: every late copy must still be recognised, so the
  seen keys live in the state store (use the RocksDB provider at scale, which
  keeps state on local disk of each executor, partitioned by key).
* ``arrivals_per_hour`` and ``category_counts`` are running aggregates whose
  result is small (streams x hours, categories); each micro-batch rewrites
  the full current result to its table.
* ``quarantine_malformed`` appends records whose payload is not one JSON
  object, while the ingests keep flowing.
* ``repeat_payloads`` is a batch report over stored records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.session import shuffle_partitions
from feedlens.sources.landed import is_malformed
from feedlens.streaming.ingest import decoded_feed, payload_text
from feedlens.streaming.sinks import append_to_table

RECORD_KEY = ["stream_name", "shard_id", "sequence_number"]


def dedup_records(records: DataFrame, within: str | None = None) -> DataFrame:
    """One row per distinct (stream, shard, sequence number).

    By default every key seen is remembered, so a copy is dropped however late
    it is read.  ``within`` (for example "6 hours") bounds the state instead:
    copies are only recognised while their arrival time is within that delay
    of the latest arrival seen, and older state is purged.
    """
    if within is None:
        return records.dropDuplicates(RECORD_KEY)
    return (records.withWatermark("approximate_arrival_timestamp", within)
                   .dropDuplicatesWithinWatermark(RECORD_KEY))


def arrivals_per_hour(records: DataFrame) -> DataFrame:
    """Records per stream and UTC hour of arrival."""
    hour = F.window("approximate_arrival_timestamp", "1 hour")
    return (records.groupBy("stream_name", hour.alias("w"))
                   .agg(F.count(F.lit(1)).alias("records"))
                   .select("stream_name", F.col("w.start").alias("window_start"),
                           F.col("w.end").alias("window_end"), "records"))


def category_counts(records: DataFrame) -> DataFrame:
    """Decoded pin records per raw category text (NULL for undecodable ones)."""
    return (decoded_feed(records, "pin").groupBy("category")
                                        .agg(F.count(F.lit(1)).alias("records")))


def malformed_records(records: DataFrame) -> DataFrame:
    """Records whose decoded payload is not one complete JSON object."""
    text = payload_text()
    return (records.select("stream_name", "shard_id", "sequence_number", text.alias("raw_text"))
                   .where(is_malformed(F.col("raw_text"))))


def repeat_payloads(records: DataFrame) -> DataFrame:
    """Payloads seen two or more times on a stream, with copies, distinct
    sequence numbers and the arrival spread."""
    return (records.groupBy("stream_name", "data")
                   .agg(F.count(F.lit(1)).alias("copies"),
                        F.countDistinct("shard_id", "sequence_number").alias("distinct_sequences"),
                        F.min("approximate_arrival_timestamp").alias("first_arrival"),
                        F.max("approximate_arrival_timestamp").alias("last_arrival"))
                   .where(F.col("copies") > 1))


def start_dedup(records: DataFrame, table_path: str, checkpoint: str,
                available_now: bool = False, within: str | None = None,
                state_partitions: int | None = None) -> StreamingQuery:
    return append_to_table(dedup_records(records, within), table_path, checkpoint,
                           available_now=available_now, state_partitions=state_partitions)


def start_quarantine(records: DataFrame, table_path: str, checkpoint: str,
                     available_now: bool = False) -> StreamingQuery:
    return append_to_table(malformed_records(records), table_path, checkpoint,
                           available_now=available_now)


def start_running_result(result: DataFrame, table_path: str, checkpoint: str,
                         available_now: bool = False,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Keep the full current result of a running aggregate in a Parquet table,
    rewritten after every micro-batch (an idempotent step, so a replayed batch
    leaves the same table).  ``state_partitions`` sizes the aggregate's state
    store when the query first starts."""
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    writer = (result.writeStream.outputMode("complete").foreachBatch(write)
                    .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    with shuffle_partitions(result.sparkSession, state_partitions):
        return writer.start()
