"""Load newly landed topic files into a cleaned table, each file exactly once.

The landing folder is read as a streaming file source: its checkpoint records
every file already taken, and the Parquet sink's commit log records every
batch already appended.  Each run picks up only files no earlier run loaded
(``availableNow`` processes what is there and stops), and a run stopped
midway replays its unfinished batch from the checkpoint without duplicating
committed rows.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedlens.sources.landed import (CLEANERS, LINE_SCHEMA, parse_json_lines, quarantine_lines,
                                     topic_glob, with_file_columns)
from feedlens.schemas import FEEDS
from feedlens.session import list_dir
from feedlens.streaming.sinks import FILE_SOURCE, guard_checkpoint, tie_to_table


def start_landed_load(spark: SparkSession, landing_root: str, feed: str, table_path: str,
                      checkpoint: str, max_files_per_batch: int | None = None,
                      available_now: bool = True, files: str = "*.json") -> StreamingQuery:
    """Start loading one feed's landed files into the cleaned table at ``table_path``."""
    guard_checkpoint(spark, table_path, checkpoint)
    reader = spark.readStream.schema(LINE_SCHEMA).options(**FILE_SOURCE, pathGlobFilter=files, lineSep="\n")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    lines = reader.text(topic_glob(landing_root, feed, "*")).withColumnRenamed("value", "line")
    rows = parse_json_lines(lines, FEEDS[feed]["landed"]).drop("_malformed")
    cleaned = CLEANERS[feed](rows)
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
                     .option("checkpointLocation", checkpoint).option("path", table_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return tie_to_table(writer.start(), spark, table_path)


def load_landed_files(spark: SparkSession, landing_root: str, feed: str, table_path: str,
                      checkpoint: str, max_files_per_batch: int | None = None) -> int:
    """One run: load every landed file not loaded before, then stop.
    Returns the number of micro-batches the run committed."""
    def committed() -> int:
        return max((int(n) for n in list_dir(spark, f"{checkpoint.rstrip('/')}/commits") if n.isdigit()), default=-1)

    before = committed()
    query = start_landed_load(spark, landing_root, feed, table_path, checkpoint,
                              max_files_per_batch)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return committed() - before


def start_landed_quarantine(spark: SparkSession, landing_root: str, table_path: str,
                            checkpoint: str, available_now: bool = True,
                            files: str = "*.json") -> StreamingQuery:
    """Append the malformed lines of every newly landed file, all topics, to a
    quarantine table; each file is examined exactly once across runs."""
    guard_checkpoint(spark, table_path, checkpoint)
    raw = (spark.readStream.schema(LINE_SCHEMA).options(**FILE_SOURCE, pathGlobFilter=files, lineSep="\n")
                .text(topic_glob(landing_root, "*", "*")))
    bad = quarantine_lines(with_file_columns(raw))
    writer = (bad.writeStream.format("parquet").outputMode("append")
                 .option("checkpointLocation", checkpoint).option("path", table_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return tie_to_table(writer.start(), spark, table_path)
