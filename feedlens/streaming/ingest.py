"""Ingest the pin, location and user streams into Parquet tables.

Each record's ``data`` bytes hold one JSON row.  Decoding is stateless
(bytes -> UTF-8 text with invalid bytes replaced -> typed struct -> columns),
so a micro-batch never shuffles and the sink's commit log plus the checkpoint
give exactly-once appends across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions import parse_stream_time
from feedlens.operators.cleaning import clean_geo, clean_pin_columns, clean_user
from feedlens.schemas import CORRUPT_COLUMN, FEEDS, STREAM_RECORD, with_corrupt_column
from feedlens.sources.landed import STRICT_JSON, is_malformed
from feedlens.session import path_exists
from feedlens.streaming.sinks import FILE_SOURCE, append_to_table

FEED_NAMES = ("pin", "geo", "user")


FILE_FORMATS = ("parquet", "json", "orc", "csv", "avro", "text")

# Column names other record sources use for the same fields.
_RECORD_ALIASES = {
    "stream_name": ("stream", "streamName", "topic"),
    "shard_id": ("shardId", "partition"),
    "sequence_number": ("sequenceNumber", "offset"),
    "partition_key": ("partitionKey", "key"),
    "approximate_arrival_timestamp": ("approximateArrivalTimestamp", "timestamp"),
    "data": ("value",),
}


def read_records(spark: SparkSession, fmt: str, path: str | None = None,
                 options: dict[str, str] | None = None,
                 schema: T.StructType | None = STREAM_RECORD) -> DataFrame:
    """A stream of raw records from any streaming source, from its earliest
    record (pass the source's own option, such as ``initialPosition`` or
    ``startingOffsets``, in ``options``).  File sources get ``schema``; other
    sources' columns are renamed to the record schema (see ``normalize_records``)."""
    reader = spark.readStream.format(fmt).options(**{**(FILE_SOURCE if fmt in FILE_FORMATS else {}), **(options or {})})
    if schema is not None and fmt in FILE_FORMATS:
        reader = reader.schema(schema)
    stream = reader.load(path) if path else reader.load()
    return stream if fmt in FILE_FORMATS else normalize_records(stream)


def normalize_records(records: DataFrame) -> DataFrame:
    """Rename a stream service's record columns to ``stream_name``,
    ``shard_id``, ``sequence_number``, ``partition_key``,
    ``approximate_arrival_timestamp`` and ``data`` where they differ."""
    present = set(records.columns)
    cols = []
    for field in STREAM_RECORD.fields:
        name = field.name
        source = name if name in present else next(
            (alias for alias in _RECORD_ALIASES[name] if alias in present), None)
        value = F.col(source) if source else F.lit(None)
        cols.append(value.cast(field.dataType).alias(name))
    return records.select(*cols)


def payload_text(data_col: str = "data") -> F.Column:
    """Record bytes as UTF-8 text, invalid byte sequences replaced by U+FFFD."""
    return F.make_valid_utf8(F.col(data_col).cast("string"))


def _text_schema(schema: T.StructType) -> T.StructType:
    # Times are decoded as text and parsed with the stream's own layout.
    return T.StructType([T.StructField(f.name, T.StringType() if isinstance(
        f.dataType, T.TimestampType) else f.dataType, True) for f in schema.fields])


def decode_payloads(records: DataFrame, feed: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of one feed from raw records, one row per record, after the ``keep`` columns of the records.

    A field that is missing, null or cannot convert is NULL on its own; a
    payload that is not one JSON object gives NULL in every column.
    """
    schema = FEEDS[feed]["stream"]
    text = payload_text()
    parsed = F.from_json(text, with_corrupt_column(_text_schema(schema)), STRICT_JSON)
    step = records.select(*keep, text.alias("_text"), parsed.alias("_p"))
    good = ~is_malformed(F.col("_text"), F.col(f"_p.{CORRUPT_COLUMN}"))
    cols = []
    for f in schema.fields:
        value = F.col(f"_p.{f.name}")
        if isinstance(f.dataType, T.TimestampType):
            value = parse_stream_time(value)
        cols.append(F.when(good, value).cast(f.dataType).alias(f.name))
    return step.select(*keep, *cols)


def feed_records(records: DataFrame, feed: str, stream: str | None = None) -> DataFrame:
    """Records of one feed: those whose stream or topic name ends with ``stream``
    (default ``-<feed>``; a topic such as ``app.pin`` needs its own name or ``.pin``)."""
    return records.where(F.col("stream_name").endswith(stream or f"-{feed}"))


def decoded_feed(records: DataFrame, feed: str, clean: bool = False, stream: str | None = None) -> DataFrame:
    rows = decode_payloads(feed_records(records, feed, stream), feed)
    if not clean:
        return rows
    if feed == "pin":
        return rows.select(*clean_pin_columns(rows))
    # Stream times are already typed; the cleaners keep them as they are.
    return clean_geo(rows) if feed == "geo" else clean_user(rows)


def start_ingest(records: DataFrame, feed: str, table_path: str, checkpoint: str,
                 table_name: str | None = None, clean: bool = False,
                 available_now: bool = False, stream: str | None = None) -> StreamingQuery:
    """Append one decoded stream to its table; returns the running query.
    ``stream`` is the end of the stream's name (see ``feed_records``)."""
    return append_to_table(decoded_feed(records, feed, clean, stream), table_path, checkpoint,
                           table_name=table_name, available_now=available_now,
                           query_name=None)


def start_ingest_all(records: DataFrame, table_paths: dict[str, str],
                     checkpoints: dict[str, str], available_now: bool = False,
                     table_names: dict[str, str] | None = None,
                     streams: dict[str, str] | None = None) -> dict[str, StreamingQuery]:
    """One running query per feed, each with its own table and checkpoint, and
    its name in the catalog if ``table_names`` has one.  ``streams`` names the
    stream of each feed where it doesn't end with the feed's name.
    The handles go back to the caller, who decides when to stop them."""
    if len(set(checkpoints.values())) != len(checkpoints):
        raise ValueError("each stream needs its own checkpoint")
    return {feed: start_ingest(records, feed, table_paths[feed], checkpoints[feed],
                               table_name=(table_names or {}).get(feed),
                               available_now=available_now, stream=(streams or {}).get(feed)) for feed in table_paths}


def start_replay(records: DataFrame, feed: str, new_table_path: str, new_checkpoint: str,
                 available_now: bool = False, table_name: str | None = None,
                 stream: str | None = None) -> StreamingQuery:
    """Reprocess a stream from its earliest record into a new table with a new
    checkpoint.  Both must not exist yet; earlier tables are left alone."""
    spark = records.sparkSession
    for path in (new_table_path, new_checkpoint):
        if path_exists(spark, path):
            raise FileExistsError(f"replay needs a new table and checkpoint; {path} exists")
    return start_ingest(records, feed, new_table_path, new_checkpoint,
                        table_name=table_name, available_now=available_now, stream=stream)
