"""Data-quality checks on the landed feeds.

Each check is an aggregation or filter that runs in one pass over its inputs
with map-side partial aggregation, so a key or value holding a large share of
the rows reaches the shuffle as one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions import (is_sentinel, parse_feed_time, parse_followers_literal,
                                parse_followers_scaled)
from feedlens.operators.joins import row_digest
from feedlens.schemas import CORRUPT_COLUMN, PIN_COLUMNS

# Text columns profiled per feed, in report order.
PROFILED_COLUMNS = {
    "pin": ["unique_id", "title", "description", "poster_name", "follower_count", "tag_list",
            "is_image_or_video", "image_src", "save_location", "category"],
    "geo": ["timestamp", "country"],
    "user": ["first_name", "last_name", "date_joined"],
}


def missing_companion_messages(pin: DataFrame, geo: DataFrame, user: DataFrame) -> DataFrame:
    """Post keys present in some but not all of the three raw feeds."""
    keys = (pin.select(F.col("index").alias("post_key"), F.lit(1).alias("_bit"))
               .unionByName(geo.select(F.col("ind").alias("post_key"), F.lit(2).alias("_bit")))
               .unionByName(user.select(F.col("ind").alias("post_key"), F.lit(4).alias("_bit")))
               .where(F.col("post_key").isNotNull()))
    seen = keys.groupBy("post_key").agg(F.bit_or("_bit").alias("_seen"))
    return (seen.where(F.col("_seen") != 7)
                .select("post_key",
                        (F.col("_seen").bitwiseAND(1) != 0).alias("in_pin"),
                        (F.col("_seen").bitwiseAND(2) != 0).alias("in_geo"),
                        (F.col("_seen").bitwiseAND(4) != 0).alias("in_user")))


def feed_source_drift(feed: DataFrame, source: DataFrame) -> DataFrame:
    """Feed rows that differ from the source row of the same key, with the
    names of the differing columns in source column order (NULL equals NULL).

    The source has one row per key and grows with the data, so the join is a
    shuffle join; adaptive execution splits a feed key that is delivered very
    often (skew join) instead of sending it to one task.
    """
    f = feed.where(F.col("index").isNotNull()).select(
        *[F.col(c).alias(f"f_{c}") for c in PIN_COLUMNS])
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in PIN_COLUMNS])
    joined = f.join(s, F.col("f_index") == F.col("s_index"))
    changed = F.filter(
        F.array(*[F.when(~_same(c), F.lit(c)) for c in PIN_COLUMNS[1:]]),
        lambda name: name.isNotNull())
    return (joined.select(F.col("f_index").alias("index"), changed.alias("changed_columns"))
                  .where(F.size("changed_columns") > 0))


def _same(c: str) -> Column:
    left, right = F.col(f"f_{c}"), F.col(f"s_{c}")
    if c == "downloaded":
        left, right = left.cast("bigint"), right.cast("bigint")
    return left.eqNullSafe(right)


def follower_parse_failures(pin_raw: DataFrame) -> DataFrame:
    """Raw follower texts whose literal and scaled readings differ, with row counts.

    Texts are counted first (partial aggregation), then both readings run once
    per distinct text.
    """
    texts = (pin_raw.where(F.col("follower_count").isNotNull()
                           & ~is_sentinel(F.col("follower_count")))
                    .groupBy(F.col("follower_count").alias("follower_text"))
                    .agg(F.count(F.lit(1)).alias("rows")))
    read = texts.select("follower_text",
                        parse_followers_literal(F.col("follower_text")).alias("literal_value"),
                        parse_followers_scaled(F.col("follower_text")).alias("scaled_value"),
                        "rows")
    return read.where(~F.col("literal_value").cast("bigint").eqNullSafe(F.col("scaled_value")))


def timestamp_parse_failures(geo_raw: DataFrame, user_raw: DataFrame) -> DataFrame:
    """Distinct non-NULL time texts the feed time rule cannot read, per feed."""
    texts = (geo_raw.select(F.lit("geo").alias("feed"), F.col("timestamp").alias("raw_text"))
                    .unionByName(user_raw.select(F.lit("user").alias("feed"),
                                                 F.col("date_joined").alias("raw_text")))
                    .where(F.col("raw_text").isNotNull()))
    counted = texts.groupBy("feed", "raw_text").agg(F.count(F.lit(1)).alias("rows"))
    return counted.where(parse_feed_time(F.col("raw_text")).isNull())


def invalid_coordinates(geo_raw: DataFrame) -> DataFrame:
    """Well-formed location rows whose coordinates are missing, out of range or (0, 0)."""
    lat, lon = F.col("latitude"), F.col("longitude")
    reason = (F.when(lat.isNull() | lon.isNull(), "missing")
               .when(~lat.between(-90, 90) | ~lon.between(-180, 180), "out_of_range")
               .when((lat == 0) & (lon == 0), "null_island"))
    rows = geo_raw
    if CORRUPT_COLUMN in geo_raw.columns:
        rows = rows.where(F.col(CORRUPT_COLUMN).isNull())
    return (rows.select("ind", "latitude", "longitude", reason.alias("reason"))
                .where(F.col("reason").isNotNull()))


def _profile(raw: DataFrame, feed: str) -> DataFrame:
    cols = PROFILED_COLUMNS[feed]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        aggs.append(F.count_if(is_sentinel(F.col(c).cast("string"))).alias(f"s_{c}"))
    one_row = raw.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("null_count"),
                                 F.col(f"s_{c}").alias("sentinel_count")) for c in cols])
    return (one_row.select(F.lit(feed).alias("feed"), F.col("_rows").alias("row_count"),
                           F.inline(entries))
                   .select("feed", "column_name", "row_count", "null_count", "sentinel_count"))


def feed_column_quality(pin_raw: DataFrame, geo_raw: DataFrame, user_raw: DataFrame) -> DataFrame:
    """Rows, NULLs and sentinel values per text column of each raw feed.

    One global aggregate per feed (each task sends one partial row), then the
    single result row is unpivoted into one row per column.
    """
    return (_profile(pin_raw, "pin").unionByName(_profile(geo_raw, "geo"))
                                    .unionByName(_profile(user_raw, "user")))


def _duplicates(raw: DataFrame, feed: str, key: str) -> DataFrame:
    rows = raw.where(F.col(key).isNotNull())
    versions = (rows.select(key, row_digest(raw).alias("_digest"))
                    .groupBy(key, "_digest").agg(F.count(F.lit(1)).alias("_copies")))
    per_key = versions.groupBy(F.col(key).alias("post_key")).agg(
        F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("versions"))
    return per_key.where(F.col("copies") > 1).select(
        F.lit(feed).alias("feed"), "post_key", "copies", "versions")


def duplicate_deliveries(pin_raw: DataFrame, geo_raw: DataFrame, user_raw: DataFrame) -> DataFrame:
    """Keys delivered more than once per feed: copies and distinct versions.

    Rows are first counted per key and digest of the whole row (SHA-256 of a
    canonical encoding, so the shuffle carries 32 bytes instead of the row),
    then per key, so a key sent very often reaches the second shuffle as one
    row per version.
    """
    return (_duplicates(pin_raw, "pin", "index").unionByName(_duplicates(geo_raw, "geo", "ind"))
                                                 .unionByName(_duplicates(user_raw, "user", "ind")))


def landed_offset_audit(lines: DataFrame) -> DataFrame:
    """Per landed topic partition: offset range, lines, distinct offsets, the
    offsets missing inside the range and the lines that landed more than once.

    One aggregation with partial combining; no window orders a partition's
    offsets, so a partition holding most of the lines costs no single task.
    """
    audit = lines.groupBy("topic", "partition").agg(
        F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("lines"), F.countDistinct("kafka_offset").alias("distinct_offsets"))
    return audit.select(
        "topic", "partition", "first_offset", "last_offset", "lines", "distinct_offsets",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("distinct_offsets"))
        .alias("missing_offsets"),
        (F.col("lines") - F.col("distinct_offsets")).alias("repeated_lines"))


def stream_shard_audit(records: DataFrame) -> DataFrame:
    """Per stream and shard: records, distinct sequence numbers, redelivered
    copies (same sequence number again), records keyed by the constant
    producer key rather than the post key, and the arrival span.

    One aggregation with partial combining, like the landed offset audit.
    """
    audit = records.groupBy("stream_name", "shard_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("sequence_number").alias("distinct_sequences"),
        F.count_if(~F.col("partition_key").rlike("^[0-9]+$")).alias("unkeyed_records"),
        F.min("approximate_arrival_timestamp").alias("first_arrival"),
        F.max("approximate_arrival_timestamp").alias("last_arrival"))
    return audit.select("stream_name", "shard_id", "records", "distinct_sequences",
                        (F.col("records") - F.col("distinct_sequences")).alias("redelivered"),
                        "unkeyed_records", "first_arrival", "last_arrival")
