"""Declared schemas of the three feeds, raw and cleaned.

Batch feeds land as JSON lines whose whole numbers are 64-bit and whose times
are still text; stream records carry the same rows with the types the stream
declares.  Declaring both avoids an inference pass over the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Column names of the raw post feed, in source-table order.
PIN_COLUMNS = ["index", "unique_id", "title", "description", "poster_name", "follower_count",
               "tag_list", "is_image_or_video", "image_src", "downloaded", "save_location",
               "category"]
GEO_COLUMNS = ["ind", "timestamp", "latitude", "longitude", "country"]
USER_COLUMNS = ["ind", "first_name", "last_name", "age", "date_joined"]

CORRUPT_COLUMN = "_corrupt_record"

# Landed topic files: every whole number is bigint and times stay text.
PIN_LANDED = _struct(("index", L), ("unique_id", S), ("title", S), ("description", S),
                     ("poster_name", S), ("follower_count", S), ("tag_list", S),
                     ("is_image_or_video", S), ("image_src", S), ("downloaded", L),
                     ("save_location", S), ("category", S))
GEO_LANDED = _struct(("ind", L), ("timestamp", S), ("latitude", D), ("longitude", D),
                     ("country", S))
USER_LANDED = _struct(("ind", L), ("first_name", S), ("last_name", S), ("age", L),
                      ("date_joined", S))

# Stream payloads, as the streams declare them.  Times are decoded as text and
# parsed afterwards, so that only the stream's own time layout is accepted.
PIN_STREAM = _struct(("index", L), ("unique_id", S), ("title", S), ("description", S),
                     ("poster_name", S), ("follower_count", S), ("tag_list", S),
                     ("is_image_or_video", S), ("image_src", S), ("downloaded", I),
                     ("save_location", S), ("category", S))
GEO_STREAM = _struct(("ind", L), ("timestamp", TS), ("latitude", D), ("longitude", D),
                     ("country", S))
USER_STREAM = _struct(("ind", L), ("first_name", S), ("last_name", S), ("age", I),
                      ("date_joined", TS))

# Raw records as a stream service hands them over, before decoding.
STREAM_RECORD = _struct(("stream_name", S), ("shard_id", S), ("sequence_number", S),
                        ("partition_key", S), ("approximate_arrival_timestamp", TS),
                        ("data", T.BinaryType()))

# Cleaned tables; downstream readers rely on this column order.
PIN_CLEAN_COLUMNS = ["ind", "unique_id", "title", "description", "follower_count",
                     "poster_name", "tag_list", "is_image_or_video", "image_src",
                     "save_location", "category"]
GEO_CLEAN_COLUMNS = ["ind", "country", "coordinates", "timestamp"]
USER_CLEAN_COLUMNS = ["ind", "user_name", "age", "date_joined"]

# Text columns of the post feed that the sentinel rule nulls out.
PIN_TEXT_COLUMNS = ["unique_id", "title", "description", "poster_name", "follower_count",
                    "tag_list", "is_image_or_video", "image_src", "save_location", "category"]

FEEDS = {
    "pin": {"key": "index", "landed": PIN_LANDED, "stream": PIN_STREAM},
    "geo": {"key": "ind", "landed": GEO_LANDED, "stream": GEO_STREAM},
    "user": {"key": "ind", "landed": USER_LANDED, "stream": USER_STREAM},
}


def with_corrupt_column(schema: T.StructType) -> T.StructType:
    """The schema plus a trailing text column for malformed lines."""
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT_COLUMN, S, True)])
