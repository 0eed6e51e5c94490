"""Cleaning of the raw feeds into typed tables.

Each function keeps every input row (repeats and malformed rows included) and
is a single projection, so cleaning never shuffles and fuses into the scan's
code-generated stage.  All parsing uses ``try_`` functions and therefore
behaves the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions import (extract_save_path, null_sentinel, parse_feed_time,
                                parse_followers_literal, parse_followers_scaled, user_name)
from feedlens.schemas import PIN_CLEAN_COLUMNS, PIN_TEXT_COLUMNS

FOLLOWER_MODES = ("literal", "scaled")


def clean_pin_columns(raw: DataFrame, sentinels: str = "substring",
                      followers: str = "literal", key: str = "index") -> list[Column]:
    """The projection behind ``clean_pin``; usable on batch and streaming frames."""
    if followers not in FOLLOWER_MODES:
        raise ValueError(f"followers must be one of {FOLLOWER_MODES}, not {followers!r}")
    text = {c: null_sentinel(F.col(c), sentinels) for c in PIN_TEXT_COLUMNS}
    parse = parse_followers_literal if followers == "literal" else parse_followers_scaled
    text["follower_count"] = parse(text["follower_count"])
    text["save_location"] = extract_save_path(text["save_location"])
    cols = [F.col(key).cast("bigint").alias("ind")]
    cols += [text[c].alias(c) for c in PIN_CLEAN_COLUMNS[1:]]
    return cols


def clean_pin(raw: DataFrame, sentinels: str = "substring",
              followers: str = "literal") -> DataFrame:
    """Clean the raw post feed.

    1. In the ten text columns, a value that is '' or holds 'Error', 'No' or
       'N/A' becomes NULL (``sentinels="word"`` only accepts whole words, so
       'Nordic' survives).
    2. ``follower_count`` is read literally as int (``followers="scaled"``
       reads k/M/B suffixes into a bigint instead).
    3. ``save_location`` keeps the path after 'Local save in '.
    ``index`` is renamed ``ind``; ``downloaded`` and ``_corrupt_record`` go.
    """
    return raw.select(*clean_pin_columns(raw, sentinels, followers))


def clean_geo(raw: DataFrame) -> DataFrame:
    """Pair latitude and longitude into ``coordinates``; parse the post time.

    No sentinel cleaning: a country of '' stays ''.  A time already typed as
    timestamp (as stream tables store it) is kept as is.
    """
    ts = F.col("timestamp")
    if dict(raw.dtypes)["timestamp"] == "string":
        ts = parse_feed_time(ts)
    return raw.select(F.col("ind").cast("bigint").alias("ind"), "country",
                      F.array("latitude", "longitude").alias("coordinates"),
                      ts.alias("timestamp"))


def clean_user(raw: DataFrame) -> DataFrame:
    """Join the name parts into ``user_name``; type ``age``; parse the join time."""
    joined = F.col("date_joined")
    if dict(raw.dtypes)["date_joined"] == "string":
        joined = parse_feed_time(joined)
    return raw.select(F.col("ind").cast("bigint").alias("ind"),
                      user_name(F.col("first_name"), F.col("last_name")).alias("user_name"),
                      F.col("age").try_cast("int").alias("age"),
                      joined.alias("date_joined"))
