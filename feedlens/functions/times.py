"""Time text as the feeds write it, and calendar-year filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD HH:MM:SS' or with 'T', optional fraction of up to six digits,
# optional zone offset.  Anything else (for example '0000-00-00 00:00:00',
# which matches the layout but is no date) gives NULL.
_FEED_TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?([+-]\d{2}:\d{2}|Z)?\z"
_HAS_ZONE = r"([+-]\d{2}:\d{2}|Z)$"
# The layout stream producers write: ISO with 'T', no zone.
_STREAM_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def _read_utc(text: Column) -> Column:
    # Text without an offset is UTC; appending one makes the result independent
    # of the session zone.
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("+00:00")))
    return F.try_to_timestamp(zoned)


def parse_feed_time(c: Column) -> Column:
    """Feed time text read as a UTC timestamp; unreadable text or NULL gives NULL."""
    return F.when(c.rlike(_FEED_TIME), _read_utc(c))


def parse_stream_time(c: Column) -> Column:
    """Stream time text ('2020-07-23T23:23:31', optional fraction) as UTC."""
    return F.when(c.rlike(_STREAM_TIME), _read_utc(c))


def utc_year(ts: Column) -> Column:
    """Calendar year of a timestamp; the session zone is UTC for feedlens jobs."""
    return F.year(ts)


def in_year_range(ts: Column, first_year: int, last_year: int) -> Column:
    """Both ends included, NULL excluded.  Written as a half-open range on the
    timestamp itself, so the filter can reach a Parquet scan."""
    low = dt.datetime(first_year, 1, 1, tzinfo=dt.timezone.utc)
    high = dt.datetime(last_year + 1, 1, 1, tzinfo=dt.timezone.utc)
    return (ts >= F.lit(low)) & (ts < F.lit(high))
