"""Column -> Column building blocks.  All are built-in Spark expressions, so
they stay inside whole-stage code generation and never call Python per row."""

from feedlens.functions.bands import age_band_catch_all, age_band_strict
from feedlens.functions.numbers import parse_followers_literal, parse_followers_scaled
from feedlens.functions.text import (extract_save_path, is_sentinel, null_sentinel,
                                     split_tags, user_name)
from feedlens.functions.times import in_year_range, parse_feed_time, parse_stream_time, utc_year

__all__ = [
    "age_band_catch_all", "age_band_strict", "extract_save_path", "in_year_range",
    "is_sentinel", "null_sentinel", "parse_feed_time", "parse_followers_literal",
    "parse_followers_scaled", "parse_stream_time", "split_tags", "user_name", "utc_year",
]
