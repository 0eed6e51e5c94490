"""Reports over tables written by the stream ingests.

Ranking windows cannot run on a streaming DataFrame, so reports run in batch
over the stored stream tables.  Stream tables hold raw typed rows: pins are
cleaned by the same sentinel, follower and path steps as landed pins, and
location rows keep their already typed time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedlens.operators.cleaning import clean_geo, clean_pin_columns
from feedlens.plans import reports


def cleaned_stream_pins(pin_table: DataFrame) -> DataFrame:
    return pin_table.select(*clean_pin_columns(pin_table))


def top_category_by_country_from_stream_tables(pin_table: DataFrame,
                                               geo_table: DataFrame) -> DataFrame:
    """Most-posted category per country (ties kept) from stream tables."""
    return reports.top_category_by_country(cleaned_stream_pins(pin_table), clean_geo(geo_table))
