"""Rows that may match a set of keys, found without moving them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 26  # bits of the map: 8 MB


def possibly_among(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``column`` may be among the values of ``keys``, a table of one column of the same type.

    Each key marks one bit of a map of fixed size, which every task gets.  No row
    with a key is lost; the fuller the map, the more other rows pass too.  NULL is a
    value like any other.  Joins of wide rows with few keys then move few wide rows.
    """
    def slot(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(SLOTS))

    key = slot(F.col(keys.columns[0]))
    marks = keys.groupBy(F.bitmap_bucket_number(key).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(key)).alias("bits"))
    marks = marks.select(F.struct("bucket", "bits").alias("_marks"))
    position = F.bitmap_bit_position(slot(F.col(column))).cast("int")
    byte = F.conv(F.hex(F.substr(F.col("_marks.bits"), F.shiftright(position, 3) + 1, F.lit(1))), 16, 10).cast("int")
    is_marked = byte.bitwiseAND(F.pow(F.lit(2), position % 8).cast("int")) != 0
    return (rows.join(F.broadcast(marks), F.bitmap_bucket_number(slot(F.col(column))) == F.col("_marks.bucket"))
            .where(is_marked).select(*rows.columns))
