"""Follower counts as displayed ('613', '6.6k', '2.3M') turned into numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LITERAL = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"
_SCALED = r"^\s*([0-9]+)(?:\.([0-9]*))?([kKmMbB]?)\s*$"


def parse_followers_literal(c: Column) -> Column:
    """Textual reading kept for compatibility with existing reports.

    Every lower-case 'k' becomes '000'; the integer part of a plain decimal is
    kept if it fits a 32-bit int.  So '12k' is 12000, but '1.5k' reads as
    '1.5000' and gives 1, and '2.3M', '12K' or '3000512k' give NULL.
    """
    text = F.replace(c, F.lit("k"), F.lit("000"))
    whole = F.regexp_extract(text, _LITERAL, 1)
    return F.when(text.rlike(_LITERAL), whole.try_cast("int"))


def parse_followers_scaled(c: Column) -> Column:
    """Decimal with an optional k/M/B suffix (either case) times 10^3/10^6/10^9.

    Computed exactly in integers: the whole part times the scale plus the first
    digits of the fraction, any remaining fraction cut off.  '1.5k' is 1500,
    '2.3M' 2300000, '3000512k' 3000512000.  Other text or overflow gives NULL.
    """
    whole = F.regexp_extract(c, _SCALED, 1)
    frac = F.regexp_extract(c, _SCALED, 2)
    suffix = F.lower(F.regexp_extract(c, _SCALED, 3))
    digits = (F.when(suffix == "k", 3).when(suffix == "m", 6)
              .when(suffix == "b", 9).otherwise(0))
    scale = F.pow(F.lit(10), digits).cast("bigint")
    frac_part = F.when(digits == 0, F.lit(0).cast("bigint")).otherwise(
        F.rpad(F.substring(frac, 1, 9), digits, "0").try_cast("bigint"))
    value = F.try_add(F.try_multiply(whole.try_cast("bigint"), scale), frac_part)
    return F.when(c.rlike(_SCALED), value).cast("bigint")
