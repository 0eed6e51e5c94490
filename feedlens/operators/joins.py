"""Equi-joins on the post key whose result is only counted or ranked.

A post key can repeat many times in a feed (resends, retries), and one key may
hold a large share of all rows.  Joining the raw rows would emit m x n rows
for such a key.  Every report here only needs counts or extremes of the joined
rows, so each side is first reduced to one row per key and distinct group
value with its row count (a partial, map-side-combined aggregate), and the
join multiplies the counts.  The result equals counting the m x n product,
while the join input is bounded by the distinct (key, value) pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS = "_rows"


def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def keyed_counts(df: DataFrame, key: str, values: Sequence[str | Column]) -> DataFrame:
    """Rows per (key, values); rows with a NULL key are dropped, as they never join."""
    return (df.where(F.col(key).isNotNull())
              .groupBy(F.col(key), *_as_cols(values))
              .agg(F.count(F.lit(1)).alias(ROWS)))


def joined_counts(left: DataFrame, right: DataFrame, key: str,
                  left_values: Sequence[str | Column], right_values: Sequence[str | Column],
                  count_name: str = "rows") -> DataFrame:
    """Count the rows of ``left JOIN right USING (key)`` per group of values.

    The groups are ``left_values`` followed by ``right_values`` (names or
    aliased columns); NULL is a group of its own.  Repeated keys multiply.
    """
    lc = keyed_counts(left, key, left_values).withColumnRenamed(ROWS, "_l")
    rc = keyed_counts(right, key, right_values).withColumnRenamed(ROWS, "_r")
    group = [c for c in lc.columns if c not in (key, "_l")]
    group += [c for c in rc.columns if c not in (key, "_r")]
    return (lc.join(rc, key)
              .groupBy(*group)
              .agg(F.sum(F.col("_l") * F.col("_r")).alias(count_name)))


def weighted_pairs(left: DataFrame, right: DataFrame, left_key: str | Column,
                   right_key: str | Column, left_values: Sequence[str | Column],
                   right_values: Sequence[str | Column], weight_name: str = "weight") -> DataFrame:
    """Distinct value combinations of an equi-join, each with the number of
    joined row pairs that carry it.

    Works for any equality key, including a many-to-many name match: each side
    is counted per (key, values) first, so a name with m rows on one side and
    n on the other costs one joined row per distinct value pair, weighted m*n.
    """
    lk = F.col(left_key) if isinstance(left_key, str) else left_key
    rk = F.col(right_key) if isinstance(right_key, str) else right_key
    lc = (left.where(lk.isNotNull()).groupBy(lk.alias("_k"), *_as_cols(left_values))
              .agg(F.count(F.lit(1)).alias("_l")))
    rc = (right.where(rk.isNotNull()).groupBy(rk.alias("_k"), *_as_cols(right_values))
               .agg(F.count(F.lit(1)).alias("_r")))
    group = [c for c in lc.columns if c not in ("_k", "_l")]
    group += [c for c in rc.columns if c not in ("_k", "_r")]
    return (lc.join(rc, "_k")
              .groupBy(*group)
              .agg(F.sum(F.col("_l") * F.col("_r")).alias(weight_name)))


def distinct_join(left: DataFrame, right: DataFrame, key: str,
                  left_values: Sequence[str], right_values: Sequence[str]) -> DataFrame:
    """Distinct value combinations of ``left JOIN right USING (key)``.

    For results that do not depend on how often a row repeats (extremes,
    distinct counts), joining the distinct (key, values) of each side gives
    the same answer with input bounded by distinct posts, not by resends.
    """
    ld = left.where(F.col(key).isNotNull()).select(key, *left_values).distinct()
    rd = right.where(F.col(key).isNotNull()).select(key, *right_values).distinct()
    return ld.join(rd, key)


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a canonical JSON encoding of the whole row (NULL kept apart
    from '' and every column named), standing in for the row when counting
    distinct rows: the shuffle then carries 32 bytes instead of the row."""
    # Adding 0.0 turns -0.0, which equals 0.0, into it; times keep their microseconds.
    without_sign = {"double": lambda c: c + F.lit(0.0), "array<double>": lambda c: F.transform(c, lambda x: x + F.lit(0.0))}
    columns = [without_sign.get(kind, lambda c: c)(F.col(name)).alias(name) for name, kind in df.dtypes]
    return F.sha2(F.to_json(F.struct(*columns), {
        "ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}), 256)


def distinct_row_counts(df: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Per (key, values): the number of distinct whole rows carrying them
    (rows equal in every column, NULL equal to NULL, count once)."""
    versions = (df.where(F.col(key).isNotNull())
                  .select(key, *values, row_digest(df).alias("_digest"))
                  .distinct())
    return versions.groupBy(key, *values).agg(F.count(F.lit(1)).alias(ROWS))


def distinct_joined_counts(left: DataFrame, right: DataFrame, key: str,
                           left_values: Sequence[str], right_values: Sequence[str],
                           count_name: str = "rows") -> DataFrame:
    """``joined_counts`` after dropping exact repeated rows from each side."""
    lc = distinct_row_counts(left, key, left_values).withColumnRenamed(ROWS, "_l")
    rc = distinct_row_counts(right, key, right_values).withColumnRenamed(ROWS, "_r")
    return (lc.join(rc, key)
              .groupBy(*left_values, *right_values)
              .agg(F.sum(F.col("_l") * F.col("_r")).alias(count_name)))
