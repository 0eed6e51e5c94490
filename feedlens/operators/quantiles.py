"""Exact lower quantiles of weighted values, computed without gathering a group.

Reports take medians over join pairs that can number m x n per key, so the
pairs are never built: the input is (group, value, weight) with the weight the
number of pairs carrying the value.  The quantile is the smallest value v with
at least ceil(q * W) of the group's total weight W at values <= v.

A group can hold a third of all rows, so no step sorts a group's rows in one
task.  Values are 32-bit ints; the search runs in two levels of 16 bits:

1. weights per (group, high 16 bits) -> running sum per group over at most
   65,536 buckets -> the bucket holding the target rank;
2. weights per value inside that bucket only (at most 65,536 values) ->
   running sum -> the value.

Both windows are bounded by 65,536 rows per group whatever the data size, and
every aggregation is partial (map-side combined) before its shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BITS = 16


def _join_groups(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner"):
    r = right
    for c in cols:
        r = r.withColumnRenamed(c, f"_r_{c}")
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in cols])


def weighted_lower_quantile(df: DataFrame, group: Sequence[str], value: str,
                            weight: str | None, q: float, out: str) -> DataFrame:
    """One row per group present in ``df``: ``group`` columns and ``out``, the
    exact lower ``q``-quantile of the non-NULL int ``value`` (NULL when the
    group has none).  ``weight`` names a bigint count per row (None: 1 each)."""
    if not group:
        # One overall quantile: a constant group keeps every join an equi-join.
        with_all = df.withColumn("_all", F.lit(0))
        return weighted_lower_quantile(with_all, ["_all"], value, weight, q, out).drop("_all")
    group = list(group)
    w = F.col(weight) if weight else F.lit(1).cast("bigint")
    base = (df.groupBy(*group, F.col(value).alias("_v")).agg(F.sum(w).alias("_w"))
              .withColumn("_b", F.shiftright(F.col("_v"), _BITS)))
    by_group = Window.partitionBy(*group)

    # Level 1: weight per 16-bit bucket; NULL values form a NULL bucket that
    # keeps all-NULL groups in the result but adds no weight.
    buckets = base.groupBy(*group, "_b").agg(F.sum("_w").alias("_bw"))
    known_w = F.when(F.col("_b").isNotNull(), F.col("_bw")).otherwise(F.lit(0).cast("bigint"))
    q_dec = F.lit(Decimal(str(q))).cast("decimal(12,6)")
    ranked = (buckets
              .withColumn("_total", F.sum(known_w).over(by_group))
              .withColumn("_cum", F.sum(known_w).over(
                  by_group.orderBy(F.col("_b").asc_nulls_first())
                          .rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_target", F.greatest(F.lit(1).cast("bigint"),
                                                F.ceil(F.col("_total") * q_dec).cast("bigint"))))
    holds_target = (F.col("_b").isNotNull() & (F.col("_cum") >= F.col("_target"))
                    & (F.col("_cum") - F.col("_bw") < F.col("_target")))
    all_null = F.col("_b").isNull() & (F.col("_total") == 0)
    chosen = (ranked.where(holds_target | all_null)
                    .select(*group, "_b",
                            (F.col("_target") - (F.col("_cum") - F.col("_bw"))).alias("_need")))

    # Level 2: the value inside the chosen bucket.  The NULL bucket of a group
    # without values holds one row, its NULL.  Both levels read the same ``base``,
    # so Spark computes it once.
    inside = _join_groups(chosen, base, group + ["_b"])
    running = inside.withColumn("_cum", F.sum("_w").over(
        by_group.orderBy(F.col("_v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)))
    picked = running.where(F.col("_v").isNull()
                           | ((F.col("_cum") >= F.col("_need"))
                              & (F.col("_cum") - F.col("_w") < F.col("_need"))))
    return picked.select(*group, F.col("_v").alias(out))
