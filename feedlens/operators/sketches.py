"""Approximate and heavy-hitter statistics that merge across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.joins import distinct_join


def approx_distinct_posters_by_country(pin: DataFrame, geo: DataFrame,
                                       rsd: float = 0.05) -> DataFrame:
    """HyperLogLog++ estimate of distinct poster names per country over the
    post-location join.  Distinct counts ignore repeats, so each side is
    reduced to distinct (key, value) first; a country with only NULL posters
    gives 0."""
    pairs = distinct_join(pin, geo, "ind", ["poster_name"], ["country"])
    return pairs.groupBy("country").agg(
        F.approx_count_distinct("poster_name", rsd).alias("distinct_posters"))


def approx_follower_quantiles_by_category(pin: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Quartiles and 99th percentile of follower counts per category with a
    mergeable quantile sketch (rank error at most n / ``accuracy``)."""
    qs = F.percentile_approx("follower_count", [0.25, 0.5, 0.75, 0.99], accuracy)
    return (pin.groupBy("category").agg(qs.alias("_q"))
               .select("category", *[F.col("_q")[i].cast("int").alias(name)
                                     for i, name in enumerate(["p25", "p50", "p75", "p99"])]))


def heavy_hitter_posters(pin: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Posters holding at least ``min_share`` of the rows with a poster name.

    Rows are counted per poster with partial aggregation; the total is a
    scalar subquery, so no row of the per-poster table meets another.  The
    shares are exact, which meets any tolerance.
    """
    named = pin.where(F.col("poster_name").isNotNull())
    per_poster = named.groupBy("poster_name").agg(F.count(F.lit(1)).alias("_rows"))
    total = named.select(F.count(F.lit(1))).scalar()
    return (per_poster.select("poster_name", (F.col("_rows") / total).cast("double").alias("share"))
                      .where(F.col("share") >= min_share))
