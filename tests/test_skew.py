"""A hot key holding a third of all rows on both sides of a join.

Joining the raw rows would produce about 10^8 rows; the reports are
computed from per-key counts and must still give the exact m x n answer.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from feedlens.plans import reports

ROWS = 30000


def _key(i: int) -> int:
    return 0 if i % 3 == 0 else i


def test_hot_post_key(spark):
    ids = spark.range(ROWS)
    key = F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id"))
    pin = ids.select(key.alias("ind"), F.concat(F.lit("c"), (F.col("id") % 5).cast("string")).alias("category"))
    geo = ids.select(key.alias("ind"), F.concat(F.lit("k"), (F.col("id") % 4).cast("string")).alias("country"))
    got = {(r.country, r.category): r.category_count
           for r in reports.category_counts_by_country(pin, geo).collect()}
    hot_pins = Counter(f"c{i % 5}" for i in range(ROWS) if i % 3 == 0)
    hot_geo = Counter(f"k{i % 4}" for i in range(ROWS) if i % 3 == 0)
    want = Counter()
    for c, m in hot_pins.items():
        for k, n in hot_geo.items():
            want[(k, c)] += m * n
    for i in range(ROWS):
        if i % 3:
            want[(f"k{i % 4}", f"c{i % 5}")] += 1
    assert got == dict(want)
    assert sum(got.values()) > 10**8


def test_hot_poster_name_median(spark):
    ids = spark.range(ROWS)
    hot = F.col("id") % 3 == 0
    pin = ids.select(F.col("id").alias("ind"),
                     F.when(hot, F.lit("Hot Poster")).otherwise(F.concat(F.lit("p"), F.col("id").cast("string"))).alias("poster_name"),
                     (F.col("id") % 1000).cast("int").alias("follower_count"))
    user = ids.select(F.col("id").alias("ind"),
                      F.when(hot, F.lit("Hot Poster")).otherwise(F.concat(F.lit("u"), F.col("id").cast("string"))).alias("user_name"),
                      F.lit(30).alias("age"),
                      F.lit("2018-06-01 00:00:00").cast("timestamp").alias("date_joined"))
    got = reports.median_followers_by_join_year(pin, user).collect()
    values = sorted(i % 1000 for i in range(ROWS) if i % 3 == 0)
    # Every hot pin pairs with every hot user: the same multiset, repeated.
    assert [(r.post_year, r.median_follower_count) for r in got] == [(2018, values[(len(values) + 1) // 2 - 1])]


def test_hot_post_key_keeps_its_best_row(spark):
    ids = spark.range(ROWS)
    pin = ids.select(F.lit(0).alias("ind"), F.concat(F.lit("p"), F.col("id").cast("string")).alias("poster_name"),
                     (F.col("id") % 10000).cast("int").alias("follower_count"))
    geo = ids.select(F.lit(0).alias("ind"), F.concat(F.lit("k"), F.col("id").cast("string")).alias("country"))
    got = reports.top_poster_by_country(pin, geo).groupBy("poster_name", "follower_count").count().collect()
    # Ties at 9999 followers go to the smallest name.
    assert [tuple(r) for r in got] == [("p19999", 9999, ROWS)]
