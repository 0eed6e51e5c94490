"""Reports over the cleaned post, location and user feeds.

Every report takes cleaned DataFrames (see ``feedlens.operators.cleaning``)
and returns a small DataFrame without running an action.  Joins on the post
key multiply repeated keys (m x n), as the feeds are bags of deliveries; they
are computed from per-key counts (``feedlens.operators.joins``) so that a key
or poster holding a large share of the rows never produces the m x n rows.
Text groups compare exactly and NULL is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import (age_band_catch_all, age_band_strict, in_year_range,
                                split_tags, utc_year)
from feedlens.operators.joins import distinct_joined_counts, joined_counts, weighted_pairs
from feedlens.operators.quantiles import weighted_lower_quantile
from feedlens.operators.ranking import top_k, top_one, top_with_ties

POST_YEARS = (2018, 2022)
JOIN_YEARS = (2015, 2020)


def _post_year(geo: DataFrame, years: tuple[int, int]) -> DataFrame:
    return (geo.where(in_year_range(F.col("timestamp"), *years))
               .withColumn("post_year", utc_year(F.col("timestamp"))))


def category_counts_by_country(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """Joined rows per country and category: ``country, category, category_count``."""
    return joined_counts(pin, geo, "ind", ["category"], ["country"], "category_count") \
        .select("country", "category", "category_count")


def top_category_by_country(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """Most-posted category in each country; every tied category is kept."""
    counts = category_counts_by_country(pin, geo)
    return top_with_ties(counts, ["country"], [F.col("category_count").desc()])


def category_share_by_country(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """Each category's share of the joined rows of its country."""
    counts = category_counts_by_country(pin, geo)
    # The window runs over the aggregated counts: one row per category of a
    # country, however many posts the country has.
    total = F.sum("category_count").over(Window.partitionBy("country"))
    return counts.select("country", "category", "category_count",
                         (F.col("category_count") / total).cast("double").alias("share"))


def category_counts_by_year(pin: DataFrame, geo: DataFrame,
                            years: tuple[int, int] = POST_YEARS) -> DataFrame:
    """Joined rows per post year and category, every category listed."""
    return joined_counts(pin, _post_year(geo, years), "ind", ["category"], ["post_year"],
                         "category_count").select("post_year", "category", "category_count")


def posts_by_year(pin: DataFrame, geo: DataFrame,
                  years: tuple[int, int] = POST_YEARS) -> DataFrame:
    """Joined rows per post year."""
    return joined_counts(pin, _post_year(geo, years), "ind", [], ["post_year"], "post_count") \
        .select("post_year", "post_count")


def posts_by_year_from_categories(category_counts: DataFrame) -> DataFrame:
    """``posts_by_year`` summed from ``category_counts_by_year``."""
    return category_counts.groupBy("post_year").agg(F.sum("category_count").alias("post_count"))


def monthly_posts_by_category(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """Joined rows per calendar month (first day, as a date) and category."""
    months = geo.where(F.col("timestamp").isNotNull()) \
                .withColumn("post_month", F.trunc(F.to_date("timestamp"), "month"))
    return joined_counts(pin, months, "ind", ["category"], ["post_month"], "posts") \
        .select("post_month", "category", "posts")


def top_poster_by_country(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """Per country, the poster of the single joined row with the largest
    follower count (NULL lowest), ties to the smallest poster name (NULL last).

    Only the best row matters, so each post key keeps its best row and its
    distinct countries before the join.
    """
    order = [F.col("follower_count").desc_nulls_last(), F.col("poster_name").asc_nulls_last()]
    leaders = top_one(pin.where(F.col("ind").isNotNull()).select("ind", "poster_name", "follower_count"), ["ind"], order)
    countries = geo.where(F.col("ind").isNotNull()).select("ind", "country").distinct()
    best = top_one(leaders.join(countries, "ind"), ["country"], order)
    return best.select("country", "poster_name", "follower_count")


def top_poster_country(top_posters: DataFrame) -> DataFrame:
    """The one country whose top poster has the most followers (from
    ``top_poster_by_country``), ties to the smallest country, NULL last."""
    best = top_k(top_posters, [F.col("follower_count").desc_nulls_last(),
                               F.col("country").asc_nulls_last()], 1)
    return best.select("country", "follower_count")


def age_band_category_counts(pin: DataFrame, user: DataFrame) -> DataFrame:
    """Joined rows per strict age band and category."""
    return joined_counts(pin, user, "ind", ["category"],
                         [age_band_strict(F.col("age")).alias("age_group")], "category_count") \
        .select("age_group", "category", "category_count")


def top_category_by_age(pin: DataFrame, user: DataFrame) -> DataFrame:
    """Most-posted category per strict age band, one row each; ties go to the
    smallest category, NULL last."""
    counts = age_band_category_counts(pin, user)
    return top_one(counts, ["age_group"], [F.col("category_count").desc(),
                                           F.col("category").asc_nulls_last()])


def median_followers_by_age(pin: DataFrame, user: DataFrame) -> DataFrame:
    """Lower median follower count of joined rows per strict age band.

    Computed exactly from weighted values (see
    ``feedlens.operators.quantiles``), which also meets any rank tolerance.
    """
    pairs = weighted_pairs(pin, user, "ind", "ind", ["follower_count"],
                           [age_band_strict(F.col("age")).alias("age_group")])
    return weighted_lower_quantile(pairs, ["age_group"], "follower_count", "weight", 0.5,
                                   "median_follower_count")


def users_joined_by_year(user: DataFrame, years: tuple[int, int] = JOIN_YEARS) -> DataFrame:
    """User rows (one per post sent, repeats counted) per join year."""
    return (user.where(in_year_range(F.col("date_joined"), *years))
                .groupBy(utc_year(F.col("date_joined")).alias("post_year"))
                .agg(F.count(F.lit(1)).alias("number_users_joined")))


def _name_pairs(pin: DataFrame, user: DataFrame, years: tuple[int, int],
                user_values: list) -> DataFrame:
    joined = user.where(in_year_range(F.col("date_joined"), *years))
    values = [utc_year(F.col("date_joined")).alias("post_year")] + user_values
    return weighted_pairs(pin, joined, "poster_name", "user_name", ["follower_count"], values)


def median_followers_by_join_year(pin: DataFrame, user: DataFrame,
                                  years: tuple[int, int] = JOIN_YEARS,
                                  on: str = "name") -> DataFrame:
    """Lower median follower count per user join year over matched pairs.

    ``on="name"`` pairs users with posts whose ``poster_name`` equals their
    ``user_name`` exactly (many-to-many: every pair counts); ``on="ind"``
    pairs them by post key instead.
    """
    if on == "name":
        pairs = _name_pairs(pin, user, years, [])
    elif on == "ind":
        joined = user.where(in_year_range(F.col("date_joined"), *years))
        pairs = weighted_pairs(pin, joined, "ind", "ind", ["follower_count"],
                               [utc_year(F.col("date_joined")).alias("post_year")])
    else:
        raise ValueError(f"on must be 'name' or 'ind', not {on!r}")
    return weighted_lower_quantile(pairs, ["post_year"], "follower_count", "weight", 0.5,
                                   "median_follower_count")


def median_followers_by_age_and_year(pin: DataFrame, user: DataFrame,
                                     years: tuple[int, int] = JOIN_YEARS) -> DataFrame:
    """Lower median follower count per catch-all age band and join year over
    name-matched pairs."""
    pairs = _name_pairs(pin, user, years, [age_band_catch_all(F.col("age")).alias("age_group")])
    return weighted_lower_quantile(pairs, ["age_group", "post_year"], "follower_count",
                                   "weight", 0.5, "median_follower_count")


def top_posters_by_followers(pin: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` posters with the highest follower count on any of their posts,
    ties to the smallest name, numbered from 1."""
    best = (pin.where(F.col("poster_name").isNotNull() & F.col("follower_count").isNotNull())
               .groupBy("poster_name").agg(F.max("follower_count").alias("max_follower_count")))
    order = [F.col("max_follower_count").desc(), F.col("poster_name").asc()]
    # Numbering runs over the k rows kept, never over all posters.
    top = top_k(best, order, k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "poster_name", "max_follower_count")


def media_type_by_category(pin: DataFrame) -> DataFrame:
    """Rows per category and media type."""
    return pin.groupBy("category", "is_image_or_video").agg(F.count(F.lit(1)).alias("posts"))


def tag_counts_by_category(pin: DataFrame) -> DataFrame:
    """Occurrences of each tag per category, tags split at commas and trimmed."""
    tags = pin.select("category", F.explode(split_tags(F.col("tag_list"))).alias("tag"))
    return tags.groupBy("category", "tag").agg(F.count(F.lit(1)).alias("tag_count"))


def poster_activity(pin: DataFrame) -> DataFrame:
    """Per poster: rows, distinct posts, distinct categories, highest follower count."""
    return (pin.where(F.col("poster_name").isNotNull())
               .groupBy("poster_name")
               .agg(F.count(F.lit(1)).alias("posts"),
                    F.countDistinct("ind").alias("distinct_posts"),
                    F.countDistinct("category").alias("categories"),
                    F.max("follower_count").alias("max_follower_count")))


def poster_user_match_counts(pin: DataFrame, user: DataFrame) -> DataFrame:
    """For each name that is both a poster name and a user name: rows on each
    side and the number of pairs the name match forms."""
    pins = (pin.where(F.col("poster_name").isNotNull())
               .groupBy(F.col("poster_name").alias("name")).agg(F.count(F.lit(1)).alias("pin_rows")))
    users = (user.where(F.col("user_name").isNotNull())
                 .groupBy(F.col("user_name").alias("name")).agg(F.count(F.lit(1)).alias("user_rows")))
    return (pins.join(users, "name")
                .select("name", "pin_rows", "user_rows",
                        (F.col("pin_rows") * F.col("user_rows")).alias("pairs")))


def top_category_by_country_dedup(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """``top_category_by_country`` after dropping exact repeated rows from each
    cleaned feed (NULL equal to NULL); differing copies of a key still count.

    Repeats are recognised by a digest of the whole row, so only key, value
    and digest are shuffled."""
    counts = distinct_joined_counts(pin, geo, "ind", ["category"], ["country"], "category_count")
    return top_with_ties(counts.select("country", "category", "category_count"), ["country"],
                         [F.col("category_count").desc()])


def enrich_posts_with_location(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """Every cleaned post joined to every cleaned location row of its key."""
    return pin.join(geo, "ind").select(*pin.columns, "country", "coordinates", "timestamp")


def enrich_posts_with_user(pin: DataFrame, user: DataFrame) -> DataFrame:
    """Every cleaned post joined to every cleaned user row of its key."""
    return pin.join(user, "ind").select(*pin.columns, "user_name", "age", "date_joined")
