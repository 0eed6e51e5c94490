"""Accounts behind the posts, from the user feed that has one row per post."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def has_account() -> Column:
    """Whether a cleaned user row belongs to an account: it has a name and a join time."""
    return F.coalesce((F.col("user_name") != "") & F.col("date_joined").isNotNull(), F.lit(False))


def rows_without_account(users: DataFrame) -> DataFrame:
    """The cleaned user rows that belong to no account."""
    return users.where(~has_account())


def user_accounts(users: DataFrame, places: DataFrame) -> DataFrame:
    """One row per account: user_name, date_joined, age, posts, first_post, last_post.

    ``users`` and ``places`` are cleaned feeds.  An account is a name and a join time,
    so namesakes who joined at different times stay apart.  Its age is the largest
    seen, its posts are counted once each, and their times come from ``places``.
    Repeated deliveries change nothing, and each feed is reduced to its distinct
    posts before they are joined.
    """
    posts = users.where(has_account()).groupBy("user_name", "date_joined", "ind").agg(F.max("age").alias("age"))
    times = (places.where("ind IS NOT NULL AND timestamp IS NOT NULL").groupBy("ind")
             .agg(F.min("timestamp").alias("first_post"), F.max("timestamp").alias("last_post")))
    return (posts.join(times, "ind", "left").groupBy("user_name", "date_joined")
            .agg(F.max("age").alias("age"), F.count("ind").alias("posts"),
                 F.min("first_post").alias("first_post"), F.max("last_post").alias("last_post")))
