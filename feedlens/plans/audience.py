"""Jobs about posters and their audience, and the search over their posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import null_sentinel, parse_followers_scaled, split_tags
from feedlens.operators import audience, post_search
from feedlens.operators.cleaning import clean_geo, clean_pin, clean_user
from feedlens.session import use_utc
from feedlens.sources.tables import read_table


def run_follower_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every poster's followers month by month."""
    use_utc(spark)
    return audience.follower_growth(clean_pin(read_table(spark, tables_dir, "pin_source"), followers="scaled"),
                                    clean_geo(read_table(spark, tables_dir, "geo_source")))


def run_account_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active accounts by the year they joined and the year they posted."""
    use_utc(spark)
    return audience.account_retention(clean_user(read_table(spark, tables_dir, "user_feed")),
                                      clean_geo(read_table(spark, tables_dir, "geo_feed")))


def run_lookalike_posters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Possible impostors among the posters of the source table."""
    pins = read_table(spark, tables_dir, "pin_source")
    # Names keep words such as Nordic; follower counts are read as in the cleaned feed.
    followers = parse_followers_scaled(null_sentinel(F.col("follower_count")))
    return audience.lookalike_posters(pins.select(null_sentinel(F.col("poster_name"), "word").alias("poster_name"),
                                                  followers.alias("follower_count")))


def run_search_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best posts for every tag in use, searched as a phrase."""
    posts = clean_pin(read_table(spark, tables_dir, "pin_source"), sentinels="word")
    phrases = posts.select(F.explode(F.transform(split_tags(F.col("tag_list")), F.lower)).alias("phrase"))
    return post_search.search_posts(posts.select("ind", F.concat_ws(" ", "title", "description").alias("text")), phrases)
