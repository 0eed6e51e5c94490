"""Report jobs over a folder of stored feed tables.

Each ``run_*`` function takes a session and the folder holding the feed tables
(``pin_feed.parquet``, ``geo_feed.parquet``, ``user_feed.parquet``, ...),
cleans what it needs and returns the report as a DataFrame, unexecuted
(the category imputation also runs its held-out accuracy check first).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import classify, quality, sketches
from feedlens.operators.cleaning import clean_geo, clean_pin, clean_user
from feedlens.plans import reports
from feedlens.session import use_utc
from feedlens.sources.tables import read_table
from feedlens.streaming import monitors

LOG = logging.getLogger("feedlens")


def cleaned_pin(spark: SparkSession, tables_dir: str, sentinels: str = "substring",
                followers: str = "literal") -> DataFrame:
    use_utc(spark)
    return clean_pin(read_table(spark, tables_dir, "pin_feed"), sentinels, followers)


def cleaned_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return clean_geo(read_table(spark, tables_dir, "geo_feed"))


def cleaned_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return clean_user(read_table(spark, tables_dir, "user_feed"))


def run_clean_pin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_pin(spark, tables_dir)


def run_clean_pin_word_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_pin(spark, tables_dir, sentinels="word")


def run_clean_pin_scaled_followers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_pin(spark, tables_dir, followers="scaled")


def run_clean_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_geo(spark, tables_dir)


def run_clean_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_user(spark, tables_dir)


def run_top_category_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_category_by_country(cleaned_pin(spark, tables_dir),
                                           cleaned_geo(spark, tables_dir))


def run_category_share_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_share_by_country(cleaned_pin(spark, tables_dir),
                                             cleaned_geo(spark, tables_dir))


def run_category_counts_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_counts_by_year(cleaned_pin(spark, tables_dir),
                                           cleaned_geo(spark, tables_dir))


def run_posts_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.posts_by_year(cleaned_pin(spark, tables_dir), cleaned_geo(spark, tables_dir))


def run_monthly_posts_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_posts_by_category(cleaned_pin(spark, tables_dir),
                                             cleaned_geo(spark, tables_dir))


def run_top_poster_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_poster_by_country(cleaned_pin(spark, tables_dir),
                                         cleaned_geo(spark, tables_dir))


def run_top_poster_by_country_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_poster_by_country(cleaned_pin(spark, tables_dir, followers="scaled"),
                                         cleaned_geo(spark, tables_dir))


def run_top_poster_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_poster_country(run_top_poster_by_country(spark, tables_dir))


def run_top_category_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_category_by_age(cleaned_pin(spark, tables_dir),
                                       cleaned_user(spark, tables_dir))


def run_age_band_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.age_band_category_counts(cleaned_pin(spark, tables_dir),
                                            cleaned_user(spark, tables_dir))


def run_median_followers_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.median_followers_by_age(cleaned_pin(spark, tables_dir),
                                           cleaned_user(spark, tables_dir))


def run_users_joined_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.users_joined_by_year(cleaned_user(spark, tables_dir))


def run_median_followers_by_join_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.median_followers_by_join_year(cleaned_pin(spark, tables_dir),
                                                 cleaned_user(spark, tables_dir))


def run_median_followers_by_join_year_on_ind(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.median_followers_by_join_year(cleaned_pin(spark, tables_dir),
                                                 cleaned_user(spark, tables_dir), on="ind")


def run_median_followers_by_age_and_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.median_followers_by_age_and_year(cleaned_pin(spark, tables_dir),
                                                    cleaned_user(spark, tables_dir))


def run_top_posters_by_followers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_posters_by_followers(cleaned_pin(spark, tables_dir))


def run_media_type_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.media_type_by_category(cleaned_pin(spark, tables_dir))


def run_tag_counts_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tag_counts_by_category(cleaned_pin(spark, tables_dir))


def run_poster_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.poster_activity(cleaned_pin(spark, tables_dir))


def run_poster_user_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.poster_user_match_counts(cleaned_pin(spark, tables_dir),
                                            cleaned_user(spark, tables_dir))


def run_top_category_by_country_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_category_by_country_dedup(cleaned_pin(spark, tables_dir),
                                                 cleaned_geo(spark, tables_dir))


def raw_feeds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three landed feeds as stored, uncleaned."""
    use_utc(spark)
    return (read_table(spark, tables_dir, "pin_feed"), read_table(spark, tables_dir, "geo_feed"),
            read_table(spark, tables_dir, "user_feed"))


def run_missing_companion_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.missing_companion_messages(*raw_feeds(spark, tables_dir))


def run_feed_source_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.feed_source_drift(read_table(spark, tables_dir, "pin_feed"),
                                     read_table(spark, tables_dir, "pin_source"))


def run_follower_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.follower_parse_failures(read_table(spark, tables_dir, "pin_feed"))


def run_timestamp_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.timestamp_parse_failures(read_table(spark, tables_dir, "geo_feed"),
                                            read_table(spark, tables_dir, "user_feed"))


def run_invalid_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.invalid_coordinates(read_table(spark, tables_dir, "geo_feed"))


def run_feed_column_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.feed_column_quality(*raw_feeds(spark, tables_dir))


def run_duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_deliveries(*raw_feeds(spark, tables_dir))


def run_approx_distinct_posters_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_posters_by_country(cleaned_pin(spark, tables_dir),
                                                       cleaned_geo(spark, tables_dir))


def run_approx_follower_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_follower_quantiles_by_category(cleaned_pin(spark, tables_dir))


def run_heavy_hitter_posters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.heavy_hitter_posters(cleaned_pin(spark, tables_dir))


def run_median_followers_by_age_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The age-band medians; every median job here is exact (see
    ``feedlens.operators.quantiles``), so this is the same computation."""
    return run_median_followers_by_age(spark, tables_dir)


def run_median_followers_by_join_year_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The join-year medians over name-matched pairs, computed exactly."""
    return run_median_followers_by_join_year(spark, tables_dir)


def run_median_followers_by_age_and_year_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The age-band and join-year medians over name-matched pairs, computed exactly."""
    return run_median_followers_by_age_and_year(spark, tables_dir)


def run_stream_repeat_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitors.repeat_payloads(read_table(spark, tables_dir, "stream_records"))


def run_impute_missing_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted categories for pins without one.  Before predicting, the
    held-out accuracy of the model (keys divisible by 5 kept out of training)
    is measured and logged."""
    pins = cleaned_pin(spark, tables_dir)
    check = classify.holdout_accuracy(pins, (F.col("ind") % 5) == 0).first()
    LOG.info("category model held-out accuracy %.4f over %d posts",
             check.accuracy or 0.0, check.held_out)
    return classify.impute_missing_category(pins)


def run_category_model_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the category model: posts whose key is a multiple
    of 5 are kept out of training and scored."""
    pins = cleaned_pin(spark, tables_dir)
    return classify.holdout_accuracy(pins, (F.col("ind") % 5) == 0)


def run_landed_offset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset gaps and repeats per topic partition of the landed lines."""
    return quality.landed_offset_audit(read_table(spark, tables_dir, "landed_lines"))


def run_stream_shard_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redeliveries, unkeyed records and arrival span per stream shard."""
    return quality.stream_shard_audit(read_table(spark, tables_dir, "stream_records"))
