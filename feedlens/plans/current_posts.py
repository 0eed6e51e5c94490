"""One up-to-date row per post, merged from landed messages run after run.

A post is sent many times, so its landed lines repeat and may land late.  The
store keeps the newest line of every feed and post; a run compares only these
with what landed since, so the table is the same however the lines are spread
over runs and in whatever order they arrive.

Every run writes a new version of the store beside the earlier ones.  Readers
take the newest complete version, and a run that fails leaves nothing behind that
they would see.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.schemas import FEEDS
from feedlens.session import list_dir, new_work_dir, path_exists, use_utc
from feedlens.sources.landed import CLEANERS, parse_json_lines
from feedlens.sources.tables import read_table

# The newest line of a post is the largest in this order.
VERSION = ("landed_at", "kafka_offset", "partition", "line")


def newest_lines(lines: DataFrame) -> DataFrame:
    """The newest line of every feed and post: (feed, ind, landed_at, kafka_offset, partition, line).

    ``lines`` has topic and the columns of ``VERSION``.  Lines without a readable
    key are left out.  Tasks first reduce their own lines, so a post that was sent
    very often costs no more than others.
    """
    keyed = None
    for feed, spec in FEEDS.items():
        key = T.StructType([spec["landed"][spec["key"]]])  # the other fields are not needed to tell posts apart
        own = parse_json_lines(lines.where(F.col("topic").endswith(f".{feed}")), key, keep=VERSION)
        own = own.select(F.lit(feed).alias("feed"), F.col(spec["key"]).alias("ind"), *VERSION)
        keyed = own if keyed is None else keyed.unionByName(own)
    return _newest(keyed.where("ind IS NOT NULL"))


def _newest(keyed: DataFrame) -> DataFrame:
    return keyed.groupBy("feed", "ind").agg(F.max(F.struct(*VERSION)).alias("newest")).select("feed", "ind", "newest.*")


def posts_from_lines(newest: DataFrame) -> DataFrame:
    """One row per post, its newest pin, location and user line cleaned and put side by side."""
    joined = None
    for feed, spec in FEEDS.items():
        rows = CLEANERS[feed](parse_json_lines(newest.where(F.col("feed") == feed), spec["landed"]))
        joined = rows if joined is None else joined.join(rows, "ind", "full")
    return joined


def _versions(spark: SparkSession, store: str) -> list[str]:
    """Complete versions of the store, oldest first."""
    return sorted(name for name in list_dir(spark, store) if path_exists(spark, f"{store}/{name}/posts/_SUCCESS"))


def current_posts(spark: SparkSession, store: str) -> DataFrame:
    """The table as the last complete run left it."""
    return spark.read.parquet(f"{store}/{_versions(spark, store)[-1]}/posts")


def stored_lines(spark: SparkSession, store: str) -> DataFrame:
    """The newest line of every feed and post, as the last complete run left them."""
    return spark.read.parquet(f"{store}/{_versions(spark, store)[-1]}/lines")


def merge_landed(lines: DataFrame, store: str) -> DataFrame:
    """Merge landed lines into the store and return the table of current posts.

    Merging lines again changes nothing.  Earlier versions stay for readers that
    still use them; remove them by your own retention rule.  One run at a time may
    write a store.
    """
    spark = lines.sparkSession
    versions = _versions(spark, store)
    number = int(versions[-1].split("-")[0]) + 1 if versions else 1
    target = f"{store}/{number:08d}-{uuid.uuid4().hex[:8]}"
    if versions:
        newest_lines(lines).write.parquet(f"{target}/landed")
        landed = spark.read.parquet(f"{target}/landed")
        _newest(stored_lines(spark, store).unionByName(landed)).write.parquet(f"{target}/lines")
        # Only posts with landed lines are read from their lines again.
        touched = landed.select("ind").distinct()
        again = posts_from_lines(spark.read.parquet(f"{target}/lines").join(touched, "ind", "left_semi"))
        posts = current_posts(spark, store).join(touched, "ind", "left_anti").unionByName(again)
    else:
        newest_lines(lines).write.parquet(f"{target}/lines")
        posts = posts_from_lines(spark.read.parquet(f"{target}/lines"))
    posts.write.parquet(f"{target}/posts")
    return current_posts(spark, store)


def run_current_posts(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge the ``landed_lines`` table into ``store`` (a new one by default)."""
    use_utc(spark)
    return merge_landed(read_table(spark, tables_dir, "landed_lines"), store or new_work_dir(spark, "current-posts"))
