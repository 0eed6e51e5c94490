"""Honour erasure requests: take an account's posts out of landed lines and stored stream records.

What stays is written as new tables, so nothing is changed in place; replace the
old tables once the report is checked.  Texts without a readable key may hold
anyone's data and are therefore set aside in a table of their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.accounts import has_account
from feedlens.operators.cleaning import clean_user
from feedlens.schemas import FEEDS
from feedlens.session import new_work_dir, use_utc
from feedlens.sources.landed import parse_json_lines
from feedlens.sources.tables import read_table
from feedlens.streaming.ingest import decode_payloads

REPORT = ["path", "feed", "post_key", "rows_erased"]


def posts_of_accounts(users: DataFrame, accounts: DataFrame) -> DataFrame:
    """The distinct keys (post_key) of all posts of ``accounts`` (user_name, date_joined); ``users`` is cleaned."""
    owned = users.where(has_account() & F.col("ind").isNotNull()).select("user_name", "date_joined", F.col("ind").alias("post_key"))
    return owned.join(accounts, ["user_name", "date_joined"], "left_semi").select("post_key").distinct()


def _keyed(rows: DataFrame, name: str, separator: str, parse) -> DataFrame:
    """The rows with their feed and post key; both are NULL for topics and streams of no feed."""
    def of_feed(feed: str) -> Column:
        return F.col(name).endswith(separator + feed)

    keyed = [parse(rows.where(of_feed(feed)), feed).select(*rows.columns, F.lit(feed).alias("_feed"), F.col(f"_key.{spec['key']}").cast("long").alias("_post"))
             for feed, spec in FEEDS.items()]
    others = rows.where(~F.coalesce(reduce(Column.__or__, map(of_feed, FEEDS)), F.lit(False)))
    return reduce(DataFrame.unionByName, keyed, others.select("*", F.lit(None).cast("string").alias("_feed"), F.lit(None).cast("long").alias("_post")))


def _parsed_line(rows: DataFrame, feed: str) -> DataFrame:
    parsed = parse_json_lines(rows.select(F.struct("*").alias("_row"), "line"), FEEDS[feed]["landed"], keep=("_row",))
    return parsed.select("_row.*", F.struct(F.col(FEEDS[feed]["key"])).alias("_key"))


def _parsed_record(rows: DataFrame, feed: str) -> DataFrame:
    parsed = decode_payloads(rows.select(F.struct("*").alias("_row"), "data"), feed, keep=("_row",))
    return parsed.select("_row.*", F.struct(F.col(FEEDS[feed]["key"])).alias("_key"))


def erase_posts(lines: DataFrame, records: DataFrame, posts: DataFrame, output_root: str) -> DataFrame:
    """Write ``lines`` and ``records`` without the given posts, and report what was erased.

    Under ``output_root`` are written ``landed`` and ``stream``, and the rows without
    a readable key as ``landed_unreadable`` and ``stream_unreadable``.  The report
    (path, feed, post_key, rows_erased) counts repeats; it is empty when run again
    on the tables written.
    """
    reports, posts = [], posts.select(F.col("post_key").alias("_erased"))
    for path, keyed in (("landed", _keyed(lines, "topic", ".", _parsed_line)), ("stream", _keyed(records, "stream_name", "-", _parsed_record))):
        columns = [c for c in keyed.columns if c not in ("_feed", "_post")]
        is_readable = F.col("_post").isNotNull()
        kept = keyed.where(is_readable).join(posts, F.col("_post") == F.col("_erased"), "left_anti")
        kept.select(columns).write.parquet(f"{output_root}/{path}")
        keyed.where(~is_readable).select(columns).write.parquet(f"{output_root}/{path}_unreadable")
        erased = keyed.select("_feed", "_post").join(posts, F.col("_post") == F.col("_erased"), "left_semi")
        reports.append(erased.groupBy(F.lit(path).alias("path"), F.col("_feed").alias("feed"), F.col("_post").alias("post_key"))
                       .agg(F.count("*").alias("rows_erased")))
    return reduce(DataFrame.unionByName, reports).select(REPORT)


def run_erase_accounts(spark: SparkSession, tables_dir: str, accounts: DataFrame | None = None, output_root: str | None = None) -> DataFrame:
    """Erase the posts of ``accounts`` (user_name, date_joined); by default those behind every hundredth post key."""
    use_utc(spark)
    users = clean_user(read_table(spark, tables_dir, "user_source"))
    if accounts is None:
        accounts = users.where(has_account() & (F.col("ind") % 100 == 0)).select("user_name", "date_joined")
    return erase_posts(read_table(spark, tables_dir, "landed_lines"), read_table(spark, tables_dir, "stream_records"),
                       posts_of_accounts(users, accounts), output_root or new_work_dir(spark, "erased-accounts"))
