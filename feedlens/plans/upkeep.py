"""Jobs that keep feeds, streams and stored tables consistent."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions import parse_feed_time
from feedlens.operators import accounts, labels, related
from feedlens.operators.cleaning import clean_geo, clean_pin, clean_user
from feedlens.operators.joins import row_digest
from feedlens.plans.producers import deliver_once, source_tables
from feedlens.schemas import FEEDS
from feedlens.session import new_work_dir, use_utc
from feedlens.sources import publish
from feedlens.sources.landed import parse_json_lines
from feedlens.sources.tables import read_table, write_table
from feedlens.streaming.ingest import decode_payloads, feed_records

STREAM_NAME = r"^streaming-(.*)-(?:pin|geo|user)$"


def run_related_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five posts most alike to every post of the source table."""
    return related.related_posts(read_table(spark, tables_dir, "pin_source").select(F.col("index").alias("ind"), "tag_list"))


def run_user_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per account; user rows without one are stored apart."""
    use_utc(spark)
    users = clean_user(read_table(spark, tables_dir, "user_feed"))
    write_table(accounts.rows_without_account(users), new_work_dir(spark, "rows-without-account"))
    return accounts.user_accounts(users, clean_geo(read_table(spark, tables_dir, "geo_feed")))


def store_standard_feeds(pins: DataFrame, places: DataFrame, output_root: str) -> DataFrame:
    """Store cleaned pins and locations with one spelling per category, poster and country.

    Under ``output_root`` are written ``spellings``, which is returned, ``pin`` and ``geo``.
    """
    found = labels.standard_spellings({"category": pins, "poster_name": pins, "country": places})
    spellings = pins.sparkSession.read.parquet(write_table(found, f"{output_root}/spellings"))
    pins = reduce(lambda df, field: labels.with_standard_spelling(df, spellings, field), ("category", "poster_name"), pins)
    write_table(pins, f"{output_root}/pin")
    write_table(labels.with_standard_spelling(places, spellings, "country"), f"{output_root}/geo")
    return spellings


def run_standardise_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All spellings in the feeds with their standard text; the corrected tables are stored."""
    use_utc(spark)
    return store_standard_feeds(clean_pin(read_table(spark, tables_dir, "pin_feed")), clean_geo(read_table(spark, tables_dir, "geo_feed")),
                                new_work_dir(spark, "standard-feeds"))


def _landed_rows(lines: DataFrame, feed: str) -> DataFrame:
    """Landed rows with the types that the feed's stream declares; whole numbers keep 64 bits."""
    rows = parse_json_lines(lines.where(F.col("topic").endswith(f".{feed}")), FEEDS[feed]["landed"])
    return rows.select(*(parse_feed_time(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else f.name
                         for f in FEEDS[feed]["stream"]))


def compare_paths(lines: DataFrame, records: DataFrame) -> DataFrame:
    """How often landed lines and stream records deliver each post, and whether with the same content.

    Columns: feed, post_key, batch_rows, stream_rows, same_content (both hold the same
    distinct rows; NULL if one holds none).  Rows are compared by a digest, so each
    distinct row of a post moves once per task, whatever its size and number of repeats.
    """
    digests = []
    for feed, spec in FEEDS.items():
        wide = [F.col(f.name).cast("long" if isinstance(f.dataType, T.IntegerType) else f.dataType).alias(f.name) for f in spec["stream"]]
        for path, rows in (("batch", _landed_rows(lines, feed)), ("stream", decode_payloads(feed_records(records, feed), feed))):
            rows = rows.select(*wide).where(F.col(spec["key"]).isNotNull())
            digests.append(rows.select(F.lit(feed).alias("feed"), F.col(spec["key"]).alias("post_key"), row_digest(rows).alias("content"),
                                       *(F.lit(int(path == p)).cast("long").alias(p) for p in ("batch", "stream"))))
    versions = (reduce(DataFrame.unionByName, digests).groupBy("feed", "post_key", "content")
                .agg(F.sum("batch").alias("batch"), F.sum("stream").alias("stream")))
    return (versions.groupBy("feed", "post_key")
            .agg(F.sum("batch").alias("batch_rows"), F.sum("stream").alias("stream_rows"),
                 F.bool_and((F.col("batch") > 0) & (F.col("stream") > 0)).alias("same"))
            .select("feed", "post_key", "batch_rows", "stream_rows",
                    F.when((F.col("batch_rows") > 0) & (F.col("stream_rows") > 0), F.col("same")).alias("same_content")))


def run_compare_batch_and_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return compare_paths(read_table(spark, tables_dir, "landed_lines"), read_table(spark, tables_dir, "stream_records"))


def missing_messages(records: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """The stream messages of posts that reached some but not all of the three streams.

    A post has reached a stream when one of its records there can be read.  The
    messages hold the post's rows of ``sources``; posts without such a row have none.
    """
    reached = reduce(DataFrame.unionByName, [
        decode_payloads(feed_records(records, feed), feed).select(F.col(spec["key"]).alias("post_key"), F.lit(1 << i).alias("streams"))
        for i, (feed, spec) in enumerate(FEEDS.items())])
    partial = (reached.where("post_key IS NOT NULL").groupBy("post_key").agg(F.bit_or("streams").alias("streams"))
               .where(F.col("streams") != (1 << len(FEEDS)) - 1))
    app = records.select(F.max(F.regexp_extract("stream_name", STREAM_NAME, 1))).first()[0] or ""
    messages = []
    for i, (feed, spec) in enumerate(FEEDS.items()):
        lost = partial.where(F.col("streams").bitwiseAND(F.lit(1 << i)) == 0)
        rows = sources[feed].join(lost, F.col(spec["key"]) == F.col("post_key"), "left_semi")
        messages.append(publish.stream_messages(rows, feed, spec["key"], app))
    return reduce(DataFrame.unionByName, messages)


def stream_sender(url: str, headers: dict[str, str] | None = None) -> publish.HttpSender:
    """Puts each record to its stream's address (``{stream_name}`` in ``url``); any reply but 200 raises."""
    return publish.HttpSender(url, headers, method="PUT", accepted=(200,))


def run_resend_missing_records(spark: SparkSession, tables_dir: str, sender=None, sources: dict[str, DataFrame] | None = None) -> DataFrame:
    """Send the missing records again and return them.

    ``sources`` are the database's tables (see ``producers.database_sources``), by
    default their stored copies.  ``sender`` delivers the messages (see
    ``stream_sender``); without one they are stored as JSON lines.
    """
    use_utc(spark)
    messages = missing_messages(read_table(spark, tables_dir, "stream_records"), sources or source_tables(spark, tables_dir))
    return deliver_once(spark, messages, sender, "resent-records")
