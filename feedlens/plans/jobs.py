"""Batch jobs that store their results as tables.

Each job cleans the feeds once and writes the cleaned tables first; every
report then reads those stored tables.  Writing instead of caching keeps the
shared input on the cluster's filesystem, so a lost executor costs a re-read
rather than a recomputation of the cleaning, and the lineage of each report
starts at a Parquet scan with column pruning and filter pushdown.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.cleaning import clean_geo, clean_pin, clean_user
from feedlens.plans import reports
from feedlens.session import new_work_dir, use_utc
from feedlens.sources.tables import read_table, write_table

# The reports of the daily job, with the cleaned feeds each one reads.
REPORTS: list[tuple[str, Callable[..., DataFrame], tuple[str, ...]]] = [
    ("top_category_by_country", reports.top_category_by_country, ("pin", "geo")),
    ("category_counts_by_year", reports.category_counts_by_year, ("pin", "geo")),
    ("top_poster_by_country", reports.top_poster_by_country, ("pin", "geo")),
    ("top_category_by_age", reports.top_category_by_age, ("pin", "user")),
    ("median_followers_by_age", reports.median_followers_by_age, ("pin", "user")),
    ("users_joined_by_year", reports.users_joined_by_year, ("user",)),
    ("median_followers_by_join_year", reports.median_followers_by_join_year, ("pin", "user")),
    ("median_followers_by_age_and_year", reports.median_followers_by_age_and_year,
     ("pin", "user")),
]
# Reports made from another stored report.
SUMMARIES: list[tuple[str, Callable[..., DataFrame], str]] = [
    ("top_poster_country", reports.top_poster_country, "top_poster_by_country"),
    ("posts_by_year", reports.posts_by_year_from_categories, "category_counts_by_year"),
]


def store_cleaned_feeds(pin_raw: DataFrame, geo_raw: DataFrame, user_raw: DataFrame,
                        output_root: str) -> dict[str, DataFrame]:
    """Clean the three raw feeds, store them under ``output_root/cleaned`` and
    return the stored tables."""
    spark = pin_raw.sparkSession
    cleaned = {"pin": clean_pin(pin_raw), "geo": clean_geo(geo_raw), "user": clean_user(user_raw)}
    stored = {}
    for feed, df in cleaned.items():
        path = write_table(df, f"{output_root.rstrip('/')}/cleaned/{feed}")
        stored[feed] = spark.read.parquet(path)
    return stored


def _store_counted(df: DataFrame, path: str, table_name: str | None) -> int:
    """Write a table and return its row count, observed during the write."""
    seen = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    write_table(df.observe(seen, F.count(F.lit(1)).alias("rows")), path, table_name=table_name)
    return int(seen.get.get("rows", 0))


def all_reports(pin_raw: DataFrame, geo_raw: DataFrame, user_raw: DataFrame,
                output_root: str, register: bool = False, parallel: int | None = None) -> DataFrame:
    """Run the ten reports over one set of cleaned feeds; store each as a table
    named after it (``output_root/<report>``) and return ``report, rows``.

    The reports are independent Spark jobs over the stored cleaned feeds, so
    they are submitted together (at most ``parallel`` at once; default all)
    and share the cluster.  A summary follows the report it is made from.
    """
    spark = pin_raw.sparkSession
    use_utc(spark)
    feeds = store_cleaned_feeds(pin_raw, geo_raw, user_raw, output_root)

    root = output_root.rstrip("/")

    def store(name, df):
        return name, _store_counted(df, f"{root}/{name}", name if register else None)

    def run(report):
        name, build, inputs = report
        stored = [store(name, build(*[feeds[i] for i in inputs]))]
        for summary, summarise, source in SUMMARIES:
            if source == name:
                stored.append(store(summary, summarise(spark.read.parquet(f"{root}/{name}"))))
        return stored

    with ThreadPoolExecutor(max_workers=max(1, parallel or len(REPORTS))) as pool:
        counts = [count for counts in pool.map(run, REPORTS) for count in counts]
    return spark.createDataFrame(counts, "report string, rows bigint")


def store_enriched(joined: DataFrame, path: str) -> DataFrame:
    """Write a joined table and return the stored copy."""
    return joined.sparkSession.read.parquet(write_table(joined, path))


def run_all_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily reports, stored under a new work folder and registered in the
    session catalog under their own names."""
    return all_reports(read_table(spark, tables_dir, "pin_feed"),
                       read_table(spark, tables_dir, "geo_feed"),
                       read_table(spark, tables_dir, "user_feed"),
                       new_work_dir(spark, "all-reports"), register=True)


def run_enrich_posts_with_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    joined = reports.enrich_posts_with_location(
        clean_pin(read_table(spark, tables_dir, "pin_feed")),
        clean_geo(read_table(spark, tables_dir, "geo_feed")))
    return store_enriched(joined, new_work_dir(spark, "posts-with-location"))


def run_enrich_posts_with_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    joined = reports.enrich_posts_with_user(
        clean_pin(read_table(spark, tables_dir, "pin_feed")),
        clean_user(read_table(spark, tables_dir, "user_feed")))
    return store_enriched(joined, new_work_dir(spark, "posts-with-user"))
