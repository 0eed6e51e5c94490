"""Daily chart of categories by country, over posts as they stand at the end of each day.

A run merges the day's landed lines into the store of current posts and counts
the posts with a place by country and category.  Every chart is stored under
its day.  A day that has a chart is not taken in again, so a repeated run leaves
one chart for it, and a run that failed is simply repeated.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.plans.current_posts import merge_landed, stored_lines
from feedlens.session import list_dir, new_work_dir, path_exists, use_utc
from feedlens.sources.tables import read_table


def category_positions(posts: DataFrame) -> DataFrame:
    """(country, category, posts, position) from posts with these two columns; NULL is a group like any other."""
    counted = posts.groupBy("country", "category").agg(F.count("*").alias("posts"))
    return counted.withColumn("position", F.rank().over(Window.partitionBy("country").orderBy(F.desc("posts"))))


def _charts(spark: SparkSession, store: str) -> dict[dt.date, str]:
    """Paths of the complete charts by day."""
    paths = {name: f"{store}/charts/{name}" for name in sorted(list_dir(spark, f"{store}/charts"))}
    return {dt.date.fromisoformat(name[:10]): path for name, path in paths.items() if path_exists(spark, f"{path}/_SUCCESS")}


def publish_day(lines: DataFrame, day: dt.date, store: str) -> DataFrame:
    """Take in the lines landed on ``day`` (UTC) and return the day's chart.

    Columns: day, country, category, posts, position, previous_position (in the
    latest earlier chart; NULL if not in it).  Days are run in order, one at a time,
    once they are over.  A day before the latest chart can't be added any more and raises.
    """
    spark = lines.sparkSession
    charts = _charts(spark, store)
    if day in charts:
        return spark.read.parquet(charts[day])
    if charts and day < max(charts):
        raise ValueError(f"there is already a chart for {max(charts)}, later than {day}")
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    posts = merge_landed(lines.where((F.col("landed_at") >= F.lit(start)) & (F.col("landed_at") < F.lit(start + dt.timedelta(days=1)))), f"{store}/posts")
    newest = stored_lines(spark, f"{store}/posts")
    for feed in ("pin", "geo"):
        posts = posts.join(newest.where(F.col("feed") == feed).select("ind"), "ind", "left_semi")
    chart = category_positions(posts)
    if charts:
        before = spark.read.parquet(charts[max(charts)]).select(
            F.col("country").alias("_country"), F.col("category").alias("_category"), F.col("position").alias("previous_position"))
        chart = chart.join(before, F.col("country").eqNullSafe(F.col("_country")) & F.col("category").eqNullSafe(F.col("_category")), "left")
    else:
        chart = chart.withColumn("previous_position", F.lit(None).cast("int"))
    # A run that failed may have left an incomplete folder, which stays unread beside the new one.
    path = f"{store}/charts/{day.isoformat()}-{uuid.uuid4().hex[:8]}"
    chart.select(F.lit(day).alias("day"), "country", "category", "posts", "position", "previous_position").write.parquet(path)
    return spark.read.parquet(path)


def run_daily_category_chart(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Publish the chart of every day with landed lines that has none yet, and return all charts."""
    use_utc(spark)
    store = store or new_work_dir(spark, "category-charts")
    lines = read_table(spark, tables_dir, "landed_lines")
    for row in lines.select(F.to_date("landed_at").alias("day")).distinct().orderBy("day").collect():
        publish_day(lines, row.day, store)
    return spark.read.schema("day date, country string, category string, posts long, position int, previous_position int").parquet(
        *_charts(spark, store).values())
