"""Intermediate tables of multi-step jobs, stored where every executor can read them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from feedlens.session import delete_dir, new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame under the cluster's checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, and nothing
    before them is computed twice.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_briefly(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """The same for a table that is only read inside the block; its files are removed at the end."""
    path = new_work_dir(df.sparkSession, purpose)
    try:
        df.write.parquet(path)
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        delete_dir(df.sparkSession, path)


@contextmanager
def short_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside the block, Spark removes a query's shuffle files as soon as the query ends."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)
