"""Parallel reads of a relational source table.

Instead of one query per row, the table is read by ``numPartitions``
concurrent range queries on its integer key; the key bounds are fetched
first, so the ranges cover every row including the smallest and largest
keys, and the result does not depend on the number of partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: dict[str, str]) -> tuple[int | None, int | None]:
    """Smallest and largest key, read with one aggregate query."""
    # The database's own quotes, since a key such as ``index`` may be a reserved word.
    key = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(key)
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) key_bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return (row["lo"], row["hi"]) if row else (None, None)


def read_source_table(spark: SparkSession, url: str, table: str, key: str,
                      properties: dict[str, str], partitions: int = 16,
                      fetch_size: int = 10000) -> DataFrame:
    """Every row of ``table`` exactly once, read in ``partitions`` key ranges.

    ``properties`` carries the caller's connection options (user, password,
    driver, ...).  Spark turns the bounds into ``partitions`` WHERE clauses
    whose first and last ranges are open-ended, so no row falls outside.
    """
    props = {**properties, "fetchsize": str(fetch_size)}
    lo, hi = key_bounds(spark, url, table, key, props)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=max(1, partitions), properties=props)
