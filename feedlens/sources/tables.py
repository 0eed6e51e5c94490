"""Stored tables: Parquet folders by name, or any format by path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<tables_dir>/<name>.parquet``.  Column pruning and
    filters reach the scan because the read is planned lazily."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, fmt: str, path: str,
               options: dict[str, str] | None = None) -> DataFrame:
    """A stored table of any installed format (parquet, delta, orc, ...) by path."""
    return spark.read.format(fmt).options(**(options or {})).load(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                table_name: str | None = None) -> str:
    """Store a DataFrame as Parquet at ``path`` (and register it under
    ``table_name`` in the session catalog if given).  Returns the path."""
    writer = df.write.mode(mode).format("parquet").option("path", path)
    if table_name:
        writer.saveAsTable(table_name)
    else:
        writer.save()
    return path
