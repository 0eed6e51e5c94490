"""Top rows per group and overall.

Ranking filters sit directly on ``rank``/``row_number`` so that Spark plans a
``WindowGroupLimit``: each map task keeps only its local leaders before the
shuffle, so a group holding a third of all rows still moves one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_with_ties(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Rows ranked first within each group, keeping every tie."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def top_one(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Exactly one row per group: the first by ``order`` (make it a total order
    with tie-breakers so the winner is deterministic)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn("_row", F.row_number().over(w))
              .where(F.col("_row") == 1).drop("_row"))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows overall.  Planned as ``TakeOrderedAndProject``:
    every task keeps its own top ``k``; only ``k`` rows per task reach the merge."""
    return df.orderBy(*order).limit(k)
