"""One spelling for labels that differ only in case or white space."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\r\n"


def label_of(text: Column) -> Column:
    """What all spellings of a label have in common: lower case, single spaces, none at the ends."""
    return F.lower(F.regexp_replace(F.btrim(text, F.lit(SPACE)), f"[{SPACE}]+", " "))


def standard_spellings(columns: dict[str, DataFrame]) -> DataFrame:
    """(field, raw_text, standard_text, row_count) for every distinct text of each field.

    ``columns`` maps a field to a table that has it; NULL is left out.  The standard
    text of a label is its most frequent spelling, the smallest by code point among equals.
    """
    texts = [df.select(F.lit(field).alias("field"), F.col(field).alias("raw_text")) for field, df in columns.items()]
    counted = (reduce(DataFrame.unionByName, texts).where("raw_text IS NOT NULL")
               .groupBy("field", "raw_text").agg(F.count("*").alias("row_count"))
               .withColumn("label", label_of(F.col("raw_text"))))
    # The smallest pair of (negative count, text) is the most frequent text.
    best = counted.groupBy("field", "label").agg(
        F.min(F.struct((-F.col("row_count")).alias("rows"), "raw_text"))["raw_text"].alias("standard_text"))
    return counted.join(best, ["field", "label"]).select("field", "raw_text", "standard_text", "row_count")


def with_standard_spelling(df: DataFrame, spellings: DataFrame, field: str) -> DataFrame:
    """The table with the standard text in place of each text of ``field``; texts not in ``spellings`` stay."""
    changed = spellings.where((F.col("field") == field) & (F.col("raw_text") != F.col("standard_text")))
    changed = changed.select(F.col("raw_text").alias("_raw"), F.col("standard_text").alias("_standard"))
    return (df.join(changed, F.col(field) == F.col("_raw"), "left")
            .withColumn(field, F.coalesce("_standard", field)).select(*df.columns))
