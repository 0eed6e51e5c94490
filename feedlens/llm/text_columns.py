"""Word expressions shared by the SQL-only operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space is space, tab, line feed, vertical tab, form feed and carriage return.
SPACE_CHARS = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text as an array; empty for NULL, empty and blank texts.

    Plain replacements and a split at one character take less than half the
    time of a split by a regular expression.
    """
    spaced = F.coalesce(text, F.lit(""))
    for char in SPACE_CHARS[1:]:
        spaced = F.replace(spaced, F.lit(char), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def word_count(text: Column) -> Column:
    """How many words a text has; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold from 0 to folds - 1, by the CRC-32 of its id as text (NULL: empty text)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds
