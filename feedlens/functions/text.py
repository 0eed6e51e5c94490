"""Text rules: sentinel values, save paths, user names and tag lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that mark a placeholder instead of a value when they occur in a field.
SENTINEL_WORDS = ("Error", "No", "N/A")

# A sentinel word counts as a whole word when no letter, digit or underscore
# touches it on either side.
_WORD_SENTINEL = r"(?<![\p{L}\p{N}_])(Error|No|N/A)(?![\p{L}\p{N}_])"


def is_sentinel(c: Column, match: str = "substring") -> Column:
    """True when a non-NULL text is a placeholder: empty, or holding a sentinel word.

    ``match="substring"`` finds the words anywhere, case-sensitively, so
    'Nordic' counts; ``match="word"`` only accepts them as whole words.
    """
    if match == "substring":
        hit = F.lit(False)
        for word in SENTINEL_WORDS:
            hit = hit | c.contains(word)
    elif match == "word":
        hit = c.rlike(_WORD_SENTINEL)
    else:
        raise ValueError(f"match must be 'substring' or 'word', not {match!r}")
    return c.isNotNull() & ((c == F.lit("")) | hit)


def null_sentinel(c: Column, match: str = "substring") -> Column:
    """The text, or NULL when it is a placeholder (see ``is_sentinel``)."""
    return F.when(~is_sentinel(c, match), c)


def extract_save_path(c: Column, prefix: str = "Local save in ") -> Column:
    """Text after the first ``prefix`` up to a line break; '' when absent."""
    return F.regexp_extract(c, "\\Q" + prefix + "\\E(.*)", 1)


def user_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space, skipping NULL parts ('' if both)."""
    return F.concat_ws(" ", first, last)


def split_tags(c: Column) -> Column:
    """Array of the comma-separated tags, each stripped of surrounding white
    space, empty pieces dropped; NULL stays NULL."""
    pieces = F.transform(F.split(c, ","), lambda t: F.regexp_replace(t, r"^\s+|\s+$", ""))
    return F.filter(pieces, lambda t: t != F.lit(""))
