"""What a word is: a run of characters between ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_list(text: Column) -> Column:
    """The words of a text, in order; none for a null text."""
    text = F.coalesce(text, F.lit(""))
    for space in "\t\n\v\f\r":  # a split at one plain character is several times faster than at a pattern
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def char_count(text: Column, chars: str) -> Column:
    """How often the given ASCII characters stand in a text."""
    rest = text
    for char in chars:
        rest = F.replace(rest, F.lit(char), F.lit(""))
    return F.octet_length(text) - F.octet_length(rest)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
