"""Tokenizers for text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters: ASCII letters, ASCII digits and underscore.
NON_WORD_RUN = r"[^A-Za-z0-9_]+"
WORD_RUN = r"[A-Za-z0-9_]+"
# One ASCII whitespace character: space, tab, newline, vertical tab, form feed, return.
ASCII_SPACE = "[ \\t\\n\\x0B\\f\\r]"


def lower_words(line: Column) -> Column:
    """Lower-case with full Unicode rules, then the non-empty runs of word characters."""
    return F.regexp_extract_all(F.lower(line), F.lit(WORD_RUN), 0)


def java_split(line: Column, separator: str) -> Column:
    """Split like Java's ``String.split``: trailing empty pieces are dropped.

    A leading separator gives one empty piece first, a line of separators only gives
    no piece, and an empty line gives one empty piece.
    """
    stripped = F.regexp_replace(line, f"(?:{separator})+$", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, separator, -1))
    )
