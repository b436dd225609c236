"""Column expressions for cleaning, parsing and tokenizing text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUL = "\0"


def strip_leading_nul(line_col: str) -> Column:
    """Strip the leading NUL (U+0000) characters that some dumps put before a record."""
    return F.expr(f"trim(LEADING chr(0) FROM {line_col})")


def parse_strict_integer(text: Column, sql_type: str) -> Column:
    """Parse an optional sign followed by ASCII digits, returning null for other text or on overflow.

    A plain cast would also accept surrounding whitespace.
    """
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(sql_type))


def words(text: Column | str) -> Column:
    """Tokenize text into maximal runs of Unicode letters and numbers, preserving case.

    Lowercase only after tokenizing: lowercasing can add a combining mark, which would split a word.
    """
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)


def terms(text: Column | str) -> Column:
    """Tokenize text into lowercase words, keeping duplicates."""
    return F.transform(words(text), lambda word: F.lower(word))
