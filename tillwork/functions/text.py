"""Normalization and tokenization of user-entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_label(text: Column) -> Column:
    """Trim spaces and lowercase `text`, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def canonical_phrase(text: Column) -> Column:
    """Collapse runs of spaces, tabs and line breaks to one space, then apply `canonical_label`."""
    return canonical_label(F.regexp_replace(text, r"[ \t\r\n]+", " "))


def tokenize_words(text: Column) -> Column:
    """Split `text` into lowercase tokens of Unicode letters and digits, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
