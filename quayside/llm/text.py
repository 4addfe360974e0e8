"""Shared column expressions that define document text, words and lines for all operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace only, matching Python's `bytes.split()`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def document_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return `document_text` with invalid UTF-8 sequences replaced by U+FFFD, so Python can decode it."""
    return F.make_valid_utf8(document_text())


def extract_matches(text: Column, pattern: str) -> Column:
    """Extract all non-overlapping matches of `pattern`, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def split_lines(text: Column) -> Column:
    """Split text on line feeds, keeping empty lines."""
    return F.split(text, "\n")
