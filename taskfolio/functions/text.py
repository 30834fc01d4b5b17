"""Column expressions for name formatting, name search and lossless string conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    like,
    lit,
    lower,
    overlay,
    regexp_extract_all,
    regexp_replace,
)
from pyspark.sql.types import StructField, StructType

from taskfolio.model import TIME

REDUNDANT_ESCAPE_PATTERN = r"(\\[\\%_])|\\"
"""Replace matches with the first capture group to strip backslashes before ordinary characters."""


def full_name() -> Column:
    """Concatenate the first and last name, separated by a space."""
    return concat("first_name", lit(" "), "last_name")


def build_like_pattern(search_term: Column) -> Column:
    """Build a lowercase ``LIKE`` pattern that matches ``search_term`` as a substring.

    ``%`` and ``_`` in the search term remain wildcards. A backslash may escape any character, but
    Spark only allows escaping a wildcard or a backslash, so the other backslashes are stripped.
    """
    pattern = lower(concat(lit("%"), search_term, lit("%")))
    return regexp_replace(pattern, REDUNDANT_ESCAPE_PATTERN, "$1")


def name_matches(name: Column, search_term: Column) -> Column:
    """Check whether ``name`` contains ``search_term``, ignoring case. A null term never matches."""
    return like(lower(name), build_like_pattern(search_term))


def extract_distinct_words(text: Column) -> Column:
    """Extract the distinct lowercase words from text in any Unicode script."""
    words = regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return array_distinct(words)


def columns_to_string_array(schema: StructType) -> Column:
    """Serialize the ``schema`` columns to a string array. Timestamps have six fractional digits."""
    return array(*[_cast_to_string(field) for field in schema])


def _cast_to_string(field: StructField) -> Column:
    string_col = col(field.name).cast("string")
    if field.dataType != TIME:
        return string_col
    return overlay(lit("0000-00-00 00:00:00.000000"), string_col, 1)
