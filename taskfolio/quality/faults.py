"""Per-row rule violations, recorded in a ``faults`` array of ``(rule, column_name)`` structs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    col,
    get,
    lit,
    size,
    struct,
    when,
)

RULES = (
    "shape",
    "not_null",
    "type",
    "allowed_values",
    "date_range",
    "primary_key",
    "unique",
    "reference",
)
"""Rules in order of precedence. The first five are row-level and do not depend on other rows."""

SHAPE, NOT_NULL, TYPE, ALLOWED_VALUES, DATE_RANGE, PRIMARY_KEY, UNIQUE, REFERENCE = (
    RULES
)


def make_violation(rule: Column | str, column_name: Column | str | None) -> Column:
    """Build a violation struct for the ``faults`` array."""
    return struct(
        lit(rule).alias("rule"), lit(column_name).cast("string").alias("column_name")
    )


def add_violation(
    df: DataFrame, condition: Column, rule: str, column_name: str
) -> DataFrame:
    """Append a violation to ``faults`` for rows where ``condition`` is true."""
    appended = array_append("faults", make_violation(rule, column_name))
    return df.withColumn("faults", when(condition, appended).otherwise(col("faults")))


def has_no_violations() -> Column:
    """Return whether the row has no violations."""
    return size("faults") == 0


def first_violated_rule() -> Column:
    """Return the first violated rule in ``RULES`` order, or null for a valid row."""
    return get(array_intersect(lit(list(RULES)), "faults.rule"), 0)
