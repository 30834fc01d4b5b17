"""Validate and route staged rows individually, regardless of their batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    every,
    inline,
    isnotnull,
    lit,
    sort_array,
    when,
)

from taskfolio.model import TABLES
from taskfolio.operators.frames import union_all
from taskfolio.operators.joins import skew_join
from taskfolio.quality.faults import (
    make_violation,
    first_violated_rule,
    has_no_violations,
)
from taskfolio.quality.links import (
    VALUE_KEY,
    is_unique_constraint,
    is_unique,
    extract_constraint_values,
    get_stored_unique_values,
    with_stored_count,
)
from taskfolio.quality.offered import cast_to_table_schema
from taskfolio.quality.references import find_invalid_rows
from taskfolio.sources.portfolio import Portfolio
from taskfolio.sources.scratch import materialize

OK = "ok"
READY, WAITING, DUPLICATE, REJECTED = ROUTES = (
    "ready",
    "waiting",
    "duplicate",
    "rejected",
)
_VIOLATION_COLUMNS = ["row_id", "rule", "column_name"]


def add_constraint_violations(bound: DataFrame, violations: DataFrame) -> DataFrame:
    """Append constraint ``violations`` to each bound row's ``faults``. A row has at most five."""
    sorted_violations = sort_array(
        collect_list(make_violation(col("rule"), col("column_name")))
    )
    violations_by_row = violations.groupBy("row_id").agg(
        sorted_violations.alias("more")
    )
    merged = coalesce(concat("faults", "more"), "faults")
    return (
        bound.join(violations_by_row, "row_id", "left")
        .withColumn("faults", merged)
        .drop("more")
    )


def validate_rows(bound: DataFrame, stored: Portfolio) -> DataFrame:
    """Add a ``verdict`` to each bound row: the first rule it violates, or ``ok``.

    For a duplicate key, phone or email, the stored row takes precedence, followed by the first
    staged row that passes the row-level rules. A foreign key may reference any stored or ``ok``
    row, even a later one, and failures propagate to all dependent rows.
    """
    unique_values = extract_constraint_values(
        bound.where(has_no_violations()), is_unique
    )
    value_owners = (
        union_all(
            [
                unique_values.select(*VALUE_KEY, "row_id"),
                get_stored_unique_values(stored, is_unique),
            ]
        )
        .groupBy(VALUE_KEY)
        .agg(
            count("*").alias("holders"),
            when(every(isnotnull("row_id")), F.min("row_id")).alias("owner"),
        )
    )
    duplicates = skew_join(unique_values, value_owners.where("holders > 1"), VALUE_KEY)
    unique_violations = materialize(
        duplicates.where("NOT row_id <=> owner").select(_VIOLATION_COLUMNS)
    )

    deduplicated_df = bound.where(has_no_violations()).join(
        unique_violations, "row_id", "left_anti"
    )
    candidates = {
        name: cast_to_table_schema(deduplicated_df, table, "faults").select(
            "row_id", table.key, *[field.name for field in table.references], "faults"
        )
        for name, table in TABLES.items()
    }
    foreign_key_violations = [
        invalid_df.select("row_id", inline("faults"))
        for invalid_df in find_invalid_rows(candidates, stored).values()
    ]
    validated_df = add_constraint_violations(
        bound, materialize(union_all([unique_violations, *foreign_key_violations]))
    )
    return validated_df.withColumn("verdict", coalesce(first_violated_rule(), lit(OK)))


def route_rows(bound: DataFrame, stored: Portfolio) -> DataFrame:
    """Add a ``route`` to each bound row by checking it independently against the stored tables.

    A row is ``rejected`` if it violates a row-level rule, ``duplicate`` if its key, phone or email
    is already stored, ``waiting`` if it references another row that is not stored, else ``ready``.
    """
    constraint_values = extract_constraint_values(
        bound.where(has_no_violations())
    ).withColumn("claimed", is_unique_constraint())
    value_usage = constraint_values.groupBy(VALUE_KEY).agg(
        bool_or("claimed").alias("has_claim"),
        bool_or(~col("claimed")).alias("has_need"),
    )
    # A unique constraint fails if the value is already stored; a foreign key fails if it is not.
    blocking_values = (
        with_stored_count(value_usage, stored)
        .where("if(stored_count > 0, has_claim, has_need)")
        .selectExpr(*VALUE_KEY, "stored_count > 0 AS claimed")
    )
    blocked_df = (
        skew_join(constraint_values, blocking_values, [*VALUE_KEY, "claimed"])
        .where("NOT (column_name = 'manager_id' AND value = row_key)")
        .groupBy("row_id")
        .agg(when(bool_or("claimed"), DUPLICATE).otherwise(WAITING).alias("route"))
    )
    default_route = when(has_no_violations(), READY).otherwise(REJECTED)
    return bound.join(materialize(blocked_df), "row_id", "left").withColumn(
        "route", coalesce("route", default_route)
    )
