"""Unique and foreign key values from all tables, in a common schema so one join checks them all.

A primary key, phone or email must be unique: no other row may hold the value. A foreign key must
match an existing row. In both cases the value is looked up in a ``domain`` such as
``employees.phone``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from taskfolio.model import TABLES, Field, Table
from taskfolio.operators.frames import union_all
from taskfolio.quality.faults import REFERENCE
from taskfolio.quality.offered import (
    FieldFilter,
    bound_cells,
    cells,
    get_key_domain,
    get_constraint_rule,
)
from taskfolio.sources.portfolio import Portfolio
from taskfolio.sources.scratch import materialize

VALUE_KEY = ["domain", "value"]


def is_link(table: Table, field: Field) -> bool:
    """Return whether the field has a primary key, unique or foreign key constraint."""
    return get_constraint_rule(table, field) is not None


def is_key(table: Table, field: Field) -> bool:
    """Return whether the field is the table's primary key."""
    return field.name == table.key


def is_unique(table: Table, field: Field) -> bool:
    """Return whether the field must be unique (primary key, phone or email)."""
    return field.unique


def is_unique_constraint() -> Column:
    """Return whether ``rule`` is a uniqueness constraint rather than a foreign key."""
    return col("rule") != REFERENCE


def unique_fields_for(field_filter: FieldFilter) -> FieldFilter:
    """Build a filter for the unique fields that the selected fields are checked against."""
    domains = {
        get_key_domain(t, f)
        for t in TABLES.values()
        for f in t.fields
        if field_filter(t, f)
    }
    return lambda table, field: field.unique and get_key_domain(table, field) in domains


def extract_constraint_values(
    incoming: DataFrame, field_filter: FieldFilter = is_link
) -> DataFrame:
    """Return the non-null ``cells`` of the selected fields, with their ``rule`` and ``domain``."""
    extract_cells = bound_cells if "values" in incoming.columns else cells
    non_null_cells = (
        extract_cells(incoming, field_filter).where("value IS NOT NULL").drop("omitted")
    )
    return non_null_cells.selectExpr(
        "* EXCEPT (field)", "field.link AS rule", "field.domain"
    )


def get_stored_unique_values(
    portfolio: Portfolio, field_filter: FieldFilter = is_link
) -> DataFrame:
    """Return stored ``(domain, value)`` pairs the selected fields may reference or duplicate."""
    is_lookup_field = unique_fields_for(field_filter)
    return union_all(
        portfolio[table.name].selectExpr(
            f"'{get_key_domain(table, field)}' AS domain", f"{field.name} AS value"
        )
        for table in TABLES.values()
        for field in table.fields
        if is_lookup_field(table, field)
    )


def with_stored_count(values: DataFrame, stored: Portfolio) -> DataFrame:
    """Add ``stored_count``, the number of matching stored rows, to the distinct ``values``.

    The values are materialized first so that Spark knows their size. For small inputs, the stored
    keys are then scanned without being shuffled.
    """
    values = materialize(values)
    stored_matches = get_stored_unique_values(stored).join(
        values, VALUE_KEY, "left_semi"
    )
    counts = stored_matches.groupBy(VALUE_KEY).agg(count("*").alias("stored_count"))
    return values.join(counts, VALUE_KEY, "left").fillna(0, "stored_count")
