"""One report per declared constraint, listing every violation in the incoming rows.

The checks are independent: a row is reported by every check it fails, regardless of its other
violations. Malformed rows are excluded because their values cannot be mapped to columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull

from taskfolio.operators.frames import union_all
from taskfolio.operators.joins import skew_join
from taskfolio.quality.links import (
    VALUE_KEY,
    unique_fields_for,
    is_key,
    extract_constraint_values,
    get_stored_unique_values,
)
from taskfolio.quality.offered import (
    FieldFilter,
    cells,
    is_disallowed,
    is_too_early,
    type_violation_reason,
)
from taskfolio.sources.portfolio import Portfolio

_ROW_COLUMNS = ("row_id", "table_name", "row_key")
_CELL_COLUMNS = (*_ROW_COLUMNS, "column_name", "value")


def find_missing_values(incoming: DataFrame) -> DataFrame:
    """Find required values that are null, or omitted with no default. Empty strings pass."""
    required_cells = cells(incoming, lambda table, field: field.required)
    return required_cells.where("value IS NULL").select(
        *_ROW_COLUMNS, "column_name", "omitted"
    )


def find_type_violations(incoming: DataFrame) -> DataFrame:
    """Find values that are too long, unparseable or out of range for their declared type."""
    non_null_cells = cells(incoming, lambda table, field: True).where(
        "value IS NOT NULL"
    )
    reason = type_violation_reason(col("field"), col("value"))
    return non_null_cells.select(*_CELL_COLUMNS, reason.alias("problem")).where(
        "problem IS NOT NULL"
    )


def find_disallowed_values(incoming: DataFrame) -> DataFrame:
    """Find values that do not exactly match one of their column's allowed values."""
    enum_cells = cells(incoming, lambda table, field: field.allowed is not None)
    return enum_cells.where(is_disallowed(col("field"), col("value"))).select(
        *_CELL_COLUMNS
    )


def find_early_dates(incoming: DataFrame) -> DataFrame:
    """Find valid dates that precede their column's earliest allowed date."""
    field, value = col("field"), col("value")
    date_cells = cells(incoming, lambda table, field: field.earliest is not None)
    return date_cells.where(
        is_too_early(field, value) & type_violation_reason(field, value).isNull()
    ).select(*_CELL_COLUMNS)


def _find_duplicate_values(
    incoming: DataFrame, portfolio: Portfolio, field_filter: FieldFilter
) -> DataFrame:
    """Find incoming values that violate uniqueness, with ``offered_count`` and ``holder_count``."""
    incoming_values = extract_constraint_values(incoming, field_filter)
    duplicates = (
        union_all(
            [
                incoming_values.select(*VALUE_KEY, "row_id"),
                get_stored_unique_values(portfolio, field_filter),
            ]
        )
        .groupBy(VALUE_KEY)
        .agg(count("row_id").alias("offered_count"), count("*").alias("holder_count"))
        .where("offered_count > 0 AND holder_count > 1")
    )
    return skew_join(incoming_values, duplicates, VALUE_KEY)


def find_primary_key_conflicts(incoming: DataFrame, portfolio: Portfolio) -> DataFrame:
    """Find incoming rows whose primary key is already stored or is duplicated in the input."""
    return _find_duplicate_values(incoming, portfolio, is_key).selectExpr(
        *_ROW_COLUMNS, "holder_count > offered_count AS is_stored", "offered_count"
    )


def find_contact_conflicts(incoming: DataFrame, portfolio: Portfolio) -> DataFrame:
    """Find incoming phones and emails used by another stored or incoming row of the same table."""
    conflicts = _find_duplicate_values(
        incoming, portfolio, lambda t, f: f.unique and not is_key(t, f)
    )
    return conflicts.select(*_CELL_COLUMNS, "holder_count")


def _find_unresolved_references(
    incoming: DataFrame, portfolio: Portfolio, field_filter: FieldFilter
) -> DataFrame:
    """Find foreign keys whose parent is neither stored nor in the same or an earlier batch."""
    incoming_keys = extract_constraint_values(
        incoming, unique_fields_for(field_filter)
    ).select(*VALUE_KEY, "batch_id")
    parent_keys = (
        union_all([incoming_keys, get_stored_unique_values(portfolio, field_filter)])
        .groupBy(VALUE_KEY)
        .agg(
            bool_or(isnull("batch_id")).alias("is_stored"),
            F.min("batch_id").alias("since"),
        )
    )
    references = skew_join(
        extract_constraint_values(incoming, field_filter),
        parent_keys,
        VALUE_KEY,
        "left",
    )
    return references.where("(is_stored OR since <= batch_id) IS NOT TRUE")


def find_missing_parents(incoming: DataFrame, portfolio: Portfolio) -> DataFrame:
    """Find cross-table foreign keys whose parent row does not exist yet."""
    unresolved = _find_unresolved_references(
        incoming, portfolio, lambda t, f: f.parent not in (None, t.name)
    )
    return unresolved.select(*_CELL_COLUMNS)


def find_missing_managers(incoming: DataFrame, portfolio: Portfolio) -> DataFrame:
    """Find employees whose manager does not exist yet.

    A manager who appears later in the same batch counts as existing.
    """
    return _find_unresolved_references(
        incoming, portfolio, lambda t, f: f.parent == t.name
    ).selectExpr("row_id", "batch_id", "row_key AS employee_id", "value AS manager_id")
