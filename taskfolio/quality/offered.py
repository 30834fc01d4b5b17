"""Parse and validate *staged rows*: rows of multi-row inserts, given as column names and literals.

Field metadata is embedded in the query plan as a single literal, and the same expressions validate
any field of any row. Rows for all seven tables are therefore validated in one scan with no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    from_json,
    get,
    isnotnull,
    left,
    length,
    lit,
    localtimestamp,
    map_from_arrays,
    monotonically_increasing_id,
    octet_length,
    rtrim,
    transform,
    try_element_at,
    when,
    zip_with,
)
from pyspark.sql.types import DataType

from taskfolio.model import DATE, MONEY, PERCENT, TABLES, TEXT, TIME, Field, Table
from taskfolio.plans.derived import with_age
from taskfolio.quality import faults
from taskfolio.sources.scratch import materialize

FieldFilter = Callable[[Table, Field], bool]

# Accepted formats for dates, timestamps and decimals. Spark's own casts are far more lenient.
_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
_DECIMAL_PATTERN = r"\A-?\d+(\.\d+)?\z"

_FIELD_SCHEMA = (
    "struct<name string, type string, max_length int, required boolean, allowed array<string>,"
    " earliest string, default string, link string, domain string, place int>"
)


def get_key_domain(table: Table, field: Field) -> str:
    """Return the unique ``table.column`` used to look up a key, phone, email or foreign key."""
    if field.parent:
        return f"{field.parent}.{TABLES[field.parent].key}"
    return f"{table.name}.{field.name}"


def get_constraint_rule(table: Table, field: Field) -> str | None:
    """Return the field's primary key, unique or foreign key rule, if any."""
    if field.unique:
        return faults.PRIMARY_KEY if field.name == table.key else faults.UNIQUE
    return faults.REFERENCE if field.parent else None


def _lookup_by_table(get_value: Callable[[Table], object], value_type: str) -> Column:
    """Look up a per-table constant by the row's ``table_name``; null for an unknown table."""
    lookup_json = json.dumps({name: get_value(table) for name, table in TABLES.items()})
    return try_element_at(
        from_json(lit(lookup_json), f"map<string, {value_type}>"), "table_name"
    )


def _field_metadata(wanted: FieldFilter) -> Column:
    def describe_fields(table: Table) -> list[dict]:
        return [
            {
                **vars(field),
                "type": field.type.simpleString(),
                "link": get_constraint_rule(table, field),
                "domain": get_key_domain(table, field),
                "place": index,
            }
            for index, field in enumerate(table.writable)
            if wanted(table, field)
        ]

    return _lookup_by_table(describe_fields, f"array<{_FIELD_SCHEMA}>")


def is_well_formed() -> Column:
    """Check that the table is known and the literals map one-to-one to declared column names."""
    known_columns = array_intersect(
        "column_names", _lookup_by_table(lambda t: t.columns, "array<string>")
    )
    column_count = array_size("column_names")
    counts_match = (array_size("literals") == column_count) & (
        array_size(known_columns) == column_count
    )
    return counts_match.eqNullSafe(True)


def _field_value(field: Column, literal_map: Column | None = None) -> Column:
    """Return the field's literal, or its default if omitted, trimming spaces past its max length.

    Inside a higher-order function, pass ``literal_map``: ``array_position`` is very slow there.
    """
    name, default = field["name"], field["default"]
    if literal_map is None:
        raw_value = get(
            "literals", array_position("column_names", name).cast("int") - 1
        )
    else:
        raw_value = try_element_at(literal_map, name)
    use_default = default.isNotNull() & ~array_contains("column_names", name)
    literal = when(use_default, default).otherwise(raw_value)
    max_length = field["max_length"]
    is_padded = (octet_length(literal) > max_length) & (
        length(rtrim(literal)) <= max_length
    )
    return when(is_padded, left(literal, max_length)).otherwise(literal)


def row_key() -> Column:
    """Return the primary key value of a well-formed staged row."""
    return _field_value(
        get(_field_metadata(lambda table, field: field.name == table.key), 0)
    )


def type_violation_reason(
    field: Column, value: Column, was_typed: Column | bool = False
) -> Column:
    """Return why a non-null value violates its type: ``too_long``, ``unreadable`` or ``overflow``.

    Format checks are skipped for values that came from a typed column (``was_typed``).
    """

    def has_type(data_type: DataType) -> Column:
        return field["type"] == data_type.simpleString()

    def get_parse_error(pattern: str, data_type: DataType, cast_error: str) -> Column:
        cast_failed = value.try_cast(data_type).isNull()
        has_valid_format = lit(was_typed) | value.rlike(pattern)
        return when(~has_valid_format, "unreadable").when(cast_failed, cast_error)

    return (
        when(has_type(TEXT), when(length(value) > field["max_length"], "too_long"))
        .when(has_type(DATE), get_parse_error(_DATE_PATTERN, DATE, "unreadable"))
        .when(has_type(TIME), get_parse_error(_TIMESTAMP_PATTERN, TIME, "unreadable"))
        .when(has_type(MONEY), get_parse_error(_DECIMAL_PATTERN, MONEY, "overflow"))
        .when(has_type(PERCENT), get_parse_error(_DECIMAL_PATTERN, PERCENT, "overflow"))
    )


def is_disallowed(field: Column, value: Column) -> Column:
    """Check whether the value is outside the field's allowed values, if it declares any."""
    return ~array_contains(field["allowed"], value)


def is_too_early(field: Column, value: Column) -> Column:
    """Check whether a valid date is before the field's earliest allowed date."""
    return field["earliest"].cast(DATE) > value.try_cast(DATE)


def first_violated_row_rule(
    field: Column, value: Column, was_typed: Column | bool = False
) -> Column:
    """Return the first row-level rule that the value violates, or null."""
    return (
        when(value.isNull(), when(field["required"], faults.NOT_NULL))
        .when(type_violation_reason(field, value, was_typed).isNotNull(), faults.TYPE)
        .when(is_disallowed(field, value), faults.ALLOWED_VALUES)
        .when(is_too_early(field, value), faults.DATE_RANGE)
    )


def stage_batch(
    df: DataFrame, table_name: str, batch_id: int, first_row_id: int
) -> DataFrame:
    """Stage a typed or all-string (e.g. CSV) DataFrame as one batch with the current timestamp.

    Rows get unique, non-consecutive ids from ``first_row_id`` up. Loads skip batches and rows they
    have already processed, so choose ids above all earlier ones. The result is materialized
    eagerly so that a task retry cannot assign different ids.
    """
    return materialize(
        to_staged_rows(df, table_name, lit(batch_id).cast("long"), first_row_id)
    )


def to_staged_rows(
    df: DataFrame, table_name: str, batch_id: Column, first_row_id: int = 0
) -> DataFrame:
    """Convert ``df`` to staged rows. Row ids are non-deterministic until the result is written.

    Spark casts typed values to strings losslessly. Their columns are listed in ``typed_columns``,
    so the values are cast back unchanged and bypass the format checks for string input.
    """
    literals = [df[index].cast("string") for index in range(len(df.columns))]
    typed_columns = [field.name for field in df.schema if field.dataType != TEXT]
    return df.select(
        (monotonically_increasing_id() + first_row_id).alias("row_id"),
        batch_id.alias("batch_id"),
        lit(table_name).alias("table_name"),
        lit(df.columns).alias("column_names"),
        array(literals).alias("literals"),
        localtimestamp().alias("sent_at"),
        lit(typed_columns).cast("array<string>").alias("typed_columns"),
    )


def cells(offered: DataFrame, wanted: FieldFilter, *extra: str) -> DataFrame:
    """Explode each well-formed staged row into one row per table field selected by ``wanted``.

    The result has ``row_id``, ``batch_id``, ``table_name``, ``row_key``, the ``field`` metadata,
    ``column_name``, the ``value`` as a string, an ``omitted`` flag and the ``extra`` columns.
    """
    field = col("field")
    # Explode a one-element array so the optimizer does not inline the expression into each check.
    return (
        offered.where(is_well_formed())
        .withColumn("field", explode(_field_metadata(wanted)))
        .withColumn("value", explode(array(_field_value(field))))
        .select(
            "row_id",
            "batch_id",
            "table_name",
            row_key().alias("row_key"),
            "field",
            field["name"].alias("column_name"),
            "value",
            (~array_contains("column_names", field["name"])).alias("omitted"),
            *extra,
        )
    )


def bind_to_schema(offered: DataFrame) -> DataFrame:
    """Add each staged row's ``values`` in schema order and its row-level violations (``faults``)."""
    fields = _field_metadata(lambda table, field: True)
    literal_map = when(is_well_formed(), map_from_arrays("column_names", "literals"))
    values = transform(fields, lambda field: _field_value(field, col("given")))

    def validate_field(field: Column, value: Column) -> Column:
        has_typed_columns = "typed_columns" in offered.columns
        was_typed = has_typed_columns and array_contains(
            "typed_columns", field["name"]
        ).eqNullSafe(True)
        return faults.make_violation(
            first_violated_row_rule(field, value, was_typed), field["name"]
        )

    violations = F.filter(
        zip_with(fields, "values", validate_field), lambda v: v["rule"].isNotNull()
    )
    bound = (
        offered.withColumn("given", literal_map)
        .withColumn("values", when(isnotnull("given"), values))
        .withColumn(
            "faults",
            coalesce(violations, array(faults.make_violation(faults.SHAPE, None))),
        )
        .drop("given")
    )
    # Only enum fields can violate two row-level rules: a value that is too long is also disallowed.
    for name in sorted(
        {f.name for table in TABLES.values() for f in table.fields if f.allowed}
    ):
        is_too_long = array_contains("faults", faults.make_violation(faults.TYPE, name))
        bound = faults.add_violation(bound, is_too_long, faults.ALLOWED_VALUES, name)
    return bound


def bound_cells(bound: DataFrame, wanted: FieldFilter) -> DataFrame:
    """Explode the output of ``bind_to_schema`` like ``cells``, without the ``omitted`` column."""
    return bound.withColumn("field", explode(_field_metadata(wanted))).selectExpr(
        "row_id",
        "batch_id",
        "table_name",
        "get(values, 0) AS row_key",
        "field",
        "field.name AS column_name",
        "get(values, field.place) AS value",
    )


def cast_to_table_schema(
    bound: DataFrame, table: Table, *extra: Column | str
) -> DataFrame:
    """Cast the bound rows for ``table`` to its schema. They must satisfy the row-level rules.

    ``row_id`` comes first and ``extra`` last. ``age``, where present, is as of the ``sent_at`` date.
    """
    cast_exprs = [
        f"try_cast(get(values, {index}) AS {field.type.simpleString()}) AS {field.name}"
        for index, field in enumerate(table.writable)
    ]
    df = bound.where(col("table_name") == table.name).selectExpr("*", *cast_exprs)
    if "age" in table.columns:
        df = with_age(df, col("sent_at").cast("date"))
    return df.select("row_id", *table.columns, *extra)
