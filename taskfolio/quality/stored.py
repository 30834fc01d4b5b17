"""Validate already typed tables against every declared rule."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    inline,
    lit,
    map_from_arrays,
    try_element_at,
)

from taskfolio.functions.text import columns_to_string_array
from taskfolio.model import TABLES, Field, Table
from taskfolio.operators.frames import union_all
from taskfolio.operators.joins import flag_matches
from taskfolio.quality import faults
from taskfolio.quality.links import VALUE_KEY, get_stored_unique_values
from taskfolio.quality.offered import get_key_domain, get_constraint_rule
from taskfolio.quality.references import find_invalid_rows
from taskfolio.sources.portfolio import Portfolio
from taskfolio.sources.scratch import materialize_measured


def find_invalid_stored_rows(portfolio: Portfolio) -> dict[str, DataFrame]:
    """Return each table's invalid rows with their ``faults``. The remaining rows are consistent.

    All rows that share a key, phone or email are invalid, since none takes precedence. So is every
    row that depends, directly or transitively, on a missing or invalid row.
    """
    duplicates = (
        get_stored_unique_values(portfolio)
        .groupBy(VALUE_KEY)
        .count()
        .where("count > 1")
    )
    duplicates, metrics = materialize_measured(
        duplicates, domains=collect_set("domain")
    )

    def with_direct_violations(table: Table) -> DataFrame:
        df = portfolio[table.name]
        present_fields = [field for field in table.fields if field.name in df.columns]
        df = df.withColumn("faults", _row_violations(present_fields))
        for field in present_fields:
            domain = get_key_domain(table, field)
            if field.unique and domain in metrics["domains"]:
                duplicate_values = (
                    duplicates.where(col("domain") == domain)
                    .select("value")
                    .toDF(field.name)
                )
                df = flag_matches(df, duplicate_values, "_shared")
                rule = get_constraint_rule(table, field)
                df = faults.add_violation(df, col("_shared"), rule, field.name).drop(
                    "_shared"
                )
        return df

    return find_invalid_rows(
        {name: with_direct_violations(table) for name, table in TABLES.items()}
    )


def find_rule_violations(portfolio: Portfolio) -> DataFrame:
    """Dry-run a load and return each rule violation with its column and value as a string."""

    def explode_violations(table: Table, invalid_df: DataFrame) -> DataFrame:
        column_names = table.export_schema.names
        value_map = map_from_arrays(
            lit(column_names), columns_to_string_array(table.export_schema)
        )
        return invalid_df.select("*", inline("faults")).select(
            lit(table.name).alias("table_name"),
            col(table.key).alias("row_key"),
            "rule",
            "column_name",
            try_element_at(value_map, "column_name").alias("value"),
        )

    return union_all(
        explode_violations(TABLES[name], df)
        for name, df in find_invalid_stored_rows(portfolio).items()
    )


def _row_violations(fields: list[Field]) -> Column:
    checks = [
        (field.name, rule, condition)
        for field in fields
        for rule, condition in _row_rule_conditions(field)
    ]
    violations_sql = ", ".join(
        f"if({condition}, named_struct('rule', '{rule}', 'column_name', '{name}'), NULL)"
        for name, rule, condition in checks
    )
    any_violation_sql = " OR ".join(condition for _, _, condition in checks)
    return expr(
        f"if({any_violation_sql}, array_compact(array({violations_sql})), array())"
    )


def _row_rule_conditions(field: Field) -> Iterator[tuple[str, str]]:
    """Yield each of the field's row-level rules with the SQL predicate that detects a violation."""
    if field.required:
        yield faults.NOT_NULL, f"{field.name} IS NULL"
    if field.max_length:
        yield faults.TYPE, f"length(rtrim({field.name})) > {field.max_length}"
    if field.allowed:
        yield faults.ALLOWED_VALUES, f"{field.name} NOT IN ({', '.join(map(repr, field.allowed))})"
    if field.earliest:
        yield faults.DATE_RANGE, f"{field.name} < DATE '{field.earliest}'"
