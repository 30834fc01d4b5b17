"""Enforce referential integrity by rejecting rows that transitively depend on missing or invalid rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from taskfolio.model import LOAD_ORDER, TABLES, Table
from taskfolio.operators.frames import union_all
from taskfolio.operators.hierarchy import find_roots
from taskfolio.operators.joins import flag_matches, skew_join
from taskfolio.operators.parallel import run_concurrently
from taskfolio.quality.faults import REFERENCE, add_violation, has_no_violations
from taskfolio.sources.portfolio import Portfolio
from taskfolio.sources.scratch import materialize


def find_invalid_rows(
    candidates: Mapping[str, DataFrame], stored: Portfolio | None = None
) -> dict[str, DataFrame]:
    """Return each table's invalid candidates, adding each dangling foreign key to ``faults``.

    A parent exists if it is in ``stored`` or is a candidate that ends up with no violations. Parent
    tables are validated first, so only self-references need traversal. Only invalid rows are
    materialized. A valid candidate's primary key must be unique across all rows.
    """
    valid_keys_by_table: dict[str, DataFrame] = {}
    invalid_by_table: dict[str, DataFrame] = {}

    def validate_table(table: Table) -> None:
        df = checked_df = candidates[table.name]
        for field in table.references:
            if field.parent != table.name:
                checked_df = _check_reference(
                    checked_df, field.name, valid_keys_by_table[field.parent]
                )
        invalid_df = materialize(checked_df.where(~has_no_violations()))
        valid_df = drop_invalid_rows(df, table, invalid_df)
        stored_keys = [stored[table.name].select(table.key)] if stored else []
        for field in table.references:
            if field.parent == table.name:
                keys = union_all([valid_df.select(table.key), *stored_keys])
                keys = _drop_transitive_orphans(valid_df, table.key, field.name, keys)
                checked_df = _check_reference(
                    union_all([invalid_df, valid_df]), field.name, keys
                )
                invalid_df = materialize(checked_df.where(~has_no_violations()))
                valid_df = drop_invalid_rows(df, table, invalid_df)
        valid_keys_by_table[table.name] = union_all(
            [valid_df.select(table.key), *stored_keys]
        )
        invalid_by_table[table.name] = invalid_df

    spark = next(iter(candidates.values())).sparkSession
    for tier in LOAD_ORDER:
        run_concurrently(spark, validate_table, tier)
    return {name: invalid_by_table[name] for name in TABLES}


def drop_invalid_rows(df: DataFrame, table: Table, invalid_df: DataFrame) -> DataFrame:
    """Drop the rows returned by ``find_invalid_rows``, which include all rows with a null key."""
    keyed_df = df.where(isnotnull(table.key))
    return skew_join(keyed_df, invalid_df.select(table.key), table.key, "left_anti")


def _check_reference(
    df: DataFrame, foreign_key: str, parent_keys: DataFrame
) -> DataFrame:
    flagged_df = flag_matches(df, parent_keys.toDF(foreign_key), "_found")
    is_orphan = isnotnull(foreign_key) & ~col("_found")
    return add_violation(flagged_df, is_orphan, REFERENCE, foreign_key).drop("_found")


def _drop_transitive_orphans(
    df: DataFrame, primary_key: str, foreign_key: str, keys: DataFrame
) -> DataFrame:
    """Drop keys whose ``foreign_key`` chain reaches a value not in ``keys``. Cycles are allowed."""
    children = df.where(col(foreign_key) != col(primary_key))
    edges = flag_matches(children, keys.toDF(foreign_key), "_found").select(
        col(primary_key).alias("node"),
        when(col("_found"), col(foreign_key)).alias("parent"),
    )
    return keys.join(
        find_roots(edges).select(col("node").alias(primary_key)),
        primary_key,
        "left_anti",
    )
