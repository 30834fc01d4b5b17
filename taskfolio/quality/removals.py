"""Validate and plan requests to delete a stored row (``new_key`` is null) or change its key.

Requests must preserve referential integrity, and nothing cascades automatically.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, length, lit, when

from taskfolio.model import KEY_LENGTH, TABLES, Table
from taskfolio.operators.frames import union_all
from taskfolio.operators.hierarchy import find_roots
from taskfolio.operators.joins import flag_matches, skew_join
from taskfolio.operators.sieve import bloom_prefilter
from taskfolio.sources.portfolio import Portfolio
from taskfolio.sources.scratch import materialize

DELETED, REKEYED = CARRIED_OUT = ("deleted", "rekeyed")

_ROW_KEY_COLUMNS = ["table_name", "row_key"]


def _get_stored_keys(portfolio: Portfolio, table_names: Iterable[str]) -> DataFrame:
    return union_all(
        portfolio[name].selectExpr(
            f"'{name}' AS table_name", f"{TABLES[name].key} AS row_key"
        )
        for name in table_names
    )


def _count_references(portfolio: Portfolio) -> DataFrame:
    """Count referencing rows and self-references per parent key and foreign key column."""

    def count_by_foreign_key(table: Table, foreign_key: str, parent: str) -> DataFrame:
        is_self_reference = (
            col(foreign_key) == col(table.key) if parent == table.name else lit(False)
        )
        return (
            portfolio[table.name]
            .groupBy(col(foreign_key).alias("row_key"))
            .agg(
                count("*").alias("referrers"), count_if(is_self_reference).alias("own")
            )
            .selectExpr(
                "*",
                f"'{parent}' AS table_name",
                f"'{table.name}' AS child_table",
                f"'{foreign_key}' AS column_name",
            )
        )

    return union_all(
        count_by_foreign_key(t, f.name, f.parent)
        for t in TABLES.values()
        for f in t.references
    )


def _blocking_row_count() -> Column:
    """Count the rows that block a request. A self-reference blocks a re-key but not a delete."""
    return col("referrers") - when(isnull("new_key"), col("own")).otherwise(0)


def removal_blockers(requests: DataFrame, portfolio: Portfolio) -> DataFrame:
    """Count the blocking rows per child table for each request that targets a stored row."""
    parent_tables = dict.fromkeys(
        f.parent for table in TABLES.values() for f in table.references
    )
    reference_counts = _count_references(portfolio).join(
        _get_stored_keys(portfolio, parent_tables), _ROW_KEY_COLUMNS, "left_semi"
    )
    return (
        skew_join(requests, reference_counts, _ROW_KEY_COLUMNS)
        .select(
            "request_id",
            "child_table",
            "column_name",
            _blocking_row_count().alias("child_count"),
        )
        .where("child_count > 0")
    )


def validate_removals(requests: DataFrame, portfolio: Portfolio) -> DataFrame:
    """Validate each request against the current tables and add its ``outcome``.

    In order of precedence: ``unknown`` if the row does not exist; ``repeat`` if an earlier request
    targets it; ``blocked`` if it is still referenced; ``bad_key`` if the new key is too long,
    already exists or was requested earlier; otherwise ``deleted`` or ``rekeyed``.
    """
    request_keys = requests.selectExpr(
        "table_name",
        "stack(2, row_key, request_id, NULL, new_key, NULL, request_id)"
        " AS (row_key, asked, wanted)",
    ).dropna(subset=_ROW_KEY_COLUMNS)
    stored_keys = _get_stored_keys(portfolio, TABLES).withColumn("stored", lit(True))
    key_usage = union_all([stored_keys, _count_references(portfolio)])
    matched_usage = bloom_prefilter(key_usage, request_keys, *_ROW_KEY_COLUMNS).join(
        request_keys.select(_ROW_KEY_COLUMNS).distinct(), _ROW_KEY_COLUMNS
    )
    key_stats = materialize(
        union_all([request_keys, matched_usage])
        .groupBy(_ROW_KEY_COLUMNS)
        .agg(
            (count("stored") > 0).alias("stored"),
            F.sum("referrers").alias("referrers"),
            F.sum("own").alias("own"),
            F.min("asked").alias("first_asked"),
            F.min("wanted").alias("first_wanted"),
        )
    )
    new_key_stats = key_stats.selectExpr(
        "table_name", "row_key AS new_key", "stored AS taken", "first_wanted"
    )
    enriched_df = skew_join(
        requests, key_stats.drop("first_wanted"), _ROW_KEY_COLUMNS, "left"
    )
    enriched_df = skew_join(
        enriched_df, new_key_stats, ["table_name", "new_key"], "left"
    )

    request_id = col("request_id")
    is_too_long = length("new_key") > KEY_LENGTH
    is_invalid_key = is_too_long | col("taken") | (col("first_wanted") < request_id)
    outcome = (
        when(~col("stored").eqNullSafe(True), "unknown")
        .when(col("first_asked") < request_id, "repeat")
        .when(_blocking_row_count() > 0, "blocked")
        .when(isnull("new_key"), DELETED)
        .when(is_invalid_key, "bad_key")
        .otherwise(REKEYED)
    )
    return enriched_df.select(*requests.columns, outcome.alias("outcome"))


def plan_reassignments(requests: DataFrame, employees: DataFrame) -> DataFrame:
    """Find a new manager for each retained employee whose manager has a delete request.

    ``new_manager_id`` is the nearest retained ancestor in the reporting hierarchy. It is null if
    there is none, or if the reporting chain only cycles back to the employee.
    """
    deletes = requests.where("table_name = 'employees' AND new_key IS NULL")
    deleted_ids = deletes.selectExpr("row_key AS employee_id").distinct()
    flagged_df = flag_matches(
        employees.select("employee_id", "manager_id"), deleted_ids, "leaves"
    )
    deleted_nodes = flagged_df.where("leaves").selectExpr(
        "employee_id AS node", "manager_id AS parent"
    )
    retained_df = flagged_df.where("NOT leaves").drop("leaves")

    parent_nodes = deleted_nodes.selectExpr("parent AS node").distinct()
    retained_managers = parent_nodes.join(
        retained_df.selectExpr("employee_id AS node"), "node"
    )
    edges = union_all([deleted_nodes.where("parent IS NOT NULL"), retained_managers])
    replacements = deleted_nodes.join(find_roots(edges), "node", "left")
    orphans = skew_join(
        retained_df, replacements.withColumnRenamed("node", "manager_id"), "manager_id"
    )
    return orphans.selectExpr(
        *retained_df.columns, "nullif(root, employee_id) AS new_manager_id"
    )


def plan_cascade_deletes(requests: DataFrame, portfolio: Portfolio) -> DataFrame:
    """Return every row that would be removed if the requested deletes cascaded.

    ``distance`` is the minimum number of foreign key hops to a row with a delete request.
    """
    deletes = requests.where("new_key IS NULL")
    affected_by_table: dict[str, DataFrame] = {}
    for name, table in TABLES.items():
        delete_keys = (
            deletes.where(col("table_name") == name).select("row_key").distinct()
        )
        affected_by_table[name] = _find_affected_rows(
            portfolio[name], table, delete_keys, affected_by_table
        )
    return union_all(
        df.select(lit(name).alias("table_name"), "*")
        for name, df in affected_by_table.items()
    )


def _find_affected_rows(
    stored_df: DataFrame,
    table: Table,
    delete_keys: DataFrame,
    affected_by_table: dict[str, DataFrame],
) -> DataFrame:
    df = stored_df.withColumnRenamed(table.key, "row_key")
    seed_df = df.join(delete_keys, "row_key", "left_semi").selectExpr(
        "row_key", "0 AS distance"
    )

    def find_children(foreign_key: str, parent_df: DataFrame) -> DataFrame:
        child_df = skew_join(df, parent_df.toDF(foreign_key, "distance"), foreign_key)
        return child_df.selectExpr("row_key", "distance + 1 AS distance")

    parents_by_table = {**affected_by_table, table.name: seed_df}
    paths = [
        seed_df,
        *[find_children(f.name, parents_by_table[f.parent]) for f in table.references],
    ]
    affected_df = (
        union_all(paths).groupBy("row_key").agg(F.min("distance").alias("distance"))
    )
    for field in table.references:
        if field.parent == table.name:
            affected_df = _with_descendants(df, field.name, materialize(affected_df))
    return affected_df


def _with_descendants(
    df: DataFrame, foreign_key: str, affected_df: DataFrame
) -> DataFrame:
    """Propagate distances to descendants through a self-referencing foreign key.

    Distances in ``affected_df`` are final: none exceeds 2, and every path of length 1 has been
    considered. Other rows therefore derive their distance from their nearest affected ancestor.
    """
    edges = (
        df.join(affected_df, "row_key", "left")
        .where(f"distance IS NOT NULL OR {foreign_key} != row_key")
        .selectExpr(
            "row_key AS node", f"if(distance IS NULL, {foreign_key}, NULL) AS parent"
        )
    )
    return skew_join(
        find_roots(edges), affected_df.toDF("root", "distance"), "root"
    ).selectExpr("node AS row_key", "distance + depth AS distance")
