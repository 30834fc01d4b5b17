"""Ingest incoming rows with batch-level or row-level validation, or stage them as typed tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    get,
    inline_outer,
    lit,
    to_json,
    when,
    xxhash64,
)

from taskfolio.jobs.writing import insert_rows
from taskfolio.model import FEED_SCHEMAS, TABLES
from taskfolio.operators.frames import ensure_min_partitions
from taskfolio.operators.joins import flag_matches
from taskfolio.quality.batches import validate_batches
from taskfolio.quality.faults import first_violated_rule, has_no_violations
from taskfolio.quality.offered import (
    to_staged_rows,
    bind_to_schema,
    cast_to_table_schema,
)
from taskfolio.quality.rows import OK, validate_rows
from taskfolio.sources.portfolio import Portfolio
from taskfolio.sources.scratch import materialize, materialize_measured
from taskfolio.sources.table_folder import PendingVersion, TableFolder

BATCH_LOG = "batch_log"
BATCH_ROWS = "batch_rows"
REJECTED_BATCHES = "rejected_batches"
LATE_ROWS = "late_rows"
TYPED_PREFIX = "typed_"
ROW_LOG = "row_log"
QUARANTINE = "quarantined_rows"

_INSERT_FEED_COLUMNS = FEED_SCHEMAS["insert_rows"].names


def append_batches(offered: DataFrame, tables: TableFolder) -> None:
    """Append each batch whose rows all pass validation, in ``batch_id`` order.

    Rows of the other batches are written to ``REJECTED_BATCHES`` with their violations. Each batch
    is processed once and its outcome recorded in ``BATCH_LOG``. Rows already in ``BATCH_ROWS`` are
    skipped, and late-arriving rows for a processed batch are written to ``LATE_ROWS``.
    """
    _append_batches(offered, tables, identity=col("row_id"), prefix="")


def append_typed_rows(
    typed_rows: DataFrame,
    table: str,
    tables: TableFolder,
    load: str,
    batch_by: str | None = None,
) -> None:
    """Append typed rows to a table, as a single batch or one batch per ``batch_by`` value.

    Columns are matched by name and all validation rules apply. Typed values are stored unchanged,
    and strings are parsed as in the insert feed. ``load`` is the idempotency key, so a rerun appends
    no duplicates. Log tables are the same as for ``append_batches``, prefixed with ``TYPED_PREFIX``.
    """
    batch_cols = [col(batch_by).cast("string")] if batch_by else []
    offered = to_staged_rows(
        typed_rows, table, to_json(array(lit(load), lit(table), *batch_cols))
    )
    _append_batches(
        offered, tables, identity=xxhash64(to_json("literals")), prefix=TYPED_PREFIX
    )


def _append_batches(
    offered: DataFrame, tables: TableFolder, identity: Column, prefix: str
) -> None:
    """Append valid batches. ``identity`` is a row's key within its batch, stable across runs."""
    offered = offered.withColumn("identity", identity)
    join_keys = ["batch_id", "identity"]
    is_rerun = prefix + BATCH_LOG in tables
    with tables.new_version() as version:
        if is_rerun:
            processed_rows_df = tables.read(
                prefix + BATCH_ROWS, or_empty=offered.select(join_keys).schema
            )
            processed_batches_df = tables.read(prefix + BATCH_LOG).select("batch_id")
            offered, metrics = materialize_measured(
                flag_matches(
                    offered.join(processed_rows_df, join_keys, "left_anti"),
                    processed_batches_df,
                    "is_late",
                ),
                rows=count("*"),
                late=count_if("is_late"),
            )
            if not metrics["rows"]:
                return
            if metrics["late"]:
                reason = lit("its batch was already decided").alias("reason")
                late_df = offered.where("is_late").select(*_INSERT_FEED_COLUMNS, reason)
                version.append(prefix + LATE_ROWS, late_df)
        version.append(prefix + BATCH_ROWS, offered.select(join_keys))

        bound_df, names = _bind_incoming_rows(
            offered.where("NOT is_late") if is_rerun else offered
        )
        outcomes_df, accepted_df, rejected_df = validate_batches(
            bound_df, Portfolio(tables.read)
        )
        version.append(prefix + BATCH_LOG, outcomes_df)
        version.append(
            prefix + REJECTED_BATCHES,
            rejected_df.select(*_INSERT_FEED_COLUMNS, "faults"),
        )
        _insert_valid_rows(accepted_df, names, tables, version)


def explode_rejected_violations(rejected_df: DataFrame) -> DataFrame:
    """Explode ``REJECTED_BATCHES`` into one row per violated rule and column, with the raw value.

    A row rejected only because of other rows in its batch is reported with the rule ``batch``.
    """
    exploded_df = rejected_df.select("*", inline_outer("faults"))
    column_position = array_position("column_names", col("column_name")).cast("int")
    return exploded_df.select(
        "batch_id",
        "row_id",
        "table_name",
        coalesce("rule", lit("batch")).alias("rule"),
        coalesce("column_name", lit("")).alias("column_name"),
        get("literals", column_position - 1).alias("value"),
    )


def load_rows(offered: DataFrame, tables: TableFolder) -> None:
    """Append valid rows and write invalid rows unchanged to ``QUARANTINE``.

    Each row's validation result is recorded in ``ROW_LOG``. Rows already logged are skipped.
    """
    if ROW_LOG in tables:
        offered = offered.join(tables.read(ROW_LOG), "row_id", "left_anti")
    with tables.new_version() as version:
        bound_df, names = _bind_incoming_rows(offered)
        if ROW_LOG in tables and bound_df.isEmpty():
            return
        validated_df = validate_rows(bound_df, Portfolio(tables.read))
        is_valid = col("verdict") == OK
        version.append(ROW_LOG, validated_df.select("row_id", "table_name", "verdict"))
        rejected_df = validated_df.where(~is_valid)
        version.append(
            QUARANTINE, rejected_df.select(*_INSERT_FEED_COLUMNS, "verdict", "faults")
        )
        _insert_valid_rows(validated_df.where(is_valid), names, tables, version)


def stage_typed_rows(
    offered: DataFrame, target: TableFolder, names: Iterable[str] = TABLES
) -> None:
    """Cast incoming rows to their schemas and stage them per table, without cross-row checks.

    Rows that fail row-level validation are written unchanged to ``QUARANTINE``. A table with a
    column default also gets a ``defaulted`` flag, which is true where that column was omitted. If
    ``names`` selects a subset of the tables, rows for any other table are ignored.
    """
    tables = [TABLES[name] for name in names]
    if len(tables) < len(TABLES):
        offered = offered.where(
            col("table_name").isin([table.name for table in tables])
        )
    with target.new_version() as version:
        bound_df = materialize(bind_to_schema(offered))
        for table in tables:
            defaulted_flags = [
                (~array_contains("column_names", field.name)).alias("defaulted")
                for field in table.fields
                if field.default is not None
            ]
            version.replace(
                table.name,
                cast_to_table_schema(
                    bound_df.where(has_no_violations()), table, *defaulted_flags
                ),
            )
        rejected_df = bound_df.where(~has_no_violations()).withColumn(
            "verdict", first_violated_rule()
        )
        version.replace(
            QUARANTINE, rejected_df.select(*offered.columns, "verdict", "faults")
        )


def _bind_incoming_rows(offered: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the schema-bound, materialized rows and the names of the known tables they target."""
    known_table_name = when(col("table_name").isin(*TABLES), col("table_name"))
    bound_df, metrics = materialize_measured(
        bind_to_schema(ensure_min_partitions(offered)),
        names=collect_set(known_table_name),
    )
    return bound_df, list(metrics["names"])


def _insert_valid_rows(
    valid_df: DataFrame, names: list[str], tables: TableFolder, version: PendingVersion
) -> None:
    rows_by_table = {
        name: cast_to_table_schema(valid_df, TABLES[name]).drop("row_id")
        for name in names
    }
    insert_rows(tables, version, rows_by_table)
