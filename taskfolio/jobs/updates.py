"""Jobs that apply change logs, updates and removal requests to the tables in a table folder.

Each job writes only the changed rows and marks removed rows as deleted.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    map_contains_key,
    map_from_entries,
    struct,
    when,
)

from taskfolio.functions.tasks import is_delete
from taskfolio.jobs.writing import upsert_and_delete_rows
from taskfolio.model import PERSON_TABLES, TABLES, TASKS, Table
from taskfolio.operators.sieve import bloom_prefilter
from taskfolio.plans.changes import get_latest_changes
from taskfolio.plans.derived import age_on, with_age
from taskfolio.plans.people import PERSON_KEY, get_latest_updates, apply_person_updates
from taskfolio.quality.removals import CARRIED_OUT, validate_removals
from taskfolio.quality.rows import OK
from taskfolio.quality.updates import TARGET, is_settable, validate_updates
from taskfolio.sources.portfolio import Portfolio
from taskfolio.sources.scratch import materialize, materialize_measured
from taskfolio.sources.table_folder import PendingVersion, TableFolder

TASK_LOG = "task_log"
PERSON_LOG = "person_log"
UPDATE_LOG = "update_log"
REFUSED_UPDATES = "refused_updates"
REQUEST_LOG = "request_log"
REFUSED_REQUESTS = "refused_requests"


def merge_task_changes(changes: DataFrame, tables: TableFolder) -> None:
    """Merge a change log into the tasks table and refresh the progress of affected projects.

    ``TASK_LOG`` stores the ``last_seq`` of every changed task, including deleted ones. Changes that
    are not newer are ignored, so logs may overlap, arrive out of order or be replayed. The progress
    refresh is skipped if the folder contains only tasks.
    """
    with tables.new_version() as version:
        write_task_changes(changes, tables, version)


def write_task_changes(
    changes: DataFrame, tables: TableFolder, version: PendingVersion
) -> None:
    """Like ``merge_task_changes``, but write to a pending version that the caller publishes."""
    latest_changes = get_latest_changes(changes)
    if TASK_LOG in tables:
        latest_changes = materialize(latest_changes)
        applied = tables.read(TASK_LOG).join(latest_changes, "task_id", "left_semi")
        latest_changes = latest_changes.join(applied, "task_id", "left").where(
            "last_seq IS NULL OR seq > last_seq"
        )
    latest_changes, metrics = materialize_measured(latest_changes, rows=count("*"))
    if TASK_LOG in tables and not metrics["rows"]:
        return
    version.upsert(
        TASK_LOG, latest_changes.selectExpr("task_id", "seq AS last_seq"), ["task_id"]
    )
    upserts = latest_changes.where(~is_delete()).select(TASKS.columns)
    upsert_and_delete_rows(
        tables,
        version,
        {"tasks": upserts},
        {"tasks": latest_changes.where(is_delete())},
    )


def merge_person_changes(changes: DataFrame, tables: TableFolder) -> None:
    """Merge birthday and job changes into the customers and employees tables.

    For each changed person, ``PERSON_LOG`` stores the ``seq`` that last set each column and the
    ``age_date`` of their age. Values that are not newer are ignored, so logs may overlap or be
    replayed.
    """
    with tables.new_version() as version:
        applied = tables.read(PERSON_LOG) if PERSON_LOG in tables else None
        updates, metrics = materialize_measured(
            get_latest_updates(changes, applied), rows=count("*")
        )
        if PERSON_LOG in tables and not metrics["rows"]:
            return
        version.upsert(PERSON_LOG, updates.drop("new_birthday", "new_job"), PERSON_KEY)
        upserts = {
            t.name: apply_person_updates(tables.read(t.name), t, updates)
            for t in PERSON_TABLES
        }
        upsert_and_delete_rows(tables, version, upserts)


def update_rows(updates: DataFrame, tables: TableFolder) -> None:
    """Apply partial updates in ``row_id`` order, rejecting those that fail validation.

    An update has the same format as a row submitted for insert: its primary key identifies the
    target, and omitted columns keep their values. Setting a birthday recomputes the age as of the
    day the update was sent. ``UPDATE_LOG`` records every verdict, and updates that are already
    logged are skipped. Updates that are not ``ok`` are also written to ``REFUSED_UPDATES``.
    """
    if UPDATE_LOG in tables:
        updates = updates.join(tables.read(UPDATE_LOG), "row_id", "left_anti")
        if updates.isEmpty():
            return
    is_valid = col("verdict") == OK
    with tables.new_version() as version:
        validated, column_writes = validate_updates(updates, Portfolio(tables.read))
        validated, metrics = materialize_measured(
            validated, changed_tables=collect_set(when(is_valid, col("table_name")))
        )
        version.append(
            UPDATE_LOG,
            validated.select("row_id", *TARGET, "verdict", "changed_columns"),
        )
        version.append(
            REFUSED_UPDATES, validated.where(~is_valid).drop("changed_columns")
        )

        latest_writes = column_writes.where("is_last").withColumn(
            "last", struct("value", "day")
        )
        new_values = map_from_entries(
            collect_list(struct("column_name", "last"))
        ).alias("new")
        updates_by_row = materialize(latest_writes.groupBy(TARGET).agg(new_values))
        upserts = {
            name: _apply_column_updates(tables.read(name), TABLES[name], updates_by_row)
            for name in metrics["changed_tables"]
        }
        upsert_and_delete_rows(tables, version, upserts)


def _apply_column_updates(
    rows: DataFrame, table: Table, updates_by_row: DataFrame
) -> DataFrame:
    """Apply each map of ``new`` values to its row in ``table`` and return only the updated rows."""
    table_updates = updates_by_row.where(
        col("table_name") == table.name
    ).withColumnRenamed("row_key", table.key)
    new_values = col("new")

    def value_if_updated(name: str, value: Column, fallback_col: str) -> Column:
        return when(map_contains_key(new_values, name), value).otherwise(
            col(fallback_col)
        )

    assignments = {
        field.name: value_if_updated(
            field.name, new_values[field.name]["value"].cast(field.type), field.name
        )
        for field in table.fields
        if is_settable(table, field)
    }
    updated = (
        bloom_prefilter(rows, table_updates, table.key)
        .join(table_updates, table.key)
        .withColumns(assignments)
    )
    if table in PERSON_TABLES:
        age = value_if_updated(
            "birthday", age_on(new_values["birthday"]["day"]), fallback_col="age"
        )
        updated = updated.withColumn("age", age)
    return updated.select(rows.columns)


def refresh_ages(tables: TableFolder, as_of: date | None = None) -> None:
    """Recompute all ages as of ``as_of`` (default: today), since stored ages go stale."""
    with tables.new_version() as version:
        for table in PERSON_TABLES:
            version.replace(table.name, with_age(tables.read(table.name), as_of))


def apply_removals(requests: DataFrame, tables: TableFolder) -> None:
    """Apply the delete and re-key requests that preserve referential integrity.

    Rejected requests are written to ``REFUSED_REQUESTS``. ``REQUEST_LOG`` records every outcome, and
    requests that are already logged are skipped. Progress is refreshed for projects that lose a task.
    """
    if REQUEST_LOG in tables:
        requests = requests.join(tables.read(REQUEST_LOG), "request_id", "left_anti")
    is_accepted = col("outcome").isin(*CARRIED_OUT)
    with tables.new_version() as version:
        validated, metrics = materialize_measured(
            validate_removals(requests, Portfolio(tables.read)),
            changed_tables=collect_set(when(is_accepted, col("table_name"))),
        )
        version.append(REQUEST_LOG, validated.select("request_id", "outcome"))
        version.append(REFUSED_REQUESTS, validated.where(~is_accepted))
        rekeyed, removed = {}, {}
        for name in metrics["changed_tables"]:
            rows, key = tables.read(name), TABLES[name].key
            accepted_requests = validated.where(
                is_accepted & (col("table_name") == name)
            )
            removed[name] = accepted_requests.select(
                col("row_key").alias(key), "new_key"
            )
            key_mapping = removed[name].where("new_key IS NOT NULL")
            rows_to_rekey = bloom_prefilter(rows, key_mapping, key).join(
                key_mapping, key
            )
            rekeyed[name] = rows_to_rekey.withColumn(key, col("new_key")).select(
                rows.columns
            )
        upsert_and_delete_rows(tables, version, rekeyed, removed)
