"""Incremental table writes that also refresh the progress of affected projects."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from taskfolio.model import TABLES
from taskfolio.operators.frames import union_all
from taskfolio.operators.sieve import with_keys
from taskfolio.plans.derived import refresh_project_progress
from taskfolio.sources.table_folder import PendingVersion, TableFolder

RowsByTable = Mapping[str, DataFrame]


def insert_rows(
    tables: TableFolder, version: PendingVersion, inserts: RowsByTable
) -> None:
    """Append rows with new keys to their tables."""
    for name in inserts.keys() - {"projects"}:
        version.append(name, inserts[name])
    _write_projects(tables, version, inserts, left=None, removed=None)


def upsert_and_delete_rows(
    tables: TableFolder,
    version: PendingVersion,
    upserts: RowsByTable,
    removed: RowsByTable | None = None,
) -> None:
    """Upsert the rows in ``upserts`` and delete the ``removed`` keys from the same tables."""
    removed = removed or {}
    for name in upserts.keys() - {"projects"}:
        version.upsert(name, upserts[name], [TABLES[name].key], removed.get(name))
    previous_tasks = None
    if "tasks" in upserts:
        changed_ids = [
            by_table["tasks"][["task_id"]]
            for by_table in (upserts, removed)
            if "tasks" in by_table
        ]
        previous_tasks = with_keys(
            tables.read("tasks"), union_all(changed_ids), "task_id"
        )
    _write_projects(tables, version, upserts, previous_tasks, removed.get("projects"))


def _write_projects(
    tables: TableFolder,
    version: PendingVersion,
    upserts: RowsByTable,
    left: DataFrame | None,
    removed: DataFrame | None,
) -> None:
    """Write project changes and refresh the progress of projects whose tasks changed.

    Call this after the other tables are written. ``left`` holds the previous rows of updated or
    deleted tasks, so that the projects they belonged to are refreshed too.
    """
    if "projects" not in tables or upserts.keys().isdisjoint({"projects", "tasks"}):
        return
    existing_projects = tables.read("projects")
    empty_df = existing_projects.limit(0)
    changed_task_dfs = [
        upserts.get("tasks", empty_df),
        empty_df if left is None else left,
    ]
    affected_ids = union_all(df.select("project_id") for df in changed_task_dfs)
    project_upserts = upserts.get("projects", empty_df)
    projects = refresh_project_progress(
        existing_projects, project_upserts, version.read("tasks"), affected_ids
    )
    version.upsert("projects", projects, ["project_id"], removed)
