"""Refresh an entire table folder from all of its feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from taskfolio.jobs import inserts, updates
from taskfolio.sources.table_folder import TableFolder


def refresh_portfolio(
    insert_rows: DataFrame,
    task_changes: DataFrame,
    person_changes: DataFrame,
    key_removals: DataFrame,
    tables: TableFolder,
) -> None:
    """Apply the four feeds in argument order and commit the result atomically as one version.

    Each step sees the writes of earlier steps, so an inserted task can block a removal and a deleted
    task can unblock one. Readers never see intermediate state. Each step tracks its own logs and
    rejected records, so reruns are idempotent.
    """
    with tables.as_one_version() as transaction:
        inserts.append_batches(insert_rows, transaction)
        updates.merge_task_changes(task_changes, transaction)
        updates.merge_person_changes(person_changes, transaction)
        updates.apply_removals(key_removals, transaction)
