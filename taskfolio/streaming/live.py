"""Streaming updates to a table folder's tasks and the project progress used by reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from taskfolio.jobs.updates import write_task_changes
from taskfolio.sources.table_folder import PendingVersion, TableFolder
from taskfolio.streaming.sink import publish_stream


def maintain_tasks(
    changes: DataFrame, tables: TableFolder, interval: str | None = None
) -> StreamingQuery:
    """Merge task changes into a table folder as they arrive, keeping its reports up to date.

    Each micro-batch commits its tasks and their projects' progress as one version, so reports
    always read a consistent snapshot. Other jobs may write to the folder while the stream is
    stopped; changes already merged by the stream or another job are not reapplied.
    """

    def apply_batch(batch: DataFrame, version: PendingVersion) -> None:
        write_task_changes(batch, tables, version)

    return publish_stream("tasks", changes, tables, apply_batch, interval)
