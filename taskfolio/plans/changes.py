"""Apply a task change log (CDC) and derive task history and project progress from it.

Each change is either a delete or a full-row upsert. Changes are ordered by ``seq`` only: they may
arrive late, out of order or duplicated, and their timestamps are subject to clock skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    count,
    count_distinct,
    equal_null,
    explode,
    isnotnull,
    lit,
    nullif,
    struct,
    when,
    zeroifnull,
)

from taskfolio.functions.dates import month_start
from taskfolio.functions.tasks import is_complete, is_delete, progress_percentage
from taskfolio.model import TASKS
from taskfolio.operators.frames import latest_per_key, union_all
from taskfolio.operators.joins import skew_join
from taskfolio.operators.ordered import (
    OrderedGroups,
    lead,
    ordered_groups,
    lag,
    running_sum,
)
from taskfolio.operators.sieve import without_keys
from taskfolio.plans.derived import progress_by_project
from taskfolio.sources.portfolio import Portfolio
from taskfolio.sources.scratch import materialize

VALUE_COLUMNS = TASKS.columns[1:]
STORED_SEQ = -(2**63)
"""Sentinel sequence number that sorts a stored row before all changes."""


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each task, which fully determines its final state."""
    return latest_per_key(
        changes.select("seq", "op", *TASKS.columns), ["task_id"], "seq"
    )


def apply_latest_changes(tasks: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from ``get_latest_changes`` to ``tasks``."""
    unchanged = without_keys(tasks, latest_changes.select("task_id"), "task_id")
    return unchanged.unionByName(
        latest_changes.where(~is_delete()).select(TASKS.columns)
    )


def net_changes(tasks: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the log's net inserts, deletes and updates, with each update's changed columns."""
    row = struct(*VALUE_COLUMNS)
    before, after = col("before"), col("after")
    final_states = get_latest_changes(changes).withColumn(
        "after", when(~is_delete(), row)
    )
    compared = final_states.join(
        tasks.select("task_id", row.alias("before")), "task_id", "left"
    )
    kind = (
        when(before.isNull(), "inserted")
        .when(after.isNull(), "deleted")
        .otherwise("updated")
    )
    diff_columns = [
        when(~before[name].eqNullSafe(after[name]), name) for name in VALUE_COLUMNS
    ]
    return compared.where(~before.eqNullSafe(after)).select(
        "task_id",
        kind.alias("kind"),
        when(kind == "updated", concat_ws(",", *diff_columns)).alias("changed_columns"),
        col("seq").alias("last_seq"),
    )


def _build_task_timeline(
    tasks: DataFrame, changes: DataFrame, *values: Column | str
) -> OrderedGroups:
    """Return each changed task's stored row and deduplicated changes, ordered by ``seq``.

    ``before`` and ``after`` are structs of ``values``, null while the task does not exist.
    """
    row = struct(*values)
    changed = tasks.join(changes.select("task_id").distinct(), "task_id", "left_semi")
    snapshot = changed.select(
        "task_id", lit(STORED_SEQ).alias("seq"), row.alias("after")
    )
    change_events = changes.select(
        "task_id", "seq", "changed_at", when(~is_delete(), row).alias("after")
    )
    events = union_all([snapshot, change_events.distinct()])
    return ordered_groups(events, ["task_id"], ["seq"]).add(before=lag("after"))


def task_history(tasks: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of all tasks: one row per version, with its validity range.

    No-op changes do not create a version. Version numbering continues after a delete.
    """
    exists = isnotnull("after")
    versions = (
        _build_task_timeline(tasks, changes, *VALUE_COLUMNS)
        .where(~equal_null("before", "after"))
        .add(
            version=running_sum(exists.cast("int")),
            end=lead(struct("seq", "changed_at")),
        )
    )
    unchanged = tasks.join(changes.select("task_id").distinct(), "task_id", "left_anti")
    changed = versions.rows.where(exists).select(
        "task_id",
        col("version").cast("int"),
        "after.*",
        nullif("seq", lit(STORED_SEQ)).alias("from_seq"),
        col("end.seq").alias("to_seq"),
        col("changed_at").alias("valid_from"),
        col("end.changed_at").alias("valid_to"),
    )
    return union_all([changed, unchanged.withColumn("version", lit(1))])


def status_transitions(tasks: DataFrame, changes: DataFrame) -> DataFrame:
    """Count task status transitions by month of the change, excluding inserts and deletes."""
    return (
        _build_task_timeline(tasks, changes, "status")
        .rows.where(col("before") != col("after"))
        .groupBy(
            month_start(col("changed_at")).alias("month_start"),
            col("before.status").alias("from_status"),
            col("after.status").alias("to_status"),
        )
        .agg(
            count("*").alias("transition_count"),
            count_distinct("task_id").alias("task_count"),
        )
    )


def _compute_project_deltas(tasks: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the deltas to the total and completed task counts per change and affected project.

    ``is_target`` marks the project that the task belongs to after the change.
    """
    timeline = _build_task_timeline(
        tasks, changes, "project_id", is_complete().alias("complete")
    )
    affected = array_distinct(array("before.project_id", "after.project_id"))
    events = timeline.rows.where(col("seq") != STORED_SEQ)
    events = events.withColumn("project_id", explode(affected)).where(
        isnotnull("project_id")
    )
    is_source = equal_null("project_id", "before.project_id")
    is_target = equal_null("project_id", "after.project_id")

    def delta(before: Column, after: Column) -> Column:
        return after.cast("int") - before.cast("int")

    complete_delta = delta(
        is_source & col("before.complete"), is_target & col("after.complete")
    )
    return events.select(
        "project_id",
        "seq",
        "changed_at",
        is_target.alias("is_target"),
        delta(is_source, is_target).alias("task_step"),
        complete_delta.alias("complete_step"),
    )


def progress_history(portfolio: Portfolio, changes: DataFrame) -> DataFrame:
    """Return each project's task counts and progress after every change that affects it."""
    deltas = materialize(_compute_project_deltas(portfolio.tasks, changes))
    running_totals = ordered_groups(deltas, ["project_id"], ["seq"]).add(
        tasks_added=running_sum("task_step"),
        complete_added=running_sum("complete_step"),
    )
    baseline = progress_by_project(
        portfolio.projects.select("project_id"), portfolio.tasks
    )
    counts = skew_join(running_totals.rows, baseline, "project_id").select(
        "project_id",
        "seq",
        "changed_at",
        (col("task_count") + col("tasks_added")).alias("task_count"),
        (col("complete_count") + col("complete_added")).alias("complete_count"),
    )
    return counts.withColumn("progress", progress_percentage())


def progress_drift(portfolio: Portfolio, changes: DataFrame) -> DataFrame:
    """Find projects left stale by a system that refreshes only an upserted task's target project.

    Such a system misses deletes and moves to other projects, so its ``recorded_progress`` is as of
    the project's last task upsert. Use this to see what a migration from that system must correct.
    """
    deltas = materialize(_compute_project_deltas(portfolio.tasks, changes))
    refreshes = (
        deltas.where("is_target")
        .groupBy("project_id")
        .agg(F.max("seq").alias("refreshed"))
    )
    is_recorded = col("seq") <= col("refreshed")
    metrics = ("task", "complete")
    net_deltas = (
        skew_join(deltas, refreshes, "project_id", "left")
        .groupBy("project_id")
        .agg(
            *[F.sum(f"{metric}_step").alias(f"true_{metric}") for metric in metrics],
            *[
                F.sum(when(is_recorded, col(f"{m}_step"))).alias(f"recorded_{m}")
                for m in metrics
            ],
        )
    )
    baseline = progress_by_project(
        portfolio.projects.select("project_id"), portfolio.tasks
    )
    prefixes = ("recorded", "true")
    totals = baseline.join(net_deltas, "project_id").withColumns(
        {
            f"{prefix}_{metric}": col(f"{metric}_count")
            + zeroifnull(f"{prefix}_{metric}")
            for prefix in prefixes
            for metric in metrics
        }
    )
    progress_columns = [
        progress_percentage(f"{p}_complete", f"{p}_task").alias(f"{p}_progress")
        for p in prefixes
    ]
    return totals.select("project_id", *progress_columns).where(
        "recorded_progress != true_progress"
    )
