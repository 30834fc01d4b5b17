"""Streaming monitors for late finishes, daily activity, reopened tasks and stalled tasks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    max_by,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from taskfolio.functions.dates import SECONDS_PER_DAY, epoch_microseconds, whole_seconds
from taskfolio.functions.tasks import is_complete, is_delete
from taskfolio.model import TIME
from taskfolio.operators.followers import find_first_following_events
from taskfolio.operators.frames import union_all
from taskfolio.operators.joins import skew_join
from taskfolio.sources.portfolio import Portfolio
from taskfolio.sources.scratch import materialize, materialize_measured
from taskfolio.sources.table_folder import PendingVersion, TableFolder
from taskfolio.streaming.sink import publish_stream

ALERTS = "late_finish_alerts"
ACTIVITY = "project_activity"
REOPENINGS = "reopenings"
STALLED = "stalled_tasks"
_STATUS_EVENTS = "status_reports"
_STALL_CANDIDATES = "not_yet_stalled"


def raise_late_finish_alerts(
    changes: DataFrame,
    portfolio: Portfolio,
    target: TableFolder,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each distinct task finish that is past its project's deadline to ``ALERTS``.

    The alerts table is the stream's only state, so nothing is stored for on-time finishes.
    """
    finishes = (
        changes.where(~is_delete())
        .select("task_id", "project_id", "finish_time")
        .dropna()
    )
    deadlines = portfolio.projects.select("project_id", "end_date")
    overrun = whole_seconds(col("end_date"), col("finish_time")).alias(
        "overrun_seconds"
    )

    def apply_batch(batch: DataFrame, version: PendingVersion) -> None:
        late_finishes = skew_join(batch, deadlines, "project_id").where(
            "finish_time > end_date"
        )
        alerts = late_finishes.select(*finishes.columns, "end_date", overrun).distinct()
        if ALERTS in target:
            alerts = materialize(alerts)
            existing_alerts = target.read(ALERTS).join(
                alerts, finishes.columns, "left_semi"
            )
            alerts = alerts.join(existing_alerts, finishes.columns, "left_anti")
        version.append(ALERTS, alerts)

    return publish_stream(ALERTS, finishes, target, apply_batch, interval)


def count_project_activity(
    changes: DataFrame, target: TableFolder, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily counts of changes, distinct tasks and completions per project in ``ACTIVITY``.

    Structured Streaming does not support exact distinct counts. Instead, each change is unpivoted
    into two rows, one for its ``seq`` and one for its task, which are deduplicated and counted.
    """
    upserts = changes.where(~is_delete() & isnotnull("project_id"))
    unpivoted = upserts.withColumn("complete", is_complete()).selectExpr(
        "project_id",
        "date(changed_at) AS change_day",
        "stack(2, seq, complete, NULL, NULL, false, task_id) AS (seq, complete, task_id)",
    )
    daily_counts = (
        unpivoted.dropDuplicates()
        .groupBy("project_id", "change_day")
        .agg(
            count("seq").alias("change_count"),
            count("task_id").alias("task_count"),
            count_if("complete").alias("complete_count"),
        )
    )

    def apply_batch(batch: DataFrame, version: PendingVersion) -> None:
        version.upsert(ACTIVITY, batch, ["project_id", "change_day"])

    return publish_stream(ACTIVITY, daily_counts, target, apply_batch, interval)


def spot_reopened_tasks(
    changes: DataFrame,
    target: TableFolder,
    interval: str | None = None,
    within: timedelta = timedelta(days=7),
) -> StreamingQuery:
    """Maintain ``REOPENINGS``: completions paired with the next non-complete status in ``within``.

    A late event can supply or replace either side of a pair, so all status events are retained.
    Each micro-batch recomputes only its own tasks in the time range around its changes, which
    lets the scan skip older files.
    """
    status_events = changes.where(~is_delete()).select(
        "task_id", "seq", "changed_at", "status"
    )

    def apply_batch(batch: DataFrame, version: PendingVersion) -> None:
        new_events, metrics = materialize_measured(
            batch.distinct(),
            first=F.min("changed_at").cast("string"),
            last=F.max("changed_at").cast("string"),
        )
        min_ts, max_ts = (lit(metrics[bound]).cast(TIME) for bound in ("first", "last"))
        history = target.read(_STATUS_EVENTS, new_events.schema)
        in_range = history.where(
            col("changed_at").between(min_ts - within, max_ts + within)
        )
        affected = skew_join(
            in_range, new_events.select("task_id").distinct(), "task_id", "left_semi"
        )
        reopenings = _find_reopenings(
            affected.unionByName(new_events).distinct(), within
        )
        version.append(_STATUS_EVENTS, new_events)
        version.upsert(
            REOPENINGS,
            reopenings.where(col("completed_at") <= max_ts),
            ["complete_seq"],
        )

    return publish_stream(REOPENINGS, status_events, target, apply_batch, interval)


def _find_reopenings(status_events: DataFrame, within: timedelta) -> DataFrame:
    events = status_events.select(
        col("task_id").alias("key"),
        "seq",
        epoch_microseconds(col("changed_at")).alias("time"),
        is_complete().alias("leads"),
        struct("seq", "changed_at", "status").alias("event"),
    )
    return find_first_following_events(
        events, within // timedelta(microseconds=1)
    ).selectExpr(
        "key AS task_id",
        "leader.seq AS complete_seq",
        "leader.changed_at AS completed_at",
        "follower.seq AS reopen_seq",
        "follower.changed_at AS reopened_at",
        "follower.status AS reopen_status",
    )


def watch_stalled_tasks(
    changes: DataFrame,
    target: TableFolder,
    interval: str | None = None,
    idle_days: int = 14,
) -> StreamingQuery:
    """Maintain ``STALLED``: open tasks that have not changed for at least ``idle_days``.

    Idle time is measured in event time (the maximum ``changed_at`` seen), not processing time, so
    replays are deterministic. The state store holds each task's latest change; only open tasks
    are written.
    """
    task_cols = ["task_id", "project_id", "employee_id", "status", "changed_at"]
    last_change = max_by(struct("op", *task_cols[1:]), "seq").alias("last")
    latest = changes.groupBy("task_id").agg(
        last_change, F.max("changed_at").alias("newest")
    )

    def apply_batch(batch: DataFrame, version: PendingVersion) -> None:
        max_event_time = greatest(
            epoch_microseconds(F.max("newest")), lit(target.notes.get("clock"))
        )
        updates, metrics = materialize_measured(
            batch.select("task_id", "last.*", "newest"), clock=max_event_time
        )
        version.notes["clock"] = metrics["clock"]
        open_updates = updates.where(~is_delete() & ~is_complete()).select(task_cols)
        existing = union_all(
            target.read(t, open_updates.schema) for t in (STALLED, _STALL_CANDIDATES)
        )
        open_tasks = (
            existing.select(task_cols)
            .join(updates, "task_id", "left_anti")
            .union(open_updates)
        )
        idle_micros = lit(metrics["clock"]) - epoch_microseconds(col("changed_at"))
        elapsed_days = call_function(
            "div", idle_micros, lit(SECONDS_PER_DAY * 10**6)
        ).cast("int")
        version.replace(_STALL_CANDIDATES, open_tasks.where(elapsed_days < idle_days))
        version.replace(
            STALLED,
            open_tasks.where(elapsed_days >= idle_days).withColumn(
                "idle_days", elapsed_days
            ),
        )

    return publish_stream(STALLED, latest, target, apply_batch, interval)
