"""Task aggregates, maintained incrementally from the stream of task changes.

On its first run, a stream snapshots the columns it needs into its own folder and computes the full
aggregates. It never reads the portfolio again, so it resumes correctly even if the portfolio has
changed. Each micro-batch retracts the old row of every changed task and adds the new one. It reads
only the buckets containing those tasks and writes only the aggregates that change.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from taskfolio.functions.amounts import money_sum
from taskfolio.functions.tasks import is_complete, is_delete, progress_percentage
from taskfolio.jobs.updates import TASK_LOG
from taskfolio.operators.frames import latest_per_key
from taskfolio.operators.joins import skew_join
from taskfolio.plans.derived import progress_by_project
from taskfolio.plans.finance import company_totals
from taskfolio.plans.staffing import count_company_project_tasks, company_staff
from taskfolio.sources.portfolio import Portfolio
from taskfolio.sources.scratch import materialize, materialize_measured
from taskfolio.sources.table_folder import PendingVersion, TableFolder
from taskfolio.streaming.sink import publish_stream

PROGRESS = "progress"
COMPANY_SUMMARY = "company_summary"
TRACKED_TASKS = "tracked_tasks"

BUCKET_TASKS = 2_000_000
MAX_BUCKETS = 65_536

_COMPANY_SHARES = "company_shares"
_STAFF = "company_staff"
_COSTS = "project_costs"
_COMPANY_PROJECT_KEY = ["company_id", "project_id"]
_TASK_KEY = ["bucket", "task_id"]


class _TaskTracker:
    """Tracks the latest values of selected ``columns`` for each task.

    ``TRACKED_TASKS`` stores each task's values and the ``seq`` of its last change, if any. Deleted
    tasks remain as tombstones with null values, so older changes that arrive late are ignored.
    """

    def __init__(self, target: TableFolder, *columns: Column | str):
        self._row = struct(*columns)
        self._target = target

    def begin(self, portfolio: Portfolio, version: PendingVersion) -> None:
        """Initialize state from the portfolio's tasks and its log of already merged changes."""
        tasks = portfolio.tasks.select("task_id", self._row.alias("row"))
        parallelism = tasks.sparkSession.sparkContext.defaultParallelism
        version.notes["buckets"] = min(
            max(ceil(tasks.count() / BUCKET_TASKS), parallelism), MAX_BUCKETS
        )
        if (task_log := portfolio.get(TASK_LOG)) is None:
            tasks = tasks.withColumn("seq", lit(None).cast("long"))
        else:
            tasks = tasks.join(
                task_log.withColumnRenamed("last_seq", "seq"), "task_id", "full"
            )
        bucketed = _with_bucket(tasks, version).repartition("bucket")
        version.replace(TRACKED_TASKS, bucketed, partition_by=["bucket"])

    def narrow(self, changes: DataFrame) -> DataFrame:
        """Select the columns of ``changes`` that ``advance`` needs."""
        return changes.select(
            "task_id", "seq", when(~is_delete(), self._row).alias("row")
        )

    def advance(self, batch: DataFrame, version: PendingVersion) -> DataFrame:
        """Apply a batch and return its retractions (``step`` -1) and additions (``step`` +1)."""
        incoming, metrics = materialize_measured(
            _with_bucket(latest_per_key(batch, ["task_id"], "seq"), version),
            buckets=collect_set("bucket"),
        )
        buckets = ", ".join(map(str, metrics["buckets"])) or "NULL"
        pruned_state = self._target.read(TRACKED_TASKS).where(f"bucket IN ({buckets})")
        existing = pruned_state.join(incoming, "task_id", "left_semi")
        existing = existing.selectExpr("task_id", "seq AS old_seq", "row AS old_row")
        joined = existing.join(incoming, "task_id", "right")
        updates = materialize(joined.where("old_seq IS NULL OR seq > old_seq"))
        version.upsert(TRACKED_TASKS, updates.sortWithinPartitions("bucket"), _TASK_KEY)
        deltas = updates.selectExpr("stack(2, old_row, -1, row, 1) AS (row, step)")
        return deltas.where("row IS NOT NULL").select("row.*", "step")


def _with_bucket(tasks: DataFrame, version: PendingVersion) -> DataFrame:
    bucket = pmod(xxhash64("task_id"), version.notes["buckets"])
    return tasks.withColumn("bucket", bucket.cast("int"))


def maintain_progress(
    changes: DataFrame,
    portfolio: Portfolio,
    target: TableFolder,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each project's task count, completed task count and progress in ``PROGRESS``."""
    tracker = _TaskTracker(target, "project_id", is_complete().alias("complete"))
    if PROGRESS not in target:
        with target.new_version() as version:
            projects = portfolio.projects.select("project_id")
            version.replace(PROGRESS, progress_by_project(projects, portfolio.tasks))
            tracker.begin(portfolio, version)

    def apply_batch(batch: DataFrame, version: PendingVersion) -> None:
        project_deltas = (
            tracker.advance(batch, version)
            .groupBy("project_id")
            .agg(
                F.sum("step").alias("tasks_added"),
                F.sum(col("step") * col("complete").cast("int")).alias(
                    "complete_added"
                ),
            )
            .where("tasks_added != 0 OR complete_added != 0")
        )
        counts = (
            target.read(PROGRESS)
            .join(project_deltas, "project_id")
            .selectExpr(
                "project_id",
                "task_count + tasks_added AS task_count",
                "complete_count + complete_added AS complete_count",
            )
        )
        version.upsert(
            PROGRESS,
            counts.withColumn("progress", progress_percentage()),
            ["project_id"],
        )

    return publish_stream(
        PROGRESS, tracker.narrow(changes), target, apply_batch, interval
    )


def maintain_company_summary(
    changes: DataFrame,
    portfolio: Portfolio,
    target: TableFolder,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``COMPANY_SUMMARY``: each company's distinct project count and cost summed per task.

    A distinct count cannot be updated from a delta alone, so task counts per company and project
    are also stored. A project is counted while its task count is positive.
    """
    tracker = _TaskTracker(target, "project_id", "employee_id")
    if COMPANY_SUMMARY not in target:
        with target.new_version() as version:
            version.replace(_COMPANY_SHARES, count_company_project_tasks(portfolio))
            version.replace(_STAFF, company_staff(portfolio))
            version.replace(_COSTS, portfolio.projects.select("project_id", "cost"))
            tracker.begin(portfolio, version)
            summary = company_totals(
                portfolio.companies, version.read(_COMPANY_SHARES)
            ).selectExpr(
                "company_id AS com_id",
                "company_name AS com_name",
                "int(project_count) AS project_counting",
                "cost_per_task AS total_cost",
            )
            version.replace(COMPANY_SUMMARY, summary)

    def apply_batch(batch: DataFrame, version: PendingVersion) -> None:
        task_deltas = skew_join(
            tracker.advance(batch, version), target.read(_STAFF), "employee_id"
        )
        net_deltas = (
            task_deltas.groupBy(_COMPANY_PROJECT_KEY)
            .agg(F.sum("step").alias("added"))
            .where("added != 0")
        )
        updates = materialize(skew_join(net_deltas, target.read(_COSTS), "project_id"))
        existing = target.read(_COMPANY_SHARES).join(
            updates, _COMPANY_PROJECT_KEY, "left_semi"
        )
        counts = updates.join(
            existing.selectExpr(*_COMPANY_PROJECT_KEY, "task_count AS had"),
            _COMPANY_PROJECT_KEY,
            "left",
        )
        counts = counts.fillna(0, "had").withColumn(
            "task_count", col("had") + col("added")
        )
        version.upsert(
            _COMPANY_SHARES, counts.drop("had", "added"), _COMPANY_PROJECT_KEY
        )

        company_deltas = counts.groupBy(col("company_id").alias("com_id")).agg(
            expr("count_if(task_count > 0) - count_if(had > 0)").alias(
                "projects_added"
            ),
            money_sum(col("cost") * col("added")).alias("cost_added"),
        )
        summary = (
            target.read(COMPANY_SUMMARY)
            .join(company_deltas, "com_id")
            .selectExpr(
                "com_id",
                "com_name",
                "int(project_counting + projects_added) AS project_counting",
                "total_cost + cost_added AS total_cost",
            )
        )
        version.upsert(COMPANY_SUMMARY, summary, ["com_id"])

    return publish_stream(
        COMPANY_SUMMARY, tracker.narrow(changes), target, apply_batch, interval
    )
