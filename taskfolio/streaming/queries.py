"""One-off runs of the streaming queries over a full export folder.

Each processes its feed into a new table folder under ``spark.checkpoint.dir`` and returns the
stream's output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskfolio.jobs import load
from taskfolio.model import EXPORT_DATE
from taskfolio.operators.frames import union_all
from taskfolio.quality.rows import ROUTES
from taskfolio.reports.definitions import REPORTS
from taskfolio.sources.portfolio import (
    export_path,
    read_feed,
    read_portfolio,
    stream_feed_files,
)
from taskfolio.sources.table_folder import trial_folder
from taskfolio.streaming import intake, live, monitors, totals


def _read_feed_stream(
    spark: SparkSession, folder: str, name: str = "task_changes"
) -> DataFrame:
    return stream_feed_files(spark, export_path(folder, name), name)


def progress_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return each project's progress after streaming the task changes."""
    portfolio = read_portfolio(spark, folder)
    target = trial_folder(spark)
    totals.maintain_progress(
        _read_feed_stream(spark, folder), portfolio, target
    ).awaitTermination()
    return target.read(totals.PROGRESS)


def live_reports_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the task changes, then run the saved calls for reports that include progress."""
    tables = trial_folder(spark)
    calls = read_feed(spark, folder, "report_calls")
    required_tables = ["customers", "requirements", "projects", "employees", "tasks"]
    load.adopt(folder, tables, EXPORT_DATE, required_tables)
    live.maintain_tasks(_read_feed_stream(spark, folder), tables).awaitTermination()
    portfolio = read_portfolio(spark, tables.path)
    return union_all(
        report.as_text(report.answer(portfolio, calls), "call_id")
        for report in REPORTS.values()
        if "progress" in report.columns
    )


def company_summary_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's project count and total cost after streaming the task changes."""
    portfolio = read_portfolio(spark, folder)
    target = trial_folder(spark)
    totals.maintain_company_summary(
        _read_feed_stream(spark, folder), portfolio, target
    ).awaitTermination()
    return target.read(totals.COMPANY_SUMMARY)


def late_finish_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for tasks with a finish time after their project's deadline."""
    portfolio = read_portfolio(spark, folder)
    target = trial_folder(spark)
    monitors.raise_late_finish_alerts(
        _read_feed_stream(spark, folder), portfolio, target
    ).awaitTermination()
    return target.read(monitors.ALERTS)


def project_activity_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return change, task and completion counts per project and day."""
    target = trial_folder(spark)
    monitors.count_project_activity(
        _read_feed_stream(spark, folder), target
    ).awaitTermination()
    return target.read(monitors.ACTIVITY)


def reopened_tasks_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the completions whose task was reopened within a week."""
    target = trial_folder(spark)
    monitors.spot_reopened_tasks(
        _read_feed_stream(spark, folder), target
    ).awaitTermination()
    return target.read(monitors.REOPENINGS)


def stalled_tasks_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the open tasks that have not changed for at least two weeks."""
    target = trial_folder(spark)
    monitors.watch_stalled_tasks(
        _read_feed_stream(spark, folder), target
    ).awaitTermination()
    return target.read(monitors.STALLED)


def insert_rows_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the route assigned to each incoming row."""
    portfolio = read_portfolio(spark, folder)
    target = trial_folder(spark)
    insert_rows = _read_feed_stream(spark, folder, "insert_rows")
    intake.route_offered_rows(insert_rows, portfolio, target).awaitTermination()
    return union_all(
        target.read(route).select("row_id", "table_name", "route") for route in ROUTES
    )


def birthday_update_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's birthday and age after streaming the person changes."""
    portfolio = read_portfolio(spark, folder)
    target = trial_folder(spark)
    changes = _read_feed_stream(spark, folder, "person_changes")
    intake.maintain_ages(
        changes, portfolio, target, loaded_on=EXPORT_DATE
    ).awaitTermination()
    return target.read(intake.AGES)
