"""Write report results and reporting tables for downstream consumers."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import when, zeroifnull

from taskfolio.operators.frames import union_all
from taskfolio.operators.parallel import run_concurrently
from taskfolio.plans.changes import task_history
from taskfolio.plans.derived import with_stored_progress
from taskfolio.reports.definitions import REPORTS, Report, with_materialized_tasks
from taskfolio.reports.wide import task_facts
from taskfolio.sources.portfolio import Portfolio
from taskfolio.sources.table_folder import TableFolder

CALL_LOG = "call_log"
TASK_FACTS = "task_facts"
TASK_HISTORY = "task_history"


def run_report_calls(
    calls: DataFrame, portfolio: Portfolio, target: TableFolder
) -> None:
    """Run all saved calls in one pass per report, writing to a table named after the report.

    ``CALL_LOG`` records each call's ``outcome`` and ``row_count``. A call with an unknown report or
    search mode is logged as an ``error`` and does not block the other calls.
    """
    with target.new_version() as version:
        portfolio = with_materialized_tasks(with_stored_progress(portfolio))

        def write_results(report: Report) -> None:
            version.replace(report.name, report.answer(portfolio, calls))

        run_concurrently(target.spark, write_results, REPORTS.values())
        results_df = union_all(version.read(name).select("call_id") for name in REPORTS)
        is_valid = reduce(or_, (report.accepts() for report in REPORTS.values()))
        log_df = calls.join(
            results_df.groupBy("call_id").count(), "call_id", "left"
        ).select(
            "call_id",
            "report",
            when(is_valid, "ok").otherwise("error").alias("outcome"),
            when(is_valid, zeroifnull("count")).alias("row_count"),
        )
        version.replace(CALL_LOG, log_df)


def write_task_facts(portfolio: Portfolio, target: TableFolder) -> None:
    """Overwrite ``TASK_FACTS``, partitioned by month and rebalanced to avoid skewed file sizes."""
    with target.new_version() as version:
        facts_df = task_facts(portfolio).hint("rebalance", "accept_month")
        version.replace(TASK_FACTS, facts_df, partition_by=["accept_month"])


def write_task_history(
    changes: DataFrame, portfolio: Portfolio, target: TableFolder
) -> None:
    """Rebuild ``TASK_HISTORY`` by replaying the full change log over the exported tasks."""
    with target.new_version() as version:
        version.replace(TASK_HISTORY, task_history(portfolio.tasks, changes))
