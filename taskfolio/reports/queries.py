"""Batch report queries over an export folder, for all subjects or all saved calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskfolio.model import EXPORT_DATE
from taskfolio.operators.frames import union_all
from taskfolio.operators.parallel import run_concurrently
from taskfolio.reports import definitions, wide
from taskfolio.reports.sql_functions import call_sql_function, register_sql_functions
from taskfolio.sources.portfolio import read_feed, read_portfolio

# One example call per report, as (report name, *arguments).
EXAMPLE_CALLS = (
    ("requirement_details", "R2"),
    ("customer_details", "Alex"),
    ("task_timeliness", "T1"),
    ("employee_timeliness", "E13"),
    ("timeliness_search", "Name", "Emma"),
    ("employee_tasks", "E13"),
    ("employee_projects", "E1"),
    ("manager_projects", "E10"),
    ("company_summary", "CO1"),
    ("company_projects", "CO11"),
)


def _run_saved_calls(
    spark: SparkSession,
    folder: str,
    report: definitions.Report,
    search_by: str | None = None,
) -> DataFrame:
    calls = read_feed(spark, folder, "report_calls")
    return report.answer(read_portfolio(spark, folder), calls, search_by)


def requirement_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return every requirement's projects with customer, fund, cost and progress."""
    return definitions.REQUIREMENT_DETAILS.for_all(
        read_portfolio(spark, folder), "requirement_id"
    )


def task_timeliness(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each task finished by its project's deadline."""
    return definitions.TASK_TIMELINESS.for_all(read_portfolio(spark, folder), "task_id")


def employee_timeliness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the timeliness of every employee's tasks."""
    return definitions.EMPLOYEE_TIMELINESS.for_all(
        read_portfolio(spark, folder), "employee_id"
    )


def customer_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return requirements and projects for the customers matching each saved call."""
    return _run_saved_calls(spark, folder, definitions.CUSTOMER_DETAILS)


def timeliness_search_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return task timeliness for the employee matching each saved call by ID."""
    return _run_saved_calls(
        spark, folder, definitions.TIMELINESS_SEARCH, definitions.BY_ID
    )


def timeliness_search_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return task timeliness for the employees matching each saved call by name."""
    return _run_saved_calls(
        spark, folder, definitions.TIMELINESS_SEARCH, definitions.BY_NAME
    )


def employee_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Return tasks, job and manager for the employees matching each saved call."""
    return _run_saved_calls(spark, folder, definitions.EMPLOYEE_TASKS)


def employee_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Return projects for the non-managers matching each saved call."""
    return _run_saved_calls(spark, folder, definitions.EMPLOYEE_PROJECTS)


def manager_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Return projects for the direct reports of the managers matching each saved call."""
    return _run_saved_calls(spark, folder, definitions.MANAGER_PROJECTS)


def company_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return project count and total cost for the companies matching each saved call."""
    return _run_saved_calls(spark, folder, definitions.COMPANY_SUMMARY)


def company_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the project detail for the summary of the companies matching each saved call."""
    return _run_saved_calls(spark, folder, definitions.COMPANY_PROJECTS)


def company_task_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Return every task with its employee, department and company, sorted by company."""
    return wide.company_task_roster(read_portfolio(spark, folder), EXPORT_DATE)


def sql_table_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Register the reports as SQL functions and return the ``EXAMPLE_CALLS`` results as strings."""
    register_sql_functions(spark, read_portfolio(spark, folder))

    def build_query(call: tuple[str, ...]) -> DataFrame:
        return definitions.REPORTS[call[0]].as_text(call_sql_function(spark, *call))

    return union_all(run_concurrently(spark, build_query, EXAMPLE_CALLS))
