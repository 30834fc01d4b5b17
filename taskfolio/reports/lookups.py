"""Report lookups by a single ID or name.

IDs must match exactly. Names use a case-insensitive substring match on the full name: ``%``
matches any sequence of characters, ``_`` matches one, and a backslash escapes the next character.
An empty string matches every name, and ``None`` matches nothing.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from taskfolio.reports import definitions
from taskfolio.sources.portfolio import Portfolio


def requirement_details(portfolio: Portfolio, requirement_id: str | None) -> DataFrame:
    """Return a requirement's projects with its customer and fund, plus their cost and progress."""
    return definitions.REQUIREMENT_DETAILS.find(portfolio, requirement_id)


def customer_details(portfolio: Portfolio, id_or_name: str | None) -> DataFrame:
    """Return ``requirement_details`` for all requirements of the matching customers."""
    return definitions.CUSTOMER_DETAILS.find(portfolio, id_or_name)


def task_timeliness(portfolio: Portfolio, task_id: str | None) -> DataFrame:
    """Return whether a task finished by its project's deadline: ``In Time`` or ``Over Time``."""
    return definitions.TASK_TIMELINESS.find(portfolio, task_id)


def employee_timeliness(portfolio: Portfolio, employee_id: str | None) -> DataFrame:
    """Return the timeliness of each of an employee's tasks. Matches by ID only."""
    return definitions.EMPLOYEE_TIMELINESS.find(portfolio, employee_id)


def timeliness_search(
    portfolio: Portfolio, search_by: str, id_or_name: str | None
) -> DataFrame:
    """Return the timeliness of each task for employees matched by ``"ID"`` or ``"Name"``.

    Raises ``ValueError`` for any other ``search_by``.
    """
    return definitions.TIMELINESS_SEARCH.find(portfolio, id_or_name, search_by)


def employee_tasks(portfolio: Portfolio, id_or_name: str | None) -> DataFrame:
    """Return matching employees' tasks with job, manager and ``In Time``/``Overtime`` status."""
    return definitions.EMPLOYEE_TASKS.find(portfolio, id_or_name)


def employee_projects(portfolio: Portfolio, id_or_name: str | None) -> DataFrame:
    """Return one project row per task for the matching employees, excluding managers."""
    return definitions.EMPLOYEE_PROJECTS.find(portfolio, id_or_name)


def manager_projects(portfolio: Portfolio, id_or_name: str | None) -> DataFrame:
    """Return one project row per task for the matching managers' direct reports."""
    return definitions.MANAGER_PROJECTS.find(portfolio, id_or_name)


def company_summary(
    portfolio: Portfolio, id_or_name: str | None, distinct_projects: bool = False
) -> DataFrame:
    """Return project count and total cost per matching company, including those with no tasks.

    A project's cost is counted once for each of the company's tasks on it, so the total reconciles
    with ``company_projects``. With ``distinct_projects``, it is counted only once.
    """
    report = definitions.COMPANY_SUMMARY
    if not distinct_projects:
        return report.find(portfolio, id_or_name)
    distinct_report = replace(
        report, columns=(*report.columns[:-1], "cost_per_project")
    )
    return distinct_report.find(portfolio, id_or_name).toDF(*report.columns)


def company_projects(portfolio: Portfolio, id_or_name: str | None) -> DataFrame:
    """Return one project row per task for the matching companies, with project cost and dates."""
    return definitions.COMPANY_PROJECTS.find(portfolio, id_or_name)
