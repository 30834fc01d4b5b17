"""Joins between employees, companies, tasks and projects, shared by most analyses.

Tasks are the only link between projects and companies. A task belongs to the company of its
employee's department, or to no company if a foreign key on that path does not resolve.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from taskfolio.operators.joins import skew_join
from taskfolio.sources.portfolio import Portfolio


def company_staff(portfolio: Portfolio, *columns: Column | str) -> DataFrame:
    """Return ``employee_id``, ``company_id`` and ``columns`` for employees whose company exists."""
    departments = skew_join(portfolio.departments, portfolio.companies, "company_id")
    staff = skew_join(portfolio.employees, departments, "department_id")
    return staff.select("employee_id", "company_id", *columns)


def company_tasks(portfolio: Portfolio) -> DataFrame:
    """Return tasks that belong to a company, with ``department_id`` and ``company_id``."""
    return skew_join(
        portfolio.tasks, company_staff(portfolio, "department_id"), "employee_id"
    )


def with_project(df: DataFrame, portfolio: Portfolio, *columns: str) -> DataFrame:
    """Inner join ``df`` to projects on ``project_id``, adding the given project columns."""
    return skew_join(
        df, portfolio.projects.select("project_id", *columns), "project_id"
    )


def with_stored_employee(df: DataFrame, portfolio: Portfolio) -> DataFrame:
    """Filter ``df`` to rows whose ``employee_id`` exists in the employees table."""
    return skew_join(df, portfolio.employees.select("employee_id"), "employee_id")


def count_company_project_tasks(portfolio: Portfolio) -> DataFrame:
    """Return ``task_count`` and project ``cost`` per company and existing project."""
    grouped = company_tasks(portfolio).groupBy("company_id", "project_id")
    return with_project(grouped.agg(count("*").alias("task_count")), portfolio, "cost")


def get_assignments(portfolio: Portfolio) -> DataFrame:
    """Return ``task_count`` per employee and assigned project, where both exist."""
    grouped = portfolio.tasks.groupBy("employee_id", "project_id")
    task_counts = grouped.agg(count("*").alias("task_count"))
    return with_project(with_stored_employee(task_counts, portfolio), portfolio)


def get_manager_ids(employees: DataFrame) -> DataFrame:
    """Return the ``employee_id`` of everyone referenced as a manager, regardless of job title."""
    return employees.select(col("manager_id").alias("employee_id")).dropna().distinct()
