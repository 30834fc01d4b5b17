"""Every task together with the rows above it.

Those rows are assembled and written first. The tasks then take part in one join per side, and are
not shuffled for it if the side turns out small.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from taskfolio.functions.dates import month_start
from taskfolio.functions.tasks import timeliness_label
from taskfolio.functions.text import full_name
from taskfolio.model import COMPANIES, DEPARTMENTS, EMPLOYEES, TASKS
from taskfolio.operators.joins import skew_join
from taskfolio.plans.derived import with_age
from taskfolio.sources.portfolio import Portfolio
from taskfolio.sources.scratch import materialize, materialize_all

_CUSTOMER_COLUMNS = (
    "project_id",
    "project_name",
    "cost",
    "requirement_id",
    "customer_id",
    "customer_name",
)
_COMPANY_COLUMNS = (
    "employee_id",
    "employee_name",
    "manager_id",
    "department_id",
    "company_id",
    "company_name",
)


def company_task_roster(portfolio: Portfolio, as_of: date | None = None) -> DataFrame:
    """All columns of each task, its employee, department and company, sorted by ``company_id``.

    Sorting by task as well lets the sort divide a huge company among many partitions.
    """
    departments = skew_join(portfolio.departments, portfolio.companies, "company_id")
    staff = skew_join(
        with_age(portfolio.employees, as_of), departments, "department_id"
    )
    tables = (COMPANIES, DEPARTMENTS, EMPLOYEES, TASKS)
    columns = dict.fromkeys(column for table in tables for column in table.columns)
    roster = skew_join(portfolio.tasks, materialize(staff), "employee_id").select(
        *columns
    )
    return roster.orderBy("company_id", "task_id")


def task_facts(portfolio: Portfolio) -> DataFrame:
    """Each task with its customer side and its company side; null where a linked row is missing."""
    customers = portfolio.customers.select(
        "customer_id", full_name().alias("customer_name")
    )
    requirements = skew_join(portfolio.requirements, customers, "customer_id", "left")
    projects = skew_join(portfolio.projects, requirements, "requirement_id", "left")
    departments = skew_join(
        portfolio.departments, portfolio.companies, "company_id", "left"
    )
    staff = skew_join(portfolio.employees, departments, "department_id", "left")
    staff = staff.withColumn("employee_name", full_name())
    projects, staff = materialize_all(
        projects.select(*_CUSTOMER_COLUMNS, "end_date"), staff.select(*_COMPANY_COLUMNS)
    )
    facts = skew_join(portfolio.tasks, projects, "project_id", "left")
    return skew_join(facts, staff, "employee_id", "left").select(
        "task_id",
        month_start(col("accept_time")).alias("accept_month"),
        "status",
        when(isnotnull("end_date"), timeliness_label()).alias("timeliness"),
        *_CUSTOMER_COLUMNS,
        *_COMPANY_COLUMNS,
    )
