"""Searchable reports that run individually, in batch from a table of requests, or from SQL."""

from taskfolio.reports.lookups import (
    company_projects,
    company_summary,
    customer_details,
    employee_projects,
    employee_tasks,
    employee_timeliness,
    manager_projects,
    requirement_details,
    task_timeliness,
    timeliness_search,
)
from taskfolio.reports.sql_functions import drop_sql_functions, register_sql_functions
from taskfolio.reports.wide import company_task_roster

__all__ = [
    "company_projects",
    "company_summary",
    "company_task_roster",
    "customer_details",
    "drop_sql_functions",
    "employee_projects",
    "employee_tasks",
    "employee_timeliness",
    "manager_projects",
    "register_sql_functions",
    "requirement_details",
    "task_timeliness",
    "timeliness_search",
]
