"""Analysis entry points that run on a full export folder, as of the export date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from taskfolio.model import EXPORT_DATE
from taskfolio.plans import (
    changes,
    derived,
    estimates,
    finance,
    network,
    organisation,
    schedule,
    workforce,
)
from taskfolio.sources.portfolio import read_feed, read_portfolio

FIRST_OF_MONTH_AFTER_EXPORT = date(2025, 3, 1)
DAY_AFTER_FEEDS = date(2025, 6, 1)


def _read_task_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "task_changes")


def customer_age(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each customer's age on the export date."""
    customers = read_portfolio(spark, folder).customers
    return derived.with_age(customers.select("customer_id", "birthday"), EXPORT_DATE)


def employee_age(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each employee's age on the export date."""
    employees = read_portfolio(spark, folder).employees
    return derived.with_age(employees.select("employee_id", "birthday"), EXPORT_DATE)


def stale_age_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Find people whose age on the export date is stale by the end of the feeds."""
    return derived.find_stale_ages(
        read_portfolio(spark, folder), EXPORT_DATE, DAY_AFTER_FEEDS
    )


def project_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the task count, completed task count and progress of each project."""
    portfolio = read_portfolio(spark, folder)
    return derived.progress_by_project(
        portfolio.projects.select("project_id"), portfolio.tasks
    )


def requirement_funding(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each requirement's funding with the cost of its projects."""
    return finance.requirement_funding(read_portfolio(spark, folder))


def customer_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise funding, costs, progress and late work per customer."""
    return finance.customer_portfolio(read_portfolio(spark, folder))


def company_cost_recheck(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each company's project cost, counted once per task and once per project."""
    return finance.company_cost_recheck(read_portfolio(spark, folder))


def company_cost_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each project's cost across its companies, exact to the cent."""
    return finance.company_cost_allocation(read_portfolio(spark, folder))


def project_schedule_health(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each project's progress with its elapsed time."""
    return schedule.schedule_health(read_portfolio(spark, folder), EXPORT_DATE)


def project_burnup(spark: SparkSession, folder: str) -> DataFrame:
    """Count accepted and finished tasks per project and week."""
    return schedule.project_burnup(read_portfolio(spark, folder))


def company_backlog_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Count open and overdue tasks per company and month."""
    return schedule.company_backlog(
        read_portfolio(spark, folder), FIRST_OF_MONTH_AFTER_EXPORT
    )


def project_task_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact task duration percentiles per project."""
    return schedule.project_task_durations(read_portfolio(spark, folder))


def timeliness_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up late tasks by department, by company and overall."""
    return schedule.timeliness_rollup(read_portfolio(spark, folder))


def department_payroll(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise headcount, salaries and mean age per department."""
    return workforce.department_payroll(read_portfolio(spark, folder), EXPORT_DATE)


def employee_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Count total, completed and on-time tasks per employee."""
    return workforce.employee_scorecard(read_portfolio(spark, folder))


def manager_team_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each manager's direct reports and their workload."""
    return workforce.manager_team_summary(read_portfolio(spark, folder))


def top_late_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three employees with the most late tasks in each company."""
    return workforce.top_late_employees(read_portfolio(spark, folder))


def employee_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the peak number of concurrent tasks per employee."""
    return workforce.employee_peak_load(read_portfolio(spark, folder))


def task_net_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the net effect of the change log on the tasks table."""
    return changes.net_changes(
        read_portfolio(spark, folder).tasks, _read_task_changes(spark, folder)
    )


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise task status transitions by month."""
    tasks = read_portfolio(spark, folder).tasks
    return changes.status_transitions(tasks, _read_task_changes(spark, folder))


def progress_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each project's progress after every change that affects it."""
    return changes.progress_history(
        read_portfolio(spark, folder), _read_task_changes(spark, folder)
    )


def progress_drift_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find projects whose progress drifts unless task deletes and moves also refresh it."""
    return changes.progress_drift(
        read_portfolio(spark, folder), _read_task_changes(spark, folder)
    )


def management_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Return each employee's top-level manager and depth in the hierarchy."""
    return organisation.management_chain(read_portfolio(spark, folder).employees)


def management_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Find employees who are part of a cycle in the management hierarchy."""
    return organisation.management_cycles(read_portfolio(spark, folder).employees)


def manager_org_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up metrics over each manager's direct and indirect reports."""
    return organisation.manager_org_rollup(read_portfolio(spark, folder))


def project_common_manager(spark: SparkSession, folder: str) -> DataFrame:
    """Find the lowest common manager of the employees on each project."""
    return organisation.project_common_manager(read_portfolio(spark, folder))


def company_partnerships(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of companies that share projects."""
    return network.company_partnerships(read_portfolio(spark, folder))


def staffing_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of employees linked by shared projects."""
    return network.staffing_components(read_portfolio(spark, folder))


def key_people_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a centrality score for each employee with assigned work."""
    return network.key_people_rank(read_portfolio(spark, folder))


def company_reach_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct project and customer counts per company."""
    return estimates.company_reach(read_portfolio(spark, folder))


def active_staff_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each project's active staff count by month and trailing year."""
    return estimates.active_staff(read_portfolio(spark, folder))


def task_duration_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate task duration percentiles per company."""
    return estimates.task_duration_quantiles(read_portfolio(spark, folder))


def heavy_keys_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: projects and employees with at least 0.1% of all tasks."""
    return estimates.find_heavy_hitters(read_portfolio(spark, folder).tasks)


def column_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each stored column's nulls, length and approximate distinct count."""
    return estimates.column_profile(read_portfolio(spark, folder))
