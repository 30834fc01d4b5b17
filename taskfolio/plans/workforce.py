"""Payroll, workload and timeliness metrics for employees, teams and departments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    min_by,
    struct,
    when,
)

from taskfolio.functions.amounts import money_sum, coalesce_to_zero, percentage
from taskfolio.functions.tasks import is_complete, is_late
from taskfolio.functions.text import full_name
from taskfolio.operators.joins import flag_matches, skew_join
from taskfolio.operators.ordered import (
    group_size,
    ordered_groups,
    row_number,
    running_sum,
)
from taskfolio.plans.derived import age_on
from taskfolio.plans.staffing import company_staff, get_manager_ids, with_project
from taskfolio.sources.portfolio import Portfolio


def department_payroll(portfolio: Portfolio, as_of: date) -> DataFrame:
    """Summarise headcount, managers, total and lower median salary, and mean age per department."""
    by_salary = ordered_groups(
        portfolio.employees, ["department_id"], ["salary", "employee_id"]
    )
    ranked = by_salary.add(place=row_number(), size=group_size()).rows
    upper_half_salary = when(col("place") * 2 >= col("size"), col("salary"))
    totals = (
        flag_matches(ranked, get_manager_ids(portfolio.employees), "is_manager")
        .groupBy("department_id")
        .agg(
            count("*").alias("headcount"),
            count_if("is_manager").alias("manager_count"),
            money_sum(col("salary")).alias("total_salary"),
            F.min(upper_half_salary).alias("median_salary"),
            avg(age_on(as_of)).alias("mean_age"),
        )
    )
    return portfolio.departments.join(totals, "department_id", "left").select(
        "department_id",
        "company_id",
        *coalesce_to_zero("headcount", "manager_count", "total_salary"),
        "median_salary",
        "mean_age",
    )


def employee_scorecard(portfolio: Portfolio) -> DataFrame:
    """Compute task, project and completion counts and the on-time rate per employee."""
    metrics = (
        with_project(portfolio.tasks, portfolio, "end_date")
        .groupBy("employee_id")
        .agg(
            count("*").alias("task_count"),
            count_distinct("project_id").alias("project_count"),
            count_if(is_complete()).alias("complete_count"),
            count_if(~is_late()).alias("in_time_count"),
            count_if(is_late() & isnotnull("finish_time")).alias("finished_late_count"),
            count_if(isnull("finish_time")).alias("unfinished_count"),
        )
    )
    return portfolio.employees.join(metrics, "employee_id", "left").select(
        "employee_id",
        *coalesce_to_zero(*metrics.columns[1:]),
        percentage(col("in_time_count"), col("task_count")).alias("in_time_pct"),
    )


def manager_team_summary(portfolio: Portfolio) -> DataFrame:
    """Summarise the headcount, tasks and projects of each manager's direct reports.

    Each project's cost is counted once per team.
    """
    direct_reports = portfolio.employees.select("employee_id", "manager_id").dropna()
    existing_ids = portfolio.employees.select(col("employee_id").alias("manager_id"))
    team_sizes = direct_reports.groupBy("manager_id").agg(count("*").alias("team_size"))
    team_tasks = skew_join(portfolio.tasks, direct_reports, "employee_id")
    metrics = (
        with_project(team_tasks, portfolio, "end_date", "cost")
        .groupBy("manager_id", "project_id", "cost")
        .agg(count("*").alias("tasks"), count_if(is_late()).alias("late"))
        .groupBy("manager_id")
        .agg(
            F.sum("tasks").alias("task_count"),
            F.sum("late").alias("late_count"),
            count("*").alias("project_count"),
            money_sum(col("cost")).alias("project_cost"),
        )
    )
    teams = team_sizes.join(existing_ids, "manager_id").join(
        metrics, "manager_id", "left"
    )
    return teams.select(
        "manager_id", "team_size", *coalesce_to_zero(*metrics.columns[1:])
    )


def top_late_employees(portfolio: Portfolio, top_n: int = 3) -> DataFrame:
    """Return each company's ``top_n`` employees by late task count, breaking ties by lowest id.

    Spark applies the rank limit per partition before the shuffle, so large companies stay cheap.
    """
    late_counts = (
        with_project(portfolio.tasks, portfolio, "end_date")
        .where(is_late())
        .groupBy("employee_id")
        .agg(count("*").alias("late_count"))
    )
    staff = company_staff(portfolio, full_name().alias("employee_name"))
    window = Window.partitionBy("company_id").orderBy(desc("late_count"), "employee_id")
    return (
        staff.join(late_counts, "employee_id")
        .withColumn("place", F.row_number().over(window))
        .where(col("place") <= top_n)
        .select("company_id", "place", "employee_id", "employee_name", "late_count")
    )


def employee_peak_load(portfolio: Portfolio) -> DataFrame:
    """Compute each employee's peak number of concurrent tasks and when it was first reached.

    Uses a sweep line over start (+1) and finish (-1) events. Finishes sort first at equal
    timestamps, so a task that ends as another begins does not overlap it.
    """
    valid_tasks = portfolio.tasks.where(
        "finish_time IS NULL OR finish_time > accept_time"
    )
    events = valid_tasks.selectExpr(
        "employee_id",
        "task_id",
        "stack(2, accept_time, 1, finish_time, -1) AS (time, step)",
    ).where(isnotnull("time"))
    ordered_events = ordered_groups(
        events, ["employee_id"], ["time", "step", "task_id"]
    )
    peaks = (
        ordered_events.add(load=running_sum("step"))
        .rows.where("step = 1")
        .groupBy("employee_id")
        .agg(
            count("*").alias("task_count"),
            F.max("load").alias("peak_tasks"),
            min_by("time", struct(-col("load"), "time")).alias("peak_at"),
        )
    )
    return peaks.join(portfolio.employees.select("employee_id"), "employee_id")
