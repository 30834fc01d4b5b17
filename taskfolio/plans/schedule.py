"""Schedule analyses: schedule health, burn-up, backlog, task durations and timeliness."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    grouping_id,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    when,
)

from taskfolio.functions import dates
from taskfolio.functions.amounts import HUNDREDTH, percentage
from taskfolio.functions.tasks import duration_seconds, has_duration, is_late
from taskfolio.model import MONEY, PERCENT
from taskfolio.operators.frames import union_all
from taskfolio.operators.ordered import group_size, ordered_groups, row_number
from taskfolio.plans.derived import projects_with_progress
from taskfolio.plans.staffing import company_tasks, with_project
from taskfolio.sources.portfolio import Portfolio


def schedule_health(portfolio: Portfolio, as_of: date) -> DataFrame:
    """Compute each project's progress, elapsed time percentage, earned value and state."""
    now = dates.timestamp_ntz_literal(as_of)
    start = col("start_date")
    end = col("end_date")
    progress = col("progress")
    raw_elapsed = percentage(
        dates.exact_seconds(start, now), dates.exact_seconds(start, end)
    )
    elapsed = (
        when(end <= now, 100).when(start >= now, 0).otherwise(raw_elapsed).cast(PERCENT)
    )
    state = (
        when(progress == 100, "done")
        .when(end < now, "overdue")
        .when(start > now, "not_started")
        .when(progress < elapsed, "behind")
        .otherwise("on_track")
    )
    return projects_with_progress(portfolio).select(
        "project_id",
        "progress",
        elapsed.alias("elapsed"),
        (col("cost") * progress * HUNDREDTH).cast(MONEY).alias("earned_value"),
        state.alias("state"),
    )


def project_burnup(portfolio: Portfolio) -> DataFrame:
    """Count accepted and finished tasks per project and week, with running totals.

    The window runs over weekly aggregates, so partition size is bounded by the number of weeks.
    """
    events = portfolio.tasks.selectExpr(
        "project_id",
        "stack(2, accept_time, true, finish_time, false) AS (time, is_start)",
    )
    weekly_counts = (
        events.where(isnotnull("time"))
        .groupBy("project_id", dates.week_start(col("time")).alias("week_start"))
        .agg(
            count_if("is_start").alias("accepted"),
            count_if(~col("is_start")).alias("finished"),
        )
    )
    window = Window.partitionBy("project_id").orderBy("week_start")
    return weekly_counts.join(
        portfolio.projects.select("project_id"), "project_id"
    ).withColumns(
        {f"{name}_total": F.sum(name).over(window) for name in ("accepted", "finished")}
    )


def company_backlog(portfolio: Portfolio, until: date) -> DataFrame:
    """Count each company's open and overdue tasks at the start of every month up to ``until``.

    To avoid exploding tasks into one row per open month, each task emits a +1 delta in its first
    open month and a -1 delta in the month after its last. A running sum then gives the counts.
    """
    cutoff_month = dates.month_index(lit(until))
    accept_month, finish_month, deadline_month = (
        dates.month_index(col(name))
        for name in ("accept_time", "finish_time", "end_date")
    )
    intervals = with_project(company_tasks(portfolio), portfolio, "end_date").select(
        "company_id",
        (accept_month + 1).alias("opens"),
        (greatest(accept_month, deadline_month) + 1).alias("falls_due"),
        (least(finish_month, cutoff_month) + 1).alias("closes"),
    )
    deltas = intervals.where("opens < closes").selectExpr(
        "company_id",
        "stack(3, opens, 1, 0, least(falls_due, closes), 0, 1, closes, -1, -1)"
        " AS (month, open_step, overdue_step)",
    )
    window = Window.partitionBy("company_id").orderBy("month")
    running_totals = deltas.groupBy("company_id", "month").agg(
        F.sum(F.sum("open_step")).over(window).alias("open_count"),
        F.sum(F.sum("overdue_step")).over(window).alias("overdue_count"),
        (lead("month").over(window) - 1).alias("last_month"),
    )
    monthly_counts = running_totals.where("open_count > 0").withColumn(
        "month", explode(sequence("month", "last_month"))
    )
    month_start = dates.month_from_index(col("month")).alias("month_start")
    return monthly_counts.select(
        "company_id", month_start, "open_count", "overdue_count"
    )


def project_task_durations(portfolio: Portfolio) -> DataFrame:
    """Compute the exact median, 90th percentile, maximum and mean task duration per project.

    Percentiles use the nearest-rank method, so each is an observed task duration.
    """
    durations = portfolio.tasks.where(has_duration()).select(
        "project_id", "task_id", duration_seconds().alias("seconds")
    )
    ranked = ordered_groups(durations, ["project_id"], ["seconds", "task_id"]).add(
        place=row_number(), size=group_size()
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("place") * 100 >= col("size") * percent, col("seconds")))

    duration_stats = ranked.rows.groupBy("project_id").agg(
        count("*").alias("task_count"),
        percentile(50).alias("median_seconds"),
        percentile(90).alias("p90_seconds"),
        F.max("seconds").alias("max_seconds"),
        avg("seconds").alias("mean_seconds"),
    )
    return duration_stats.join(portfolio.projects.select("project_id"), "project_id")


def timeliness_rollup(portfolio: Portfolio) -> DataFrame:
    """Roll up late task and distinct project counts by department, by company and overall."""
    task_counts = (
        with_project(company_tasks(portfolio), portfolio, "end_date")
        .groupBy("company_id", "department_id", "project_id")
        .agg(count("*").alias("tasks"), count_if(is_late()).alias("late"))
    )
    # A rollup over empty input has no grand total, so always include a row of zero counts.
    zero_row = task_counts.sparkSession.sql("SELECT 0L AS tasks, 0L AS late")
    level = when(grouping_id() == 0, "department").when(grouping_id() == 1, "company")
    totals = (
        union_all([task_counts, zero_row])
        .rollup("company_id", "department_id")
        .agg(
            level.otherwise("all").alias("level"),
            F.sum("tasks").alias("task_count"),
            F.sum("late").alias("late_count"),
            count_distinct("project_id").alias("project_count"),
        )
    )
    return totals.where("task_count > 0 OR level = 'all'").select(
        "level",
        "company_id",
        "department_id",
        "task_count",
        "late_count",
        "project_count",
        percentage(col("late_count"), col("task_count")).alias("late_pct"),
    )
