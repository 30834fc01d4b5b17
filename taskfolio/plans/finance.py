"""Funds and costs by requirement, customer and company."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from taskfolio.functions.amounts import HUNDREDTH, money_sum, coalesce_to_zero
from taskfolio.functions.tasks import is_complete, is_late, progress_percentage
from taskfolio.model import MONEY
from taskfolio.operators.joins import skew_join
from taskfolio.operators.ordered import group_sum, ordered_groups, row_number
from taskfolio.plans.staffing import count_company_project_tasks, with_project
from taskfolio.sources.portfolio import Portfolio
from taskfolio.sources.scratch import materialize


def _aggregate_projects_by_requirement(projects: DataFrame) -> DataFrame:
    return projects.groupBy("requirement_id").agg(
        count("*").alias("project_count"), money_sum(col("cost")).alias("total_cost")
    )


def requirement_funding(portfolio: Portfolio) -> DataFrame:
    """Compare each requirement's fund with its project costs. Zero remaining is not over budget."""
    totals = _aggregate_projects_by_requirement(portfolio.projects)
    return (
        portfolio.requirements.join(totals, "requirement_id", "left")
        .select(
            "requirement_id",
            "customer_id",
            "fund",
            *coalesce_to_zero("project_count", "total_cost"),
        )
        .withColumn("remaining", col("fund") - col("total_cost"))
        .withColumn("over_budget", col("remaining") < 0)
    )


def customer_portfolio(portfolio: Portfolio) -> DataFrame:
    """Return each customer's total funds, costs, task counts and overall progress.

    Each level is aggregated before joining to its parent to avoid double-counting funds or costs.
    """
    task_totals = (
        with_project(portfolio.tasks, portfolio, "requirement_id", "end_date")
        .groupBy("requirement_id")
        .agg(
            count("*").alias("task_count"),
            count_if(is_late()).alias("late_count"),
            count_if(is_complete()).alias("complete_count"),
        )
    )
    sum_columns = ("project_count", "total_cost", "task_count", "late_count")
    totals = (
        portfolio.requirements.join(
            _aggregate_projects_by_requirement(portfolio.projects),
            "requirement_id",
            "left",
        )
        .join(task_totals, "requirement_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("requirement_count"),
            money_sum(col("fund")).alias("total_fund"),
            *[F.sum(name).alias(name) for name in (*sum_columns, "complete_count")],
        )
    )
    return portfolio.customers.join(totals, "customer_id", "left").select(
        "customer_id",
        *coalesce_to_zero("requirement_count", "total_fund", *sum_columns),
        progress_percentage().alias("progress"),
    )


def company_totals(companies: DataFrame, task_counts: DataFrame) -> DataFrame:
    """Add ``count_company_project_tasks`` totals to ``companies``; those without tasks get zeros.

    ``cost_per_task`` counts a project's cost once for each of the company's tasks on it, matching
    the company summary report. ``cost_per_project`` counts it once per project.
    """
    totals = task_counts.groupBy("company_id").agg(
        F.sum("task_count").alias("task_count"),
        count("*").alias("project_count"),
        money_sum(col("cost") * col("task_count")).alias("cost_per_task"),
        money_sum(col("cost")).alias("cost_per_project"),
    )
    return companies.join(totals, "company_id", "left").select(
        *companies.columns, *coalesce_to_zero(*totals.columns[1:])
    )


def company_cost_recheck(portfolio: Portfolio) -> DataFrame:
    """Compute how much the company summary overstates each company's cost by counting per task."""
    totals = company_totals(
        portfolio.companies.select("company_id"), count_company_project_tasks(portfolio)
    )
    return totals.withColumn(
        "overstatement", col("cost_per_task") - col("cost_per_project")
    )


def company_cost_allocation(portfolio: Portfolio) -> DataFrame:
    """Allocate each project's cost to its companies by task count, preserving the exact total.

    Uses the largest remainder method: allocations are rounded down, and the leftover cents go to
    the companies with the largest remainders. Ties go to the lower ``company_id``.
    """
    counts = materialize(count_company_project_tasks(portfolio))
    totals = counts.groupBy("project_id").agg(
        F.sum("task_count").alias("project_tasks")
    )
    project_tasks = col("project_tasks")
    # A share in cents is ``numerator / project_tasks``; deferring the division keeps it exact.
    numerator = (F.abs("cost") * 100).cast("decimal(19,0)") * col("task_count")
    remainders = skew_join(counts, totals, "project_id").withColumn(
        "loss", -(numerator % project_tasks)
    )
    ranked = ordered_groups(remainders, ["project_id"], ["loss", "company_id"]).add(
        place=row_number(), total_loss=group_sum("loss")
    )
    extra_cent = (col("place") * project_tasks <= -col("total_loss")).cast("int")
    cents = ((numerator + col("loss")) / project_tasks).cast(
        "decimal(19,0)"
    ) + extra_cent
    allocated = when(col("cost") < 0, -cents).otherwise(cents) * HUNDREDTH
    return ranked.rows.select(
        "project_id",
        "company_id",
        "task_count",
        allocated.cast(MONEY).alias("allocated_cost"),
    )
