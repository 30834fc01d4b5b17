"""Queries that train the models on a full export folder.

Predictive models train on rows that started before ``TRAINING_END`` and score the rest, so the
results reflect holdout performance. Models are saved to the new folder ``save_to``, which defaults
to a folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from taskfolio.functions.dates import timestamp_ntz_literal
from taskfolio.functions.tasks import duration_seconds, has_duration, is_late
from taskfolio.learning.costs import CostModel, get_funded_projects
from taskfolio.learning.durations import DurationModel, LatenessModel
from taskfolio.learning.forecast import forecast_finishes
from taskfolio.learning.scoring import get_tasks_past_deadline
from taskfolio.learning.segments import segment_customers
from taskfolio.learning.teams import discover_teams, recommend_staff
from taskfolio.model import EXPORT_DATE
from taskfolio.plans.changes import apply_latest_changes, get_latest_changes
from taskfolio.sources.portfolio import read_feed, read_portfolio
from taskfolio.sources.scratch import new_scratch_path, materialize

TRAINING_END = date(2024, 7, 1)


def _train_test_split(rows: DataFrame, time_col: str) -> tuple[DataFrame, DataFrame]:
    is_training = col(time_col) < timestamp_ntz_literal(TRAINING_END)
    return rows.where(is_training), rows.where(~is_training)


def task_duration_model(
    spark: SparkSession, folder: str, save_to: str | None = None
) -> DataFrame:
    """Return the actual and predicted duration of each finished task in the test set."""
    portfolio = read_portfolio(spark, folder)
    train_df, test_df = _train_test_split(
        portfolio.tasks.where(has_duration()), "accept_time"
    )
    model = DurationModel.fit(train_df, portfolio.employees)
    model.save(save_to or new_scratch_path(spark, "duration-model"))
    return model.predict(test_df).select(
        "task_id", duration_seconds().alias("actual_seconds"), "predicted_seconds"
    )


def late_task_model(
    spark: SparkSession, folder: str, save_to: str | None = None
) -> DataFrame:
    """Return ``is_late`` and ``late_probability`` for each test set task whose deadline has passed."""
    portfolio = read_portfolio(spark, folder)
    train_df, test_df = _train_test_split(
        get_tasks_past_deadline(portfolio, EXPORT_DATE), "accept_time"
    )
    model = LatenessModel.fit(train_df, portfolio.employees)
    model.save(save_to or new_scratch_path(spark, "lateness-model"))
    scored = model.predict(test_df)
    return scored.select("task_id", is_late().alias("is_late"), "late_probability")


def project_cost_model(
    spark: SparkSession, folder: str, save_to: str | None = None
) -> DataFrame:
    """Return the actual and predicted cost of each test set project with a positive cost and fund."""
    projects = materialize(
        get_funded_projects(read_portfolio(spark, folder)).where("cost > 0")
    )
    train_df, test_df = _train_test_split(projects, "start_date")
    model = CostModel.fit(train_df)
    model.save(save_to or new_scratch_path(spark, "cost-model"))
    return model.predict(test_df).select("project_id", "cost", "predicted_cost")


def staffing_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five new employees per project, based on tasks accepted before ``TRAINING_END``."""
    portfolio = read_portfolio(spark, folder)
    train_df, _ = _train_test_split(portfolio.tasks, "accept_time")
    return recommend_staff(portfolio.replace(tasks=train_df))


def team_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Return each employee's informal team."""
    return discover_teams(read_portfolio(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments."""
    return segment_customers(read_portfolio(spark, folder))


def project_finish_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the finish time of each project that is active at the end of the change log."""
    portfolio = read_portfolio(spark, folder)
    changes = read_feed(spark, folder, "task_changes")
    as_of = changes.agg(
        greatest(F.max("received_at"), timestamp_ntz_literal(EXPORT_DATE))
    ).first()[0]
    tasks = apply_latest_changes(portfolio.tasks, get_latest_changes(changes))
    return forecast_finishes(portfolio.replace(tasks=tasks), as_of)
