"""Model training on all available data, and batch scoring with the saved models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from taskfolio.functions.dates import timestamp_ntz_literal
from taskfolio.learning.costs import CostModel, get_funded_projects
from taskfolio.learning.durations import LatenessModel
from taskfolio.plans.staffing import with_project
from taskfolio.sources.portfolio import Portfolio
from taskfolio.sources.scratch import materialize, scratch_scope


def get_tasks_past_deadline(portfolio: Portfolio, as_of: date) -> DataFrame:
    """Return the tasks due by ``as_of``, whose lateness is therefore known, with their ``end_date``."""
    tasks = with_project(portfolio.tasks, portfolio, "end_date")
    return tasks.where(col("end_date") <= timestamp_ntz_literal(as_of))


def train_models(
    portfolio: Portfolio, models: str, known_on: date | None = None
) -> None:
    """Train the duration, lateness and cost models and save them to the new folder ``models``.

    ``known_on`` is the date up to which the tables are current (default: today).
    """
    with scratch_scope(portfolio.tasks.sparkSession):
        training_tasks = get_tasks_past_deadline(portfolio, known_on or date.today())
        LatenessModel.fit(training_tasks, portfolio.employees).save(f"{models}/tasks")
        CostModel.fit(materialize(get_funded_projects(portfolio))).save(
            f"{models}/projects"
        )


def score_open_tasks(portfolio: Portfolio, models: str) -> DataFrame:
    """Predict each unfinished task's duration and probability of being late."""
    model = LatenessModel.load(portfolio.tasks.sparkSession, f"{models}/tasks")
    open_tasks = with_project(
        portfolio.tasks.where("finish_time IS NULL"), portfolio, "end_date"
    )
    scored = model.predict(model.durations.predict(open_tasks))
    return scored.select("task_id", "predicted_seconds", "late_probability")


def score_projects(portfolio: Portfolio, models: str) -> DataFrame:
    """Predict the cost of each project whose requirement has a fund."""
    model = CostModel.load(portfolio.projects.sparkSession, f"{models}/projects")
    return model.predict(get_funded_projects(portfolio)).select(
        "project_id", "cost", "predicted_cost"
    )
