"""Compute the two derived columns: a person's ``age`` and a project's ``progress``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    current_date,
    isnotnull,
    isnull,
    lit,
    when,
)

from taskfolio.functions.amounts import coalesce_to_zero
from taskfolio.functions.dates import completed_years
from taskfolio.functions.tasks import is_complete, progress_percentage
from taskfolio.model import PERSON_TABLES
from taskfolio.operators.frames import union_all
from taskfolio.sources.portfolio import Portfolio
from taskfolio.sources.scratch import materialize


def age_on(as_of: date | Column | None = None) -> Column:
    """Return the completed years from ``birthday`` to ``as_of``, which defaults to today."""
    return completed_years(
        col("birthday"), current_date() if as_of is None else lit(as_of)
    )


def with_age(people: DataFrame, as_of: date | Column | None = None) -> DataFrame:
    """Add ``age`` at ``as_of`` after the ``birthday`` column, replacing any existing ``age``."""
    columns: list[Column | str] = [name for name in people.columns if name != "age"]
    columns.insert(columns.index("birthday") + 1, age_on(as_of).alias("age"))
    return people.select(columns)


def union_people(portfolio: Portfolio, *columns: str) -> DataFrame:
    """Union customers and employees, selecting ``table_name``, ``person_id`` and ``columns``."""
    return union_all(
        portfolio[table.name].select(
            lit(table.name).alias("table_name"),
            col(table.key).alias("person_id"),
            *columns,
        )
        for table in PERSON_TABLES
    )


def find_stale_ages(
    portfolio: Portfolio, loaded_on: date, as_of: date | None = None
) -> DataFrame:
    """Return the people whose age at ``loaded_on`` differs from their age at ``as_of``."""
    ages = {"stored_age": age_on(loaded_on), "age": age_on(as_of)}
    return (
        union_people(portfolio, "birthday").withColumns(ages).where("stored_age != age")
    )


def count_tasks_by_project(tasks: DataFrame) -> DataFrame:
    """Return ``task_count`` and ``complete_count`` for each project referenced by ``tasks``."""
    return tasks.groupBy("project_id").agg(
        count("*").alias("task_count"), count_if(is_complete()).alias("complete_count")
    )


def progress_by_project(projects: DataFrame, tasks: DataFrame) -> DataFrame:
    """Add ``task_count``, ``complete_count`` and the resulting ``progress`` to ``projects``."""
    counts = projects.join(count_tasks_by_project(tasks), "project_id", "left")
    counts = counts.select(
        *projects.columns, *coalesce_to_zero("task_count", "complete_count")
    )
    return counts.withColumn("progress", progress_percentage())


def with_progress(projects: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return ``projects`` with ``progress`` derived from ``tasks``."""
    return progress_by_project(projects, tasks).drop("task_count", "complete_count")


def projects_with_progress(portfolio: Portfolio) -> DataFrame:
    """Return the projects with their stored ``progress``, deriving it if the column is missing."""
    if "progress" in portfolio.projects.columns:
        return portfolio.projects
    return with_progress(portfolio.projects, portfolio.tasks)


def with_stored_progress(portfolio: Portfolio) -> Portfolio:
    """Derive and materialize ``progress`` if it is missing, so that reports can reuse it."""
    if "progress" in portfolio.projects.columns:
        return portfolio
    return portfolio.replace(projects=materialize(projects_with_progress(portfolio)))


def refresh_project_progress(
    stored: DataFrame, upserts: DataFrame, tasks: DataFrame, affected: DataFrame
) -> DataFrame:
    """Return the projects in ``upserts``, plus the ``stored`` ones whose progress has changed.

    Progress is recomputed for projects in ``affected.project_id`` and for upserted projects that
    have tasks. The rest keep their current value, which may have been supplied rather than derived.
    """
    ids = union_all(
        [affected.select("project_id"), upserts.selectExpr("project_id", "true AS own")]
    )
    ids = ids.groupBy("project_id").agg(
        bool_or(isnull("own")).alias("is_touched"), bool_or("own").alias("is_written")
    )
    # Spark pushes the semi join below the aggregate if there are few ids; otherwise it runs after.
    counts = count_tasks_by_project(tasks).join(ids, "project_id", "left_semi")
    df = union_all([stored, upserts.withColumn("own", lit(True))])
    df = df.join(ids.join(counts, "project_id", "left"), "project_id")
    needs_refresh = col("is_touched") | isnotnull("task_count")
    df = df.withColumn(
        "fresh", when(needs_refresh, progress_percentage()).otherwise(col("progress"))
    )
    changed = df.where("own OR (is_written IS NULL AND NOT fresh <=> progress)")
    return changed.withColumn("progress", col("fresh")).select(stored.columns)
