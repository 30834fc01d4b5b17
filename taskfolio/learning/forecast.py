"""Completion date forecasts for active projects.

A project is complete when its last task finishes. It therefore completes within a given horizon if
none of its open or future tasks finishes after that horizon:

* Open tasks are modeled with a survival curve of durations relative to the ``DurationModel``
  prediction. The curve is fitted on both finished and open (right-censored) tasks, and plateaus at
  the fraction that are never closed. A task open far longer than predicted is therefore treated as
  abandoned instead of delaying the project indefinitely.
* New tasks arrive until the deadline, at an uncertain rate estimated from the project's history.
* Stragglers (tasks accepted after the deadline) occur at the rate observed in projects whose
  deadline passed long ago.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log1p,
    make_dt_interval,
    product,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from taskfolio.functions.dates import (
    SECONDS_PER_DAY,
    days_between,
    timestamp_ntz_literal,
)
from taskfolio.functions.tasks import has_duration, is_complete
from taskfolio.learning.durations import DurationModel
from taskfolio.learning.survival import GRID, GRID_START, Curve, fit_survival_curves
from taskfolio.operators.joins import skew_join
from taskfolio.plans.staffing import with_project
from taskfolio.sources.portfolio import Portfolio
from taskfolio.sources.scratch import materialize

PERCENTILES = (10, 50, 90)
STRAGGLER_CUTOFF_DAYS = 180

LISTED_TASKS = 256
"""Maximum open tasks to collect into an array per project. Larger projects keep one row per task."""

_OFFSETS = sorted({0.0, *(float(round(1.2**step)) for step in range(46))})
"""Day offsets for the forecast horizons, applied after now and on both sides of the deadline."""


def get_tasks_as_of(tasks: DataFrame, as_of: datetime) -> DataFrame:
    """Return tasks accepted by ``as_of``, nulling ``finish_time`` and ``status`` if they finished later."""
    is_known = coalesce(col("finish_time") <= timestamp_ntz_literal(as_of), lit(True))
    masked_cols = {
        name: when(is_known, col(name)) for name in ("finish_time", "status")
    }
    return tasks.where(col("accept_time") <= timestamp_ntz_literal(as_of)).withColumns(
        masked_cols
    )


def forecast_finishes(portfolio: Portfolio, as_of: datetime) -> DataFrame:
    """Forecast the finish time and on-time probability of each project active at ``as_of``.

    A project is active if it has started and has time or an open task left, however overdue it is.
    ``finish_p50`` is the median forecast, and ``finish_p10`` and ``finish_p90`` bound an 80%
    prediction interval; each is null if it is over ten years after both ``as_of`` and the deadline.
    ``on_time_probability`` is the probability of finishing by ``end_date``.
    ``more_work_probability`` is the probability that any further task finishes; a low value means
    the project effectively ended with its last finished task. Finishes after ``as_of`` are ignored,
    so an earlier date can be used for backtesting.
    """
    now = timestamp_ntz_literal(as_of)
    tasks = _build_task_observations(portfolio, as_of)
    curves = fit_survival_curves(
        tasks.where(isnotnull("age")),
        ended=~col("is_open"),
        relative=log1p("age") - col("log_days"),
        absolute=log1p("age"),
    )
    straggler_curve = _fit_straggler_curve(tasks, now)
    projects = materialize(_get_active_projects(portfolio.projects, tasks, now))

    def task_done_prob(task: Column, days: Column) -> Column:
        return _open_task_done_probability(curves["relative"], task, days)

    is_pending = col("is_open") & (task_done_prob(col("task"), lit(0)) < 1)
    pending_tasks = tasks.withColumn("task", struct("age", "log_days")).where(
        is_pending
    )
    pending_tasks = materialize(
        skew_join(pending_tasks.select("project_id", "task"), projects, "project_id")
    )

    days = col("days")
    horizons = explode(_forecast_horizons(col("days_left"))).alias("days")
    new_tasks_done_prob = _new_tasks_done_probability(
        curves["absolute"], straggler_curve, days
    )
    is_small_project = col("open_tasks") <= LISTED_TASKS
    output_cols = [
        "project_id",
        "end_date",
        "open_tasks",
        "last_finish",
        "days_left",
        "days",
    ]

    # Each project has about 100 horizons. For small projects, explode after the join to avoid shuffling them.
    task_arrays = (
        pending_tasks.where(is_small_project)
        .groupBy("project_id")
        .agg(collect_list("task").alias("tasks"))
    )
    small_df = (
        projects.where(is_small_project)
        .join(task_arrays, "project_id", "left")
        .select("*", horizons)
    )
    joint_prob = aggregate(
        "tasks", lit(1.0), lambda acc, task: acc * task_done_prob(task, days)
    )
    small_df = small_df.select(
        *output_cols,
        (new_tasks_done_prob * coalesce(joint_prob, lit(1.0))).alias("over"),
    )

    joint_probs_df = (
        pending_tasks.where(~is_small_project)
        .select("*", horizons)
        .groupBy("project_id", "days")
    )
    joint_probs_df = joint_probs_df.agg(
        product(task_done_prob(col("task"), days)).alias("product")
    )
    large_df = projects.where(~is_small_project).select("*", horizons)
    large_df = large_df.join(joint_probs_df, ["project_id", "days"], "left").fillna(
        1.0, "product"
    )
    return _summarise_forecasts(
        small_df.union(
            large_df.select(*output_cols, new_tasks_done_prob * col("product"))
        ),
        now,
    )


def _build_task_observations(portfolio: Portfolio, as_of: datetime) -> DataFrame:
    """Return tasks with their predicted ``log_days`` and ``age`` in days at finish, or at ``as_of`` if open."""
    tasks = materialize(get_tasks_as_of(portfolio.tasks, as_of).drop("task_id"))
    is_open = isnull("finish_time") & ~is_complete()
    observed_until = when(is_open, timestamp_ntz_literal(as_of)).when(
        has_duration(), col("finish_time")
    )
    duration_model = DurationModel.fit(tasks, portfolio.employees)
    return materialize(
        with_project(duration_model.with_log_days(tasks), portfolio, "end_date").select(
            "project_id",
            "end_date",
            (col("accept_time") > col("end_date")).alias("is_straggler"),
            "finish_time",
            "log_days",
            is_open.alias("is_open"),
            days_between(col("accept_time"), observed_until).alias("age"),
        )
    )


def _fit_straggler_curve(tasks: DataFrame, now: Column) -> Curve:
    """Estimate the fraction of tasks that are stragglers and exceed a given deadline overrun, in ln(1 + days)."""
    historical_tasks = tasks.where(
        days_between(col("end_date"), now) > STRAGGLER_CUTOFF_DAYS
    )
    overrun = log1p(days_between(col("end_date"), col("finish_time")))
    overrun = coalesce(when(col("is_straggler"), overrun), lit(GRID_START))
    return fit_survival_curves(historical_tasks, ended=lit(True), overrun=overrun)[
        "overrun"
    ]


def _get_active_projects(
    projects: DataFrame, tasks: DataFrame, now: Column
) -> DataFrame:
    """Return the projects that have started and have either time or open tasks left."""
    task_stats = tasks.groupBy("project_id").agg(
        count("*").alias("task_count"),
        count_if("is_open").alias("open_tasks"),
        F.max("finish_time").alias("last_finish"),
    )
    started_projects = projects.where(col("start_date") <= now).select(
        "project_id",
        "end_date",
        greatest(days_between(col("start_date"), now), lit(1)).alias("days_run"),
        greatest(days_between(now, col("end_date")), lit(0)).alias("days_left"),
        greatest(days_between(col("end_date"), now), lit(0)).alias("days_overdue"),
    )
    project_stats = started_projects.join(task_stats, "project_id", "left").fillna(
        0, ["task_count", "open_tasks"]
    )
    return project_stats.where("days_left > 0 OR open_tasks > 0")


def _forecast_horizons(days_left: Column) -> Column:
    offsets = lit(np.array(_OFFSETS))
    candidates = transform(offsets, lambda d: array(d, days_left - d, days_left + d))
    return F.filter(array_distinct(flatten(candidates)), lambda days: days >= 0)


def _open_task_done_probability(survival: Curve, task: Column, days: Column) -> Column:
    """Return the probability that an open task either finishes within ``days`` or never finishes."""

    def survival_at(age: Column) -> Column:
        return survival.at(log1p(age) - task["log_days"])

    never_finish_prob = float(survival.values[-1])
    finish_later_prob = try_divide(
        survival_at(task["age"] + days) - never_finish_prob, survival_at(task["age"])
    )
    return 1 - zeroifnull(finish_later_prob)


def _new_tasks_done_probability(
    survival: Curve, straggler_curve: Curve, days: Column
) -> Column:
    """Return the probability that no future task finishes after ``days``.

    ``exposure`` is the number of days' worth of new tasks expected to finish after that horizon.
    Arrivals are Poisson with a gamma-distributed rate, so their count is negative binomial.
    """
    finish_later_probs = survival.values - survival.values[-1]
    bin_widths = np.diff(np.maximum(np.expm1(GRID), 0), prepend=0)
    integral = Curve(np.cumsum(finish_later_probs * bin_widths))
    days_past_deadline = days - col("days_left")
    overrun = greatest(days_past_deadline, lit(0)) + col("days_overdue")
    exposure = (
        integral.at(log1p(days))
        - integral.at(log1p(greatest(days_past_deadline, lit(0))))
        + greatest(-days_past_deadline, lit(0)) * float(finish_later_probs[0])
        + (col("days_run") + col("days_left")) * straggler_curve.at(log1p(overrun))
    )
    return F.pow(1 + exposure / col("days_run"), -(col("task_count") + 0.5))


def _summarise_forecasts(horizon_probs: DataFrame, now: Column) -> DataFrame:
    days, done_prob = col("days"), col("over")

    def finish_percentile(percentile: int) -> Column:
        days_needed = F.min(when(done_prob >= percentile / 100, days))
        whole_days = floor(days_needed).cast("int")
        seconds = F.round((days_needed - whole_days) * SECONDS_PER_DAY)
        projected_finish = now + make_dt_interval(days=whole_days, secs=seconds)
        last_finish = coalesce("last_finish", now)
        return (
            when(days_needed == 0, last_finish)
            .otherwise(projected_finish)
            .alias(f"finish_p{percentile}")
        )

    missed_deadline = col("last_finish") > col("end_date")
    on_time_prob = F.max(when(days == col("days_left"), least(done_prob, lit(1.0))))
    forecasts = horizon_probs.groupBy(
        "project_id", "end_date", "open_tasks", "last_finish"
    ).agg(
        *[finish_percentile(percentile) for percentile in PERCENTILES],
        when(missed_deadline, 0.0).otherwise(on_time_prob).alias("on_time_probability"),
        greatest(1 - F.min(done_prob), lit(0.0)).alias("more_work_probability"),
    )
    return forecasts.drop("last_finish").withColumn("as_of", now)
