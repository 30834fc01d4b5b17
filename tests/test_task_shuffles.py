"""Tests that forecasting does not shuffle horizons or repartition tasks by ID or name."""

from datetime import timedelta

from taskfolio import read_portfolio
from taskfolio.learning import forecast
from taskfolio.learning.durations import DurationModel
from taskfolio.plans.changes import apply_latest_changes, get_latest_changes
from tests import small
from tests.shuffles import NO_BROADCAST_CONF, count_shuffled_rows
from tests.support import (
    to_multiset,
    get_physical_plan,
    settings,
    make_table_df,
    write_export,
)


def test_unchanged_tasks_are_not_shuffled(spark):
    tasks_df = make_table_df(
        spark, "tasks", [small.make_task(f"T{n}") for n in range(2_000)]
    )
    changes = [
        small.delete(1, "T1"),
        small.upsert(2, small.make_task("T2", status="Complete")),
    ]
    with settings(spark, NO_BROADCAST_CONF):
        merged_df = apply_latest_changes(
            tasks_df, get_latest_changes(make_table_df(spark, "task_changes", changes))
        )
        assert count_shuffled_rows(merged_df) < 50
        statuses = [(row.task_id, row.status) for row in merged_df.collect()]
    unchanged_statuses = [(f"T{n}", "Queued") for n in range(2_000) if n not in (1, 2)]
    assert sorted(statuses) == sorted([*unchanged_statuses, ("T2", "Complete")])


def test_small_name_lookup_does_not_shuffle_tasks_by_name(spark, small_portfolio):
    model = DurationModel.fit(small_portfolio.tasks, small_portfolio.employees)
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(model.with_log_days(small_portfolio.tasks))
    assert "hashpartitioning(task_name" not in plan


def test_horizons_are_not_shuffled_and_large_project_fallback_matches(
    spark, tmp_path, monkeypatch
):
    finish_times = [small.START + timedelta(days=1 + n % 37) for n in range(100)]
    tasks = [
        small.make_task(f"T{n}", f"P{n % 40}", finish=finish)
        for n, finish in enumerate(finish_times)
    ]
    as_of = small.START + timedelta(days=60)
    tasks += [
        small.make_task(f"open{n}", f"P{n % 30}", accept_time=as_of) for n in range(70)
    ]
    tables = {
        "employees": [small.make_employee("E1")],
        "projects": [small.make_project(f"P{n}") for n in range(40)],
        "tasks": [{**task, "task_name": "Weld"} for task in tasks],
    }
    portfolio = read_portfolio(spark, write_export(tmp_path / "export", tables))
    baseline_df = forecast.forecast_finishes(portfolio, as_of)
    assert count_shuffled_rows(baseline_df) < 400 and baseline_df.count() == 40
    monkeypatch.setattr(forecast, "LISTED_TASKS", -1)
    assert to_multiset(forecast.forecast_finishes(portfolio, as_of)) == to_multiset(
        baseline_df
    )
