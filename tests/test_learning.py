"""Model tests: holdout accuracy, recovery of known structure, persistence and empty training data."""

import random
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import lit

from taskfolio import read_portfolio
from taskfolio.crosscheck import get_duckdb_sql
from taskfolio.learning import queries
from taskfolio.learning.costs import CostModel, get_funded_projects
from taskfolio.learning.durations import DurationModel, LatenessModel
from taskfolio.learning.forecast import forecast_finishes
from taskfolio.learning.teams import propagate_team_labels, vote
from taskfolio.operators.parallel import run_concurrently
from taskfolio.plans.staffing import get_assignments, with_project
from tests import small
from tests.support import (
    to_multiset,
    connect_duckdb,
    make_table_df,
    to_sorted_strings,
    write_export,
)

TRAINING_FILTER = "accept_time < '2024-07-01'"
TASK_JOIN_SQL = (
    "tasks JOIN projects USING (project_id) JOIN employees USING (employee_id)"
)


def _backtest_forecast(spark, export):
    return forecast_finishes(read_portfolio(spark, export), datetime(2024, 1, 1))


@pytest.fixture(scope="module")
def generated(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def result_of(spark, generated):
    """Train all models concurrently on the generated export; return a query-to-pandas lookup."""
    model_queries = [
        queries.task_duration_model,
        queries.late_task_model,
        queries.project_cost_model,
        queries.staffing_recommendations,
        queries.customer_segments,
        queries.project_finish_forecast,
        _backtest_forecast,
    ]

    def run_query(query):
        return query(spark, generated).toArrow().to_pandas()

    with ThreadPoolExecutor(len(model_queries)) as pool:
        futures = {query: pool.submit(run_query, query) for query in model_queries}
    return lambda query: futures[query].result()


def _query_scalar(export, sql):
    return float(connect_duckdb(export).sql(sql).fetchall()[0][0])


def test_duration_model_beats_median_baseline(result_of, generated):
    predictions = result_of(queries.task_duration_model)
    median = _query_scalar(
        generated,
        f"""SELECT median(epoch(finish_time - accept_time)) FROM tasks
        WHERE finish_time >= accept_time AND {TRAINING_FILTER}""",
    )

    def mean_abs_log_error(seconds):
        return np.abs(
            np.log1p(seconds / 86_400) - np.log1p(predictions.actual_seconds / 86_400)
        ).mean()

    holdout_count_sql = f"SELECT count(*) FROM tasks WHERE finish_time >= accept_time AND NOT {TRAINING_FILTER}"
    assert len(predictions) == _query_scalar(generated, holdout_count_sql)
    assert (predictions.predicted_seconds >= 0).all()
    assert mean_abs_log_error(
        predictions.predicted_seconds
    ) <= 0.55 * mean_abs_log_error(median)


def test_duration_model_learns_and_persists_large_vocabulary(
    spark, small_portfolio, tmp_path
):
    def make_finished_task(task_index, word_index):
        finish = small.START + timedelta(days=100 if word_index % 2 else 1)
        name = f"Check w{word_index}" + f" v{word_index}" * (word_index % 3 == 0)
        return small.make_task(f"T{task_index}", task_name=name, finish=finish)

    tasks_df = make_table_df(
        spark, "tasks", [make_finished_task(i, i % 6000) for i in range(18_000)]
    )
    DurationModel.fit(tasks_df, small_portfolio.employees).save(str(tmp_path))
    predictions = (
        DurationModel.load(spark, str(tmp_path)).predict(tasks_df).toArrow().to_pandas()
    )
    ratios = (
        predictions.predicted_seconds
        / (predictions.finish_time - predictions.accept_time).dt.total_seconds()
    )
    assert len(predictions) == 18_000 and ratios.between(0.7, 1.4).all()


def test_lateness_model_meets_auc_and_brier_score_thresholds(result_of):
    predictions = result_of(queries.late_task_model)
    late_count = predictions.is_late.sum()
    on_time_count = (~predictions.is_late).sum()
    late_ranks = predictions.late_probability.rank()[predictions.is_late]
    auc = (late_ranks.sum() - late_count * (late_count + 1) / 2) / (
        late_count * on_time_count
    )
    assert predictions.late_probability.between(0, 1).all()
    assert auc >= 0.85
    assert (
        (predictions.late_probability - predictions.is_late) ** 2
    ).mean() <= 0.5 * predictions.is_late.var()


def test_cost_model_beats_median_baseline(result_of, generated):
    predictions = result_of(queries.project_cost_model)
    median = _query_scalar(
        generated, "SELECT median(cost) FROM projects WHERE start_date < '2024-07-01'"
    )

    def median_abs_log_error(cost):
        return np.abs(np.log(cost / predictions.cost.astype(float))).median()

    assert np.isfinite(np.log(predictions.predicted_cost)).all()
    assert median_abs_log_error(
        predictions.predicted_cost
    ) <= 0.25 * median_abs_log_error(median)


def _get_employees_by_project(export, condition):
    assignments = connect_duckdb(export).sql(
        f"SELECT project_id, employee_id FROM {TASK_JOIN_SQL} WHERE {condition}"
    )
    staff_by_project = defaultdict(set)
    for project, employee in assignments.fetchall():
        staff_by_project[project].add(employee)
    return staff_by_project


def _assert_complete_unseen_recommendations(recommendations, staff_by_project):
    all_employees = set().union(*staff_by_project.values())
    assert set(recommendations.project_id) == {
        project
        for project in staff_by_project
        if all_employees - staff_by_project[project]
    }
    for project, project_recs in recommendations.sort_values("place").groupby(
        "project_id"
    ):
        candidates = all_employees - staff_by_project[project]
        assert list(project_recs.place) == list(range(1, min(5, len(candidates)) + 1))
        assert len(set(project_recs.employee_id) & candidates) == len(project_recs)
        assert project_recs.score.is_monotonic_decreasing


def test_staffing_recommendations_meet_holdout_hit_rate(result_of, generated):
    recommendations = result_of(queries.staffing_recommendations)
    train_staff = _get_employees_by_project(generated, TRAINING_FILTER)
    holdout_staff = _get_employees_by_project(generated, f"NOT {TRAINING_FILTER}")
    _assert_complete_unseen_recommendations(recommendations, train_staff)
    known_employees = set().union(*train_staff.values())
    recommended_staff = recommendations.groupby("project_id").employee_id.agg(set)
    new_staff = {
        project: (holdout_staff[project] & known_employees) - train_staff[project]
        for project in train_staff
    }
    hits = [
        bool(employees & recommended_staff[project])
        for project, employees in new_staff.items()
        if employees
    ]
    assert np.mean(hits) >= 0.6


def test_recommends_all_remaining_employees_when_few_candidates_exist(spark, tmp_path):
    staff = {"P1": range(12), "P2": range(10), "P3": [0]}
    tables = {
        **small.TABLES,
        "employees": [
            small.make_employee(f"E{n}", department=f"D{n}") for n in range(13)
        ],
        "tasks": [
            small.make_task(f"T{project}{n}", project, f"E{n}")
            for project in staff
            for n in staff[project]
        ],
    }
    export = write_export(tmp_path, tables)
    recommendations = (
        queries.staffing_recommendations(spark, export).toArrow().to_pandas()
    )
    _assert_complete_unseen_recommendations(
        recommendations, _get_employees_by_project(export, TRAINING_FILTER)
    )


def test_customer_segments_are_compact_and_ordered_by_total_fund(result_of):
    customers = result_of(queries.customer_segments)
    raw_features = customers[
        ["requirement_count", "project_count", "total_fund"]
    ].astype(float)
    features = np.log1p(raw_features.clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.sort_values("total_fund").index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(customers)), customers.segment].sum()
        <= 0.4 * features.size
    )


def test_community_detection_recovers_teams_despite_shared_project(spark, tmp_path):
    rng = random.Random(0)
    teams = [[f"E{team}{member}" for member in range(6)] for team in range(8)]
    project_staff = [rng.sample(team, 5) for team in teams for _ in range(8)]
    project_staff += [[rng.choice(a), rng.choice(b)] for a, b in zip(teams, teams[1:])]
    project_staff += [sum(teams, []), ["solo"]]
    employee_ids = [*sum(teams, []), "solo", "idle"]
    tables = {
        "employees": [
            small.make_employee(key, department=f"D{n % 2}")
            for n, key in enumerate(employee_ids)
        ],
        "projects": [small.make_project(f"P{n}") for n in range(len(project_staff))],
        "tasks": [
            small.make_task(f"T{n}{e}", f"P{n}", e)
            for n, members in enumerate(project_staff)
            for e in members
        ],
    }
    communities_df = queries.team_communities(spark, write_export(tmp_path, tables))
    expected = [f"{member} {team[0]} 6 2" for team in teams for member in team]
    columns = ("employee_id", "team_id", "team_size", "department_count")
    assert to_sorted_strings(communities_df, *columns) == [
        *expected,
        "idle idle 1 1",
        "solo solo 1 1",
    ]


def test_team_label_propagation_converges(spark, data_dir):
    assignments_df = get_assignments(
        read_portfolio(spark, str(data_dir / "sf0.001"))
    ).drop("task_count")
    assert (
        vote(assignments_df, propagate_team_labels(assignments_df))
        .where("label != before")
        .isEmpty()
    )


def test_backtested_forecast_beats_deadline_baseline(result_of, generated):
    last_finish_sql = (
        "SELECT project_id, max(finish_time) AS finish FROM tasks GROUP BY ALL"
    )
    actuals = (
        connect_duckdb(generated).sql(last_finish_sql).to_arrow_table().to_pandas()
    )
    forecasts = result_of(_backtest_forecast).merge(actuals).dropna()
    likely_finished = (forecasts.end_date <= forecasts.as_of) & (
        forecasts.more_work_probability < 0.5
    )
    assert (forecasts.finish == forecasts.finish_p50)[likely_finished].mean() >= 0.9
    forecasts = forecasts[~likely_finished]
    on_time = forecasts.finish <= forecasts.end_date
    assert len(forecasts) > 150
    assert (
        0.7
        <= forecasts.finish.between(forecasts.finish_p10, forecasts.finish_p90).mean()
        <= 0.9
    )
    assert (forecasts.finish - forecasts.finish_p50).abs().mean() < (
        forecasts.finish - forecasts.end_date
    ).abs().mean()
    assert ((forecasts.on_time_probability - on_time) ** 2).mean() < 0.9 * on_time.var()


def test_forecast_covers_active_and_overdue_projects_with_ordered_quantiles(
    result_of, generated
):
    forecasts = result_of(queries.project_finish_forecast)
    as_of = forecasts.as_of[0]
    active_count_sql = f"SELECT count(*) FROM projects WHERE start_date <= '{as_of}' AND end_date > '{as_of}'"
    assert forecasts.project_id.is_unique
    assert (forecasts.end_date > as_of).sum() == _query_scalar(
        generated, active_count_sql
    )
    overdue_count_sql = f"""SELECT count(DISTINCT project_id)
        FROM ({get_duckdb_sql("task_changes_merge")}) JOIN projects USING (project_id)
        WHERE greatest(start_date, end_date, accept_time) <= '{as_of}'
        AND (finish_time > '{as_of}' OR finish_time IS NULL AND status IS DISTINCT FROM 'Complete')"""
    assert (forecasts.end_date <= as_of).sum() == _query_scalar(
        generated, overdue_count_sql
    )
    quantiles = forecasts.filter(like="finish_p").fillna(as_of + timedelta(days=36_500))
    assert quantiles.finish_p50.between(
        quantiles.finish_p10, quantiles.finish_p90
    ).all()
    assert forecasts.finish_p50.notna().mean() > 0.95
    assert forecasts.more_work_probability.between(0, 1).all()
    assert forecasts.on_time_probability.between(0, 1).all()


def test_saved_models_score_unlabelled_rows(spark, awkward_export, tmp_path):
    portfolio = read_portfolio(spark, awkward_export)
    tasks_df = with_project(portfolio.tasks, portfolio, "end_date")
    projects_df = get_funded_projects(portfolio)
    new_tasks_df = tasks_df.drop("finish_time", "status").withColumn(
        "task_name", lit("Audit the unseen")
    )
    cases = [
        (
            partial(LatenessModel.fit, tasks_df, portfolio.employees),
            new_tasks_df,
            "late_probability",
        ),
        (
            partial(CostModel.fit, projects_df),
            projects_df.drop("cost"),
            "predicted_cost",
        ),
    ]
    for fit, input_df, prediction_col in cases:
        model = fit()
        path = str(tmp_path / prediction_col)
        model.save(path)
        predictions = type(model).load(spark, path).predict(input_df).toArrow()
        assert to_multiset(predictions) == to_multiset(model.predict(input_df))
        assert np.isfinite(predictions[prediction_col].to_numpy()).all()


def test_models_fall_back_when_training_set_is_empty(spark, tmp_path):
    start = datetime(2024, 8, 1)
    tables = {
        **small.TABLES,
        "customers": small.TABLES["customers"][:1],
        "projects": [small.make_project("P1", start_date=start)],
        "tasks": [
            small.make_task(
                "T1", accept_time=start, finish=start + timedelta(seconds=5)
            )
        ],
    }
    export = write_export(tmp_path, tables)
    expected = {
        queries.task_duration_model: [("T1", 5, 0.0)],
        queries.late_task_model: [("T1", True, 0.5)],
        queries.project_cost_model: [("P1", 100, 500.0)],
        queries.customer_segments: [("C1", 1, 1, 500, 0)],
        queries.staffing_recommendations: [],
        queries.project_finish_forecast: [],
    }
    results = run_concurrently(
        spark, lambda query: list(to_multiset(query(spark, export))), expected
    )
    assert results == list(expected.values())
