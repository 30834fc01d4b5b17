"""Edge case tests for the analyses, with hand-computed expected results."""

from datetime import date, datetime

from taskfolio.plans import changes, finance, schedule, workforce
from taskfolio.quality import removals
from tests.small import (
    delete,
    make_department,
    make_employee,
    make_project,
    make_task,
    upsert,
)
from tests.support import make_table_df, to_sorted_strings


def _replace_tables(spark, portfolio, **tables):
    return portfolio.replace(
        **{name: make_table_df(spark, name, rows) for name, rows in tables.items()}
    )


def _make_delete_requests(spark, *rows):
    requests = [{"table_name": table, "row_key": key} for table, key in rows]
    return make_table_df(spark, "key_removals", requests)


def test_cost_allocation_assigns_remainder_to_lowest_ids_and_preserves_sign(
    spark, small_portfolio
):
    company_ids = ("CO1", "CO2", "CO10")
    portfolio = _replace_tables(
        spark,
        small_portfolio,
        departments=[make_department(key, key) for key in company_ids],
        employees=[make_employee(key, department=key) for key in company_ids],
        projects=[make_project("P1", cost="-1.01")],
        tasks=[make_task(key, "P1", key) for key in company_ids],
    )
    allocations = to_sorted_strings(
        finance.company_cost_allocation(portfolio), "company_id", "allocated_cost"
    )
    assert allocations == ["CO1 -0.34", "CO10 -0.34", "CO2 -0.33"]


def test_peak_load_treats_adjacent_tasks_as_non_overlapping(spark, small_portfolio):
    intervals = [(1, 2), (2, 5), (3, 3), (4, None), (5, 6)]
    tasks = [
        make_task(
            f"T{start}",
            accept_time=datetime(2024, 1, start),
            finish=end and datetime(2024, 1, end),
        )
        for start, end in intervals
    ]
    peak_load_df = workforce.employee_peak_load(
        _replace_tables(spark, small_portfolio, tasks=tasks)
    )
    assert to_sorted_strings(peak_load_df) == ["E1 4 2 2024-01-04 00:00:00"]


def test_backlog_includes_inactive_months_and_finish_boundary(spark, small_portfolio):
    tasks = [
        make_task("T1", accept_time=datetime(2024, 5, 1), finish=datetime(2024, 9, 1))
    ]
    backlog_df = schedule.company_backlog(
        _replace_tables(spark, small_portfolio, tasks=tasks), date(2025, 1, 1)
    )
    assert to_sorted_strings(backlog_df) == [
        f"CO1 2024-0{m}-01 1 {int(m > 6)}" for m in (6, 7, 8, 9)
    ]


def test_deleted_and_moved_tasks_cause_progress_drift(spark, small_portfolio):
    changes_df = make_table_df(
        spark, "task_changes", [delete(1, "T3"), upsert(2, make_task("T4", "P3"))]
    )
    drift_df = changes.progress_drift(small_portfolio, changes_df)
    assert to_sorted_strings(drift_df) == ["P1 66.67 100.00", "P2 50.00 100.00"]


def test_cascade_reports_shortest_distance_to_requested_delete(spark, small_portfolio):
    requests_df = _make_delete_requests(
        spark, ("companies", "CO1"), ("employees", "E2")
    )
    plan_df = removals.plan_cascade_deletes(requests_df, small_portfolio).where(
        "table_name = 'employees'"
    )
    assert to_sorted_strings(plan_df, "row_key", "distance") == [
        "E1 2",
        "E2 0",
        "E3 1",
        "E5 3",
    ]


def test_reassignment_excludes_self_and_deleted_managers(spark):
    deleted = {"L1": "L2", "L2": "boss", "L3": None, "L4": "L4", "L5": "E5"}
    retained = {
        "boss": None,
        "E1": "L1",
        "E2": "boss",
        "E3": "L3",
        "E4": "L4",
        "E5": "L5",
    }
    employees = [
        make_employee(key, manager) for key, manager in {**deleted, **retained}.items()
    ]
    requests_df = _make_delete_requests(spark, *[("employees", key) for key in deleted])
    plan_df = removals.plan_reassignments(
        requests_df, make_table_df(spark, "employees", employees)
    )
    assert to_sorted_strings(plan_df) == [
        "E1 L1 boss",
        "E3 L3 None",
        "E4 L4 None",
        "E5 L5 None",
    ]
