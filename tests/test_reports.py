"""Tests for the Python and SQL report APIs against hand-computed results."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from taskfolio import reports
from taskfolio.reports import queries
from taskfolio.reports.sql_functions import call_sql_function
from tests.support import to_multiset, get_physical_plan, to_sorted_strings

FUNDING_COLUMNS = "cus_name project_name cost_total progress"
SUMMARY_COLUMNS = "com_id project_counting total_cost"
REPORT_CASES = [
    (
        ("requirement_details", "R1"),
        FUNDING_COLUMNS,
        ["Farah Novak Project P1 100.00 66.67", "Farah Novak Project P2 100.00 50.00"],
    ),
    (("requirement_details", "R3"), FUNDING_COLUMNS, []),
    (("requirement_details", "R%"), FUNDING_COLUMNS, []),
    (("customer_details", "S IT"), FUNDING_COLUMNS, ["Gus Ito Project P3 40.00 0.00"]),
    (("customer_details", "C3"), FUNDING_COLUMNS, []),
    (("customer_details", "' OR ''='"), FUNDING_COLUMNS, []),
    (("task_timeliness", "T1"), "status", ["In Time"]),
    (("task_timeliness", "T2"), "status", ["Over Time"]),
    (("task_timeliness", "T3"), "status", ["Over Time"]),
    (
        ("employee_timeliness", "E3"),
        "task_name status",
        ["Task T2 Over Time", "Task T3 Over Time"],
    ),
    (("employee_timeliness", "Dara"), "status", []),
    (("timeliness_search", "ID", "E2"), "emp_name status", ["Bo Khan In Time"]),
    (("timeliness_search", "ID", "Khan"), "status", []),
    (("timeliness_search", "Name", "khan"), "emp_id status", ["E2 In Time"]),
    (("timeliness_search", "Name", "E2"), "status", []),
    (
        ("employee_tasks", "dara"),
        "emp_id manager_name task_status",
        ["E3 Bo Khan Overtime"] * 2,
    ),
    (("employee_tasks", "E4"), "manager_name task_status", ["None In Time"]),
    (("employee_projects", "E3"), "project_name progress", ["Project P1 66.67"] * 2),
    (("employee_projects", "E2"), "project_name", []),
    (
        ("manager_projects", "E1"),
        "job project_name",
        ["Job of E1 Project P1", "Job of E1 Project P2"],
    ),
    (
        ("company_summary", ""),
        SUMMARY_COLUMNS,
        ["CO1 2 400.00", "CO10 0 0.00", "CO2 1 100.00"],
    ),
    (("company_summary", "CO1"), "com_id", ["CO1"]),
    (("company_summary", "co1"), "com_id", []),
    (("company_summary", None), "com_id", []),
    (("company_summary", "\\_"), "com_id", ["CO2"]),
    (("company_summary", "\\Alder"), "com_id", ["CO1"]),
    (("company_projects", "CO1"), "project_id", ["P1", "P1", "P1", "P2"]),
    (("company_projects", "cedar"), "project_id", []),
]


@pytest.fixture(scope="module")
def sql_functions(spark, small_portfolio):
    reports.register_sql_functions(spark, small_portfolio)
    yield
    reports.drop_sql_functions(spark)


@pytest.mark.parametrize(
    ("call", "columns", "expected"), REPORT_CASES, ids=[str(c[0]) for c in REPORT_CASES]
)
def test_report_returns_same_rows_in_python_and_sql(
    spark, small_portfolio, sql_functions, call, columns, expected
):
    name, *arguments = call
    result = getattr(reports, name)(small_portfolio, *arguments).toArrow()
    assert to_sorted_strings(result, *columns.split()) == expected
    assert to_multiset(call_sql_function(spark, *call)) == to_multiset(result)


def test_company_summary_sums_cost_over_distinct_projects(small_portfolio):
    summary_df = reports.company_summary(small_portfolio, "CO1", distinct_projects=True)
    assert to_sorted_strings(summary_df, *SUMMARY_COLUMNS.split()) == ["CO1 2 200.00"]


@pytest.mark.parametrize("mode", ["id", "Name ", None])
def test_unknown_search_mode_raises(spark, small_portfolio, sql_functions, mode):
    with pytest.raises(ValueError, match="search mode"):
        reports.timeliness_search(small_portfolio, mode, "nobody")
    with pytest.raises(SparkRuntimeException, match="search mode"):
        call_sql_function(spark, "timeliness_search", mode, "nobody").collect()


def test_id_filter_is_pushed_down_to_task_scan(spark, small_portfolio, sql_functions):
    python_df = reports.employee_timeliness(small_portfolio, "E3")
    for df in (python_df, call_sql_function(spark, "employee_timeliness", "E3")):
        task_scan = next(
            line for line in get_physical_plan(df).splitlines() if "<task_name" in line
        )
        assert "EqualTo(employee_id,E3)" in task_scan
        assert "accept_time" not in task_scan


def test_building_reports_triggers_no_spark_jobs(spark, small_export, small_portfolio):
    spark.sparkContext.setJobGroup("lookups", "")
    try:
        for name, *arguments in queries.EXAMPLE_CALLS:
            getattr(reports, name)(small_portfolio, *arguments)
        queries.employee_projects(spark, small_export)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("lookups")


def test_search_by_id_does_not_explode_names(spark, small_export):
    assert "explode" not in get_physical_plan(
        queries.timeliness_search_by_id(spark, small_export)
    )


def test_progress_aggregates_only_tasks_of_matching_projects(small_portfolio):
    plan = get_physical_plan(reports.requirement_details(small_portfolio, "R2"))
    agg_input_plan = plan.split("partial_count")[-1]
    assert (
        "Subquery" in agg_input_plan and "EqualTo(requirement_id,R2)" in agg_input_plan
    )


def test_company_filter_is_applied_before_task_aggregation(spark, sql_functions):
    plan = get_physical_plan(call_sql_function(spark, "company_summary", "CO2"))
    agg_input_lines = plan.split("partial_count(1)")[1].splitlines()
    scan_index = next(
        i for i, line in enumerate(agg_input_lines) if "company_name:" in line
    )
    assert "= CO2" in agg_input_lines[scan_index - 1]


def test_sql_functions_support_lateral_joins(spark, sql_functions):
    result_df = spark.sql(
        "SELECT id, status FROM VALUES ('T1'), ('T3') AS wanted (id), LATERAL task_timeliness(id)"
    )
    assert to_sorted_strings(result_df) == ["T1 In Time", "T3 Over Time"]


def test_sql_functions_can_be_dropped_and_reregistered(
    spark, small_portfolio, sql_functions
):
    reports.drop_sql_functions(spark)
    with pytest.raises(AnalysisException):
        call_sql_function(spark, "task_timeliness", "T1")
    reports.register_sql_functions(spark, small_portfolio)
    assert call_sql_function(spark, "task_timeliness", "T1").count() == 1


def test_stored_progress_is_used_without_reading_tasks(small_portfolio):
    projects_df = small_portfolio.projects.selectExpr(
        "*", "CAST(12.5 AS DECIMAL(5, 2)) AS progress"
    )
    result_df = reports.requirement_details(
        small_portfolio.replace(projects=projects_df, tasks=None), "R2"
    )
    assert to_sorted_strings(result_df, "progress") == ["12.50"]


def test_roster_is_sorted_by_company(small_portfolio):
    roster_df = reports.company_task_roster(small_portfolio, date(2025, 2, 28))
    assert [row.company_id for row in roster_df.collect()] == ["CO1"] * 4 + ["CO2"]
    assert len(roster_df.columns) == 26
