"""Definitions of the ten reports, shared by all entry points.

Each report searches one type of *subject* (requirements, tasks, customers, employees or
companies) and returns *rows* for the matching subjects. Task-level reports return one row per
task, so duplicate rows are expected and are not removed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from taskfolio.functions.amounts import money_sum
from taskfolio.functions.tasks import OVERTIME, progress_percentage, timeliness_label
from taskfolio.functions.text import full_name, name_matches, columns_to_string_array
from taskfolio.operators.frames import union_all
from taskfolio.operators.joins import lookup_join, prefilter_by_join_keys, skew_join
from taskfolio.operators.search import match_ids, match_searches
from taskfolio.plans.derived import projects_with_progress, count_tasks_by_project
from taskfolio.plans.staffing import get_manager_ids, with_project
from taskfolio.sources.portfolio import Portfolio
from taskfolio.sources.scratch import materialize_all

Join = Callable[[DataFrame, DataFrame, str], DataFrame]

BY_ID, BY_NAME = SEARCH_MODES = ("ID", "Name")
INVALID_SEARCH_MODE_MESSAGE = f"The search mode must be {BY_ID} or {BY_NAME}."

_TIMED_TASKS = "_timed_tasks"
_COUNTED_TASKS = "_counted_tasks"
_MOST_TASKS_PER_ROW = 4_096


class SearchMode(Enum):
    """How a report's argument is matched against its subjects."""

    ID = auto()
    ID_OR_NAME = auto()
    CALLERS_CHOICE = auto()


@dataclass(frozen=True)
class Report:
    """A report definition and its query methods.

    ``subjects`` returns rows with a ``subject_id`` and, for name searches, a ``subject_name``.
    ``lead`` resolves the matched subjects to the join keys of the large tables, and ``rows`` joins
    those tables using the given join function. Both preserve their input columns. For example, in
    ``company_projects``, ``subjects`` returns companies, ``lead`` returns their employees, and
    ``rows`` returns the projects of those employees' tasks.

    Reports are lazy: calling one builds a query plan without running jobs or writing data.
    """

    name: str
    search: SearchMode
    subjects: Callable[[Portfolio], DataFrame]
    lead: Callable[[Portfolio, DataFrame], DataFrame]
    rows: Callable[[Portfolio, DataFrame, Join], DataFrame]
    columns: tuple[str, ...]
    progress_type: str = "decimal(5,2)"

    def for_all(self, portfolio: Portfolio, *subject_columns: str) -> DataFrame:
        """Return the report for all subjects, with ``subject_columns`` prepended."""
        return self._for_many(portfolio, self.subjects(portfolio), subject_columns)

    def find(
        self, portfolio: Portfolio, argument: str | None, search_by: str | None = None
    ) -> DataFrame:
        """Return the report for one search, shuffling and aggregating little beyond its matches.

        An ID-only predicate is pushed down to the Parquet scans.
        """
        if self.search is SearchMode.CALLERS_CHOICE and search_by not in SEARCH_MODES:
            raise ValueError(f"{INVALID_SEARCH_MODE_MESSAGE} Got {search_by!r}.")
        search_id, search_name = self._wanted(
            lit(argument).cast("string"), lit(search_by)
        )
        subjects = self.subjects(portfolio)
        id_matches = col("subject_id") == search_id
        if self._ignores_names(search_by):
            return self._for_few(portfolio, subjects.where(id_matches), skew_join)
        found = subjects.where(
            id_matches | name_matches(col("subject_name"), search_name)
        )
        return self._for_few(portfolio, found, lookup_join)

    def answer(
        self, portfolio: Portfolio, calls: DataFrame, search_by: str | None = None
    ) -> DataFrame:
        """Return results for all valid ``calls`` to this report in one pass, with ``call_id``.

        If ``search_by`` is set, only calls using that search mode are included.
        """
        if search_by:
            calls = calls.where(col("search_by") == search_by)
        search_id, search_name = self._wanted(col("argument"), col("search_by"))
        searches = calls.where(self.accepts()).select(
            "call_id", search_id.alias("wanted_id"), search_name.alias("wanted_name")
        )
        match = match_ids if self._ignores_names(search_by) else match_searches
        found = match(self.subjects(portfolio), searches)
        join = lookup_join if self.search is SearchMode.ID else skew_join
        return self._for_many(portfolio, found, ["call_id"], join)

    def as_text(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        """Convert rows to the common report schema: ``extra_columns``, ``report`` and ``cells``."""
        cells = columns_to_string_array(rows.select(*self.columns).schema)
        return rows.select(
            *extra_columns, lit(self.name).alias("report"), cells.alias("cells")
        )

    def _ignores_names(self, search_by: str | None) -> bool:
        id_mode_selected = (
            self.search is SearchMode.CALLERS_CHOICE and search_by == BY_ID
        )
        return self.search is SearchMode.ID or id_mode_selected

    def _for_many(
        self,
        portfolio: Portfolio,
        found: DataFrame,
        extra_columns: Sequence[str],
        join: Join = skew_join,
    ) -> DataFrame:
        """Build a bulk report, computing progress once for all projects since most are needed."""
        if "progress" in self.columns:
            portfolio = portfolio.replace(projects=projects_with_progress(portfolio))
        return self._shown(
            self.rows(portfolio, self.lead(portfolio, found), join), extra_columns
        )

    def _for_few(self, portfolio: Portfolio, found: DataFrame, join: Join) -> DataFrame:
        """Build a lookup report, computing progress for the matched projects if not stored."""
        rows = self.rows(portfolio, self.lead(portfolio, found), join)
        if "progress" in self.columns and "progress" not in rows.columns:
            counts = count_tasks_by_project(
                prefilter_by_join_keys(portfolio.tasks, rows, "project_id")
            )
            rows = skew_join(rows, counts, "project_id", "left").withColumn(
                "progress", progress_percentage()
            )
        return self._shown(rows, ())

    def _shown(self, rows: DataFrame, extra_columns: Sequence[str]) -> DataFrame:
        if "progress" in self.columns:
            rows = rows.withColumn("progress", col("progress").cast(self.progress_type))
        return rows.select(*extra_columns, *self.columns)

    def accepts(self) -> Column:
        """Return a predicate matching the saved calls that are valid for this report."""
        matches_report = col("report") == self.name
        if self.search is SearchMode.CALLERS_CHOICE:
            return matches_report & col("search_by").isin(*SEARCH_MODES)
        return matches_report

    def _wanted(self, argument: Column, search_by: Column) -> tuple[Column, Column]:
        if self.search is SearchMode.CALLERS_CHOICE:
            return when(search_by == BY_ID, argument), when(
                search_by == BY_NAME, argument
            )
        return argument, argument


def with_materialized_tasks(portfolio: Portfolio) -> Portfolio:
    """Return the portfolio with two narrow task tables materialized for reuse across reports.

    One holds each task's timeliness. The other holds ``task_count`` per employee and project,
    with large counts split across rows so that exploding a single row fits in memory.
    """
    task_timeliness = _with_timeliness(portfolio, portfolio.tasks, skew_join)
    counts = portfolio.tasks.groupBy("employee_id", "project_id").count()
    chunked_counts = counts.selectExpr(
        "*", f"explode(sequence(count, 1, -{_MOST_TASKS_PER_ROW})) AS rest"
    )
    task_count_expr = f"least(rest, {_MOST_TASKS_PER_ROW}) AS task_count"
    task_timeliness, task_counts = materialize_all(
        task_timeliness.select("employee_id", "task_name", "status", "task_status"),
        chunked_counts.selectExpr("employee_id", "project_id", task_count_expr),
    )
    return portfolio.replace(
        **{_TIMED_TASKS: task_timeliness, _COUNTED_TASKS: task_counts}
    )


def _with_subject_columns(
    rows: DataFrame, key: str, name: Column | None = None
) -> DataFrame:
    name_columns = {} if name is None else {"subject_name": name}
    return rows.withColumns({"subject_id": col(key), **name_columns})


def _alias_subject_columns(
    found: DataFrame, id_column: str, name_column: str
) -> DataFrame:
    return found.withColumns(
        {id_column: col("subject_id"), name_column: col("subject_name")}
    )


def _requirement_subjects(portfolio: Portfolio) -> DataFrame:
    return _with_subject_columns(portfolio.requirements, "requirement_id")


def _task_subjects(portfolio: Portfolio) -> DataFrame:
    return _with_subject_columns(portfolio.tasks, "task_id")


def _customer_subjects(portfolio: Portfolio) -> DataFrame:
    return _with_subject_columns(portfolio.customers, "customer_id", full_name())


def _employee_subjects(portfolio: Portfolio) -> DataFrame:
    return _with_subject_columns(portfolio.employees, "employee_id", full_name())


def _company_subjects(portfolio: Portfolio) -> DataFrame:
    return _with_subject_columns(portfolio.companies, "company_id", col("company_name"))


def _pass_through(portfolio: Portfolio, found: DataFrame) -> DataFrame:
    return found


def _with_customer(portfolio: Portfolio, requirements: DataFrame) -> DataFrame:
    customers = portfolio.customers.select(
        "customer_id", col("customer_id").alias("cus_id"), full_name().alias("cus_name")
    )
    return skew_join(requirements, customers, "customer_id")


def _join_customer_requirements(
    portfolio: Portfolio, customers: DataFrame
) -> DataFrame:
    aliased = _alias_subject_columns(customers, "cus_id", "cus_name")
    return skew_join(portfolio.requirements, aliased, "customer_id")


def _alias_employee_columns(portfolio: Portfolio, employees: DataFrame) -> DataFrame:
    return _alias_subject_columns(employees, "emp_id", "emp_name")


def _with_manager(portfolio: Portfolio, employees: DataFrame) -> DataFrame:
    managers = portfolio.employees.select("employee_id", full_name())
    aliased = _alias_employee_columns(portfolio, employees)
    return skew_join(
        aliased, managers.toDF("manager_id", "manager_name"), "manager_id", "left"
    )


def _filter_non_managers(portfolio: Portfolio, employees: DataFrame) -> DataFrame:
    non_managers = employees.join(
        get_manager_ids(portfolio.employees), "employee_id", "left_anti"
    )
    return _with_manager(portfolio, non_managers).withColumnRenamed(
        "emp_name", "employee_name"
    )


def _join_direct_reports(portfolio: Portfolio, managers: DataFrame) -> DataFrame:
    aliased = _alias_subject_columns(managers, "manager_id", "manager_name").drop(
        "employee_id"
    )
    return skew_join(
        portfolio.employees.select("employee_id", "manager_id"), aliased, "manager_id"
    )


def _alias_company_columns(portfolio: Portfolio, companies: DataFrame) -> DataFrame:
    return _alias_subject_columns(companies, "com_id", "com_name")


def _join_company_staff(portfolio: Portfolio, companies: DataFrame) -> DataFrame:
    aliased = _alias_company_columns(portfolio, companies)
    departments = skew_join(portfolio.departments, aliased, "company_id")
    return skew_join(portfolio.employees, departments, "department_id")


def _join_requirement_projects(
    portfolio: Portfolio, requirements: DataFrame, join: Join
) -> DataFrame:
    projects = portfolio.projects.withColumnRenamed("cost", "cost_total")
    return join(projects, requirements, "requirement_id")


def _with_timeliness(portfolio: Portfolio, tasks: DataFrame, join: Join) -> DataFrame:
    labels = {
        "status": timeliness_label(),
        "task_status": timeliness_label(late_label=OVERTIME),
    }
    return with_project(tasks, portfolio, "end_date").withColumns(labels)


def _timed_tasks(portfolio: Portfolio, employees: DataFrame, join: Join) -> DataFrame:
    if (task_timeliness := portfolio.get(_TIMED_TASKS)) is not None:
        return join(task_timeliness, employees, "employee_id")
    return _with_timeliness(
        portfolio, join(portfolio.tasks, employees, "employee_id"), join
    )


def _join_employee_projects(
    portfolio: Portfolio, employees: DataFrame, join: Join
) -> DataFrame:
    task_counts = portfolio.get(_COUNTED_TASKS)
    tasks = join(
        portfolio.tasks if task_counts is None else task_counts,
        employees,
        "employee_id",
    )
    rows = skew_join(tasks, portfolio.projects, "project_id")
    return (
        rows
        if task_counts is None
        else rows.selectExpr("*", "explode(sequence(1, task_count))")
    )


def _aggregate_company_projects(
    portfolio: Portfolio, companies: DataFrame, join: Join
) -> DataFrame:
    """Aggregate projects per company, always grouping by subject columns for predicate pushdown."""
    subject_columns = ["subject_id", "subject_name"]
    found = companies.select("company_id", *subject_columns).distinct()
    task_counts = portfolio.get(_COUNTED_TASKS)
    staff = _join_company_staff(portfolio, found)
    tasks = join(
        portfolio.tasks if task_counts is None else task_counts, staff, "employee_id"
    )
    count_expr = count("*") if task_counts is None else F.sum("task_count")
    counts = tasks.groupBy(*found.columns, "project_id").agg(count_expr.alias("count"))
    project_costs = with_project(counts, portfolio, "cost")
    totals = union_all([project_costs, found]).groupBy(found.columns)
    totals = totals.agg(
        count("project_id").cast("int").alias("project_counting"),
        money_sum(col("cost") * col("count")).alias("total_cost"),
        money_sum(col("cost")).alias("cost_per_project"),
    )
    return _alias_company_columns(
        portfolio, totals.join(companies.drop(*subject_columns), "company_id")
    )


_FUNDING_COLUMNS = (
    "cus_id",
    "cus_name",
    "requirement",
    "fund",
    "project_name",
    "cost_total",
    "progress",
)
_PROJECT_COLUMNS = ("project_name", "cost", "progress")

REQUIREMENT_DETAILS = Report(
    "requirement_details",
    SearchMode.ID,
    subjects=_requirement_subjects,
    lead=_with_customer,
    rows=_join_requirement_projects,
    columns=_FUNDING_COLUMNS,
)
CUSTOMER_DETAILS = Report(
    "customer_details",
    SearchMode.ID_OR_NAME,
    subjects=_customer_subjects,
    lead=_join_customer_requirements,
    rows=_join_requirement_projects,
    columns=_FUNDING_COLUMNS,
)
TASK_TIMELINESS = Report(
    "task_timeliness",
    SearchMode.ID,
    subjects=_task_subjects,
    lead=_pass_through,
    rows=_with_timeliness,
    columns=("task_name", "status"),
)
EMPLOYEE_TIMELINESS = Report(
    "employee_timeliness",
    SearchMode.ID,
    subjects=_employee_subjects,
    lead=_pass_through,
    rows=_timed_tasks,
    columns=("task_name", "status"),
)
TIMELINESS_SEARCH = Report(
    "timeliness_search",
    SearchMode.CALLERS_CHOICE,
    subjects=_employee_subjects,
    lead=_alias_employee_columns,
    rows=_timed_tasks,
    columns=("emp_id", "emp_name", "task_name", "status"),
)
EMPLOYEE_TASKS = Report(
    "employee_tasks",
    SearchMode.ID_OR_NAME,
    subjects=_employee_subjects,
    lead=_with_manager,
    rows=_timed_tasks,
    columns=("emp_id", "emp_name", "job", "manager_name", "task_name", "task_status"),
)
EMPLOYEE_PROJECTS = Report(
    "employee_projects",
    SearchMode.ID_OR_NAME,
    subjects=_employee_subjects,
    lead=_filter_non_managers,
    rows=_join_employee_projects,
    columns=("employee_id", "employee_name", "job", "manager_name", *_PROJECT_COLUMNS),
    progress_type="decimal(10,2)",
)
MANAGER_PROJECTS = Report(
    "manager_projects",
    SearchMode.ID_OR_NAME,
    subjects=_employee_subjects,
    lead=_join_direct_reports,
    rows=_join_employee_projects,
    columns=("manager_id", "manager_name", "job", *_PROJECT_COLUMNS),
    progress_type="decimal(10,2)",
)
COMPANY_SUMMARY = Report(
    "company_summary",
    SearchMode.ID_OR_NAME,
    subjects=_company_subjects,
    lead=_pass_through,
    rows=_aggregate_company_projects,
    columns=("com_id", "com_name", "project_counting", "total_cost"),
)
COMPANY_PROJECTS = Report(
    "company_projects",
    SearchMode.ID_OR_NAME,
    subjects=_company_subjects,
    lead=_join_company_staff,
    rows=_join_employee_projects,
    columns=(
        "com_id",
        "com_name",
        "project_id",
        "project_name",
        "cost",
        "start_date",
        "end_date",
    ),
)

REPORTS = {
    report.name: report
    for report in (
        REQUIREMENT_DETAILS,
        CUSTOMER_DETAILS,
        TASK_TIMELINESS,
        EMPLOYEE_TIMELINESS,
        TIMELINESS_SEARCH,
        EMPLOYEE_TASKS,
        EMPLOYEE_PROJECTS,
        MANAGER_PROJECTS,
        COMPANY_SUMMARY,
        COMPANY_PROJECTS,
    )
}
