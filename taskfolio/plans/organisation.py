"""Traverse the management hierarchy to any depth and across companies.

A ``manager_id`` may be null, dangling or self-referencing, and the hierarchy may contain cycles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    lit,
    reverse,
    struct,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from taskfolio.functions.amounts import money_sum, coalesce_to_zero
from taskfolio.operators.frames import union_all
from taskfolio.operators.hierarchy import find_cycles, find_roots, find_ancestor_paths
from taskfolio.operators.joins import skew_join
from taskfolio.operators.ordered import ordered_groups, running_sum
from taskfolio.plans.staffing import get_assignments
from taskfolio.sources.portfolio import Portfolio
from taskfolio.sources.scratch import materialize, materialize_measured

_TOTAL_COLUMNS = ("subordinate_count", "total_salary", "task_count", "project_count")


def _build_reporting_edges(employees: DataFrame) -> DataFrame:
    """Build employee-manager edges; ``parent`` is null unless it is another existing employee."""
    manager_ids = employees.selectExpr(
        "employee_id AS manager_id", "employee_id AS stored_manager"
    )
    return skew_join(employees, manager_ids, "manager_id", "left").selectExpr(
        "employee_id AS node", "nullif(stored_manager, employee_id) AS parent"
    )


def management_chain(employees: DataFrame) -> DataFrame:
    """Return each employee's root manager and depth; both are null if the chain reaches a cycle."""
    roots = find_roots(_build_reporting_edges(employees)).toDF(
        "employee_id", "top_id", "depth"
    )
    return employees.select("employee_id").join(roots, "employee_id", "left")


def management_cycles(employees: DataFrame) -> DataFrame:
    """Find employees who directly or indirectly manage themselves, with the cycle id and length."""
    edges = employees.select("employee_id", "manager_id").toDF("node", "parent")
    members = find_cycles(edges).toDF("employee_id", "cycle_id")
    lengths = members.groupBy("cycle_id").agg(
        count("*").cast("int").alias("cycle_length")
    )
    return skew_join(members, lengths, "cycle_id")


def manager_org_rollup(portfolio: Portfolio) -> DataFrame:
    """Roll up headcount, salaries, tasks and distinct projects over all levels below each manager.

    On each ``line`` of an employee's ancestor path (see ``find_ancestor_paths``), the employee is
    attributed only to their deepest ancestor, and a project only to the deepest ancestor of any of
    its workers. Bottom-up running sums then give each manager's totals without computing the
    transitive closure.
    """
    segments = find_ancestor_paths(
        _build_reporting_edges(portfolio.employees)
    ).selectExpr("node AS employee_id", "merged", "posexplode(route) AS (step, entry)")
    entries, metrics = materialize_measured(
        segments.selectExpr(
            "employee_id", "entry.line", "entry.depth", "step = 0 AS own", "merged"
        ),
        merged=count_if("merged"),
    )
    ancestors = entries.selectExpr(
        "employee_id", "line", "depth - int(own AND NOT merged) AS depth"
    ).where("depth >= 0")

    salaries = portfolio.employees.select("employee_id", "salary")
    workload = materialize(
        skew_join(get_assignments(portfolio), ancestors, "employee_id")
        .groupBy("line", "depth", "project_id")
        .agg(F.sum("task_count").alias("task_count"), count("*").alias("workers"))
    )
    projects = workload.groupBy("line", "project_id").agg(
        F.max("depth").alias("depth"), F.sum("workers").alias("workers")
    )
    subordinates = ancestors.join(salaries, "employee_id")
    contributions = _aggregate_totals(
        [subordinates, workload.drop("project_id"), projects], "line", "depth"
    )
    subtotals = (
        entries.where("own")
        .select("line", "depth")
        .distinct()
        .join(contributions, ["line", "depth"], "left")
        .select(
            "line",
            "depth",
            (-col("depth")).alias("height"),
            *coalesce_to_zero(*_TOTAL_COLUMNS),
        )
    )
    bottom_up = ordered_groups(subtotals, ["line"], ["height"])
    running_totals = bottom_up.add(
        **{name: running_sum(name) for name in _TOTAL_COLUMNS}
    ).rows
    totals = skew_join(entries.where("own"), running_totals, ["line", "depth"])
    if metrics["merged"]:
        totals = _subtract_own_contribution(
            totals, entries.where("merged"), projects, portfolio
        )
    return totals.where("subordinate_count > 0").selectExpr(
        "employee_id AS manager_id", *_TOTAL_COLUMNS
    )


def _aggregate_totals(dfs: list[DataFrame], *keys: str) -> DataFrame:
    """Aggregate ``_TOTAL_COLUMNS`` from rows with ``salary``, ``task_count`` or ``project_id``."""
    return (
        union_all(dfs)
        .groupBy(*keys)
        .agg(
            count("salary").alias("subordinate_count"),
            money_sum(col("salary")).alias("total_salary"),
            F.sum("task_count").alias("task_count"),
            count("project_id").alias("project_count"),
        )
    )


def _subtract_own_contribution(
    totals: DataFrame, members: DataFrame, projects: DataFrame, portfolio: Portfolio
) -> DataFrame:
    """Subtract each member's exclusive contribution from the total shared by its merged cycle."""
    members = members.select("employee_id", "line")
    workload = skew_join(get_assignments(portfolio), members, "employee_id")
    exclusive_projects = skew_join(
        workload, projects.where("workers = 1"), ["line", "project_id"]
    )
    salaries = members.join(portfolio.employees, "employee_id")
    own_totals = _aggregate_totals(
        [salaries, workload.drop("project_id"), exclusive_projects.drop("task_count")],
        "employee_id",
    )
    own_totals = own_totals.select("employee_id", struct(*_TOTAL_COLUMNS).alias("part"))
    return totals.join(own_totals, "employee_id", "left").withColumns(
        {name: col(name) - zeroifnull(f"part.{name}") for name in _TOTAL_COLUMNS}
    )


def project_common_manager(portfolio: Portfolio) -> DataFrame:
    """Find the lowest common ancestor of each project's workers, which may be one of the workers.

    When root-first paths are sorted, their common prefix is that of the first and last path. A
    project of any size therefore reduces to one minimum and one maximum.
    """
    paths = find_ancestor_paths(_build_reporting_edges(portfolio.employees)).select(
        col("node").alias("employee_id"), reverse("route").alias("descent"), "endless"
    )
    path_bounds = (
        skew_join(get_assignments(portfolio), paths, "employee_id")
        .groupBy("project_id")
        .agg(
            count("*").alias("worker_count"),
            F.min("descent").alias("first"),
            F.max("descent").alias("last"),
            bool_or("endless").alias("endless"),
        )
    )
    common_ancestors = zip_with(
        "first", "last", lambda a, b: when(a["line"] == b["line"], a["node"])
    )
    lca = try_element_at(array_compact(common_ancestors), lit(-1))
    return path_bounds.select(
        "project_id",
        "worker_count",
        when(~col("endless"), lca).alias("common_manager_id"),
    )
