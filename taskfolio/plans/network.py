"""Graph analyses of employees and companies connected by shared projects.

Employees are always linked through the project rather than pairwise, so a project with a million
workers produces a million edges instead of half a trillion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, zeroifnull

from taskfolio.functions.amounts import money_sum
from taskfolio.operators.components import connected_components
from taskfolio.operators.joins import skew_join, tiled_pairs
from taskfolio.plans.staffing import get_assignments, count_company_project_tasks
from taskfolio.sources.portfolio import Portfolio
from taskfolio.sources.scratch import materialize

ITERATIONS_PER_CHECKPOINT = 4
"""Iterations between checkpoints. Keep it even so every plan reuses the same generated code."""


def company_partnerships(portfolio: Portfolio) -> DataFrame:
    """Return the shared project count, shared cost and Jaccard similarity per company pair.

    Only pairs that share a project are returned, and each must be enumerated. Pairs are generated
    from distinct companies rather than tasks, and in tiles, so a project with many companies is
    distributed across the cluster.
    """
    company_projects = materialize(
        count_company_project_tasks(portfolio).drop("task_count")
    )
    pairs = (
        tiled_pairs(company_projects, ["project_id", "cost"], "company_id")
        .groupBy(col("lower").alias("company_a"), col("higher").alias("company_b"))
        .agg(
            count("*").alias("shared_projects"),
            money_sum(col("cost")).alias("shared_cost"),
        )
    )
    project_counts = company_projects.groupBy("company_id").count()
    joined = skew_join(
        pairs, project_counts.toDF("company_a", "projects_a"), "company_a"
    )
    joined = skew_join(
        joined, project_counts.toDF("company_b", "projects_b"), "company_b"
    )
    union_size = col("projects_a") + col("projects_b") - col("shared_projects")
    return joined.select(
        *pairs.columns, (col("shared_projects") / union_size).alias("overlap")
    )


def staffing_components(portfolio: Portfolio) -> DataFrame:
    """Find connected components of employees who share projects, labelled by their lowest id."""
    assignments = materialize(get_assignments(portfolio))
    # Pick one worker per project as its hub: the others link to it, and the project counts under it.
    hubs = assignments.groupBy("project_id").agg(F.min("employee_id").alias("host"))
    edges = skew_join(assignments, hubs, "project_id").selectExpr(
        "employee_id AS a", "host AS b"
    )
    components = connected_components(edges).toDF("employee_id", "group_id")
    project_counts = hubs.groupBy(col("host").alias("employee_id")).agg(
        count("*").alias("hosted")
    )
    members = materialize(
        portfolio.employees.select("employee_id")
        .join(components, "employee_id", "left")
        .join(project_counts, "employee_id", "left")
        .withColumn("group_id", coalesce("group_id", "employee_id"))
    )
    component_sizes = members.groupBy("group_id").agg(
        count("*").alias("group_size"),
        zeroifnull(F.sum("hosted")).alias("project_count"),
    )
    return skew_join(members.drop("hosted"), component_sizes, "group_id")


def key_people_rank(
    portfolio: Portfolio, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each assigned employee's PageRank in the employee-project graph, weighted by tasks.

    The graph is bipartite, so scores only propagate from one side to the other. The final employee
    scores therefore depend on one side per iteration, and skipping the other side halves the work.
    """
    edges = materialize(get_assignments(portfolio))
    vertex_keys = ("employee_id", "project_id")
    weight = F.sum("task_count").alias("weight")
    contributions = F.sum(col("score") * col("task_count") / col("weight"))
    score = (1 - damping + damping * contributions).alias("score")

    scores = edges.groupBy(vertex_keys[iterations % 2]).agg(
        weight, lit(1.0).alias("score")
    )
    for remaining in reversed(range(iterations)):
        src_key = vertex_keys[(remaining + 1) % 2]
        dst_key = vertex_keys[remaining % 2]
        scores = skew_join(edges, scores, src_key).groupBy(dst_key).agg(weight, score)
        if remaining and remaining % ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return scores.select("employee_id", "score")
