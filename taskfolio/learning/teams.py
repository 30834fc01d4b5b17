"""Informal team detection from project assignments, and staffing recommendations based on it."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from taskfolio.functions.amounts import coalesce_to_zero
from taskfolio.operators.frames import explode_range
from taskfolio.operators.joins import skew_join
from taskfolio.operators.ordered import group_sum, ordered_groups, row_number
from taskfolio.plans.staffing import get_assignments
from taskfolio.sources.portfolio import Portfolio
from taskfolio.sources.scratch import materialize, materialize_measured

PEER_GROUP_WEIGHTS = {"team": 1.0, "department": 0.2, "everyone": 0.001}
"""Weight of each peer group type when scoring candidates for a project."""

MAX_BROADCAST_EDGES = 1_000_000
"""Changes affecting at most this many edges use broadcast joins to avoid shuffling the rest."""


def _init_labels(links: DataFrame) -> DataFrame:
    return links.select(
        "employee_id", xxhash64("employee_id").alias("label")
    ).distinct()


def vote(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each employee's next ``label``, with the previous label in ``before``.

    A project votes for its workers' most common label, weighted by the fraction who have it times
    the log of the worker count. A one-person project therefore has zero weight, and a huge one
    shared by everyone has almost none. Each employee takes the label with the highest total weight.
    Ties go to the higher hash, which is arbitrary but deterministic.
    """
    new_labels = _compute_employee_votes(
        links, _compute_project_votes(links, labels)
    ).select("employee_id", "vote.label")
    return labels.withColumnRenamed("label", "before").join(new_labels, "employee_id")


def _compute_project_votes(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each project's edge count (``links``) and ``vote`` (most common label and weight)."""
    # Use integer weights so that sums and ties do not depend on row order.
    strength = expr("bigint(1e9 * ln(sum(count)) / sum(count)) * max(count)").alias(
        "strength"
    )
    label = F.max(struct("count", "label"))["label"].alias("label")
    return (
        skew_join(links, labels, "employee_id")
        .groupBy("project_id", "label")
        .count()
        .groupBy("project_id")
        .agg(F.sum("count").alias("links"), struct(label, strength).alias("vote"))
    )


def _compute_employee_votes(links: DataFrame, backing: DataFrame) -> DataFrame:
    """Return each employee's edge count (``links``) and ``vote`` (highest-weighted label)."""
    label = F.max(struct("strength", "label"))["label"].alias("label")
    return (
        skew_join(links, backing.select("project_id", "vote.*"), "project_id")
        .groupBy("employee_id", "label")
        .agg(F.sum("strength").alias("strength"), F.count("*").alias("count"))
        .groupBy("employee_id")
        .agg(F.sum("count").alias("links"), struct(label).alias("vote"))
    )


def _upsert_votes(
    votes: DataFrame | None, updates: DataFrame, key: str
) -> tuple[DataFrame, int]:
    """Return the updated votes with a ``changed`` flag, and the changed rows' total edge count."""
    if votes is None:
        merged = updates.withColumn("changed", lit(True))
    else:
        merged = votes.join(
            updates.selectExpr(key, "vote AS fresh"), key, "left"
        ).selectExpr(
            key,
            "links",
            "coalesce(fresh, vote) AS vote",
            "(fresh != vote) IS TRUE AS changed",
        )
    merged, metrics = materialize_measured(
        merged, reach=expr("sum(if(changed, links, 0))")
    )
    return merged, metrics["reach"] or 0


def _recompute_affected_votes(
    count: Callable[[DataFrame], DataFrame],
    links: DataFrame,
    changed_keys: DataFrame,
    reach: int,
) -> DataFrame:
    """Recompute votes with ``count``, covering at least every neighbour of ``changed_keys``."""
    if reach > MAX_BROADCAST_EDGES:
        return count(links)
    affected_links = links.join(
        broadcast(changed_keys), changed_keys.columns, "left_semi"
    )
    affected_keys = affected_links.drop(*changed_keys.columns).distinct()
    return broadcast(
        count(links.join(broadcast(affected_keys), affected_keys.columns, "left_semi"))
    )


def propagate_team_labels(links: DataFrame) -> DataFrame:
    """Run label propagation to convergence and return ``(employee_id, label)``.

    Labels cannot oscillate. Each round ascends a convex objective: the sum over projects of vote
    weight times majority size. When the objective is unchanged, labels can only increase.

    The result is the same as repeating ``vote``. Once few labels change, updates are incremental:
    only the projects of relabelled employees and the workers on changed projects are recomputed.
    """
    links = links.select("employee_id", "project_id")
    project_votes, _ = _upsert_votes(
        None, _compute_project_votes(links, _init_labels(links)), "project_id"
    )
    employee_votes, num_affected_edges = _upsert_votes(
        None, _compute_employee_votes(links, project_votes), "employee_id"
    )
    while num_affected_edges:
        project_vote_fn = partial(
            _compute_project_votes,
            labels=employee_votes.select("employee_id", "vote.label"),
        )
        updates = _recompute_affected_votes(
            project_vote_fn,
            links,
            employee_votes.where("changed").select("employee_id"),
            num_affected_edges,
        )
        project_votes, num_affected_edges = _upsert_votes(
            project_votes, updates, "project_id"
        )
        employee_vote_fn = partial(_compute_employee_votes, backing=project_votes)
        updates = _recompute_affected_votes(
            employee_vote_fn,
            links,
            project_votes.where("changed").select("project_id"),
            num_affected_edges,
        )
        employee_votes, num_affected_edges = _upsert_votes(
            employee_votes, updates, "employee_id"
        )
    return employee_votes.select("employee_id", "vote.label")


def _label_by_closest_coworker(links: DataFrame) -> DataFrame:
    """Return ``(employee_id, label)`` using the label of the highest-weighted co-worker.

    This deliberately runs a single round. It groups employees who work directly with the same
    person, which is tighter than a whole team and therefore a better source of candidates.
    """
    return vote(links, _init_labels(links)).drop("before")


def discover_teams(portfolio: Portfolio) -> DataFrame:
    """Assign each employee to an informal team of people who regularly share projects.

    ``team_id`` is the team's lowest ``employee_id``; an employee with no shared work is a team of
    one. ``team_size`` and ``department_count`` describe the team. ``team_project_count`` measures
    team fit: how many of the employee's ``project_count`` projects include a teammate.
    """
    links = materialize(get_assignments(portfolio).drop("task_count"))
    labels = propagate_team_labels(links)
    labelled_links = skew_join(links, labels, "employee_id")
    label_counts = labelled_links.groupBy("project_id", "label").count()
    project_counts = (
        skew_join(labelled_links, label_counts, ["project_id", "label"])
        .groupBy("employee_id", "label")
        .agg(
            F.count("*").alias("project_count"),
            count_if(col("count") > 1).alias("team_project_count"),
        )
    )
    shared_label = when(col("team_project_count") > 0, col("label"))
    members = materialize(
        portfolio.employees.join(project_counts, "employee_id", "left").select(
            "employee_id",
            "department_id",
            shared_label.alias("label"),
            *coalesce_to_zero(*project_counts.columns[2:]),
        )
    )
    teams = members.groupBy("label").agg(
        F.min("employee_id").alias("team_id"),
        F.count("*").alias("team_size"),
        count_distinct("department_id").alias("department_count"),
    )
    return skew_join(members, teams, "label", "left").selectExpr(
        "employee_id",
        "coalesce(team_id, employee_id) AS team_id",
        "coalesce(team_size, 1) AS team_size",
        "coalesce(department_count, 1) AS department_count",
        *project_counts.columns[2:],
    )


def recommend_staff(portfolio: Portfolio, top_k: int = 5) -> DataFrame:
    """For each project with tasks, recommend the top employees assigned only to other projects.

    Each employee has three *peer groups*: their closest co-workers, their department, and everyone.
    A member's score in a group is the product of the group's weight, its share of the project's
    workers, and the member's share of its projects. ``score`` is the maximum across groups.

    The ranking within a group is the same for every project. If ``n`` members are already on a
    project, the group's best candidates are among its first ``n + top_k``. The result is therefore
    the exact top-k even though only a few candidates are scored.
    """
    links = materialize(get_assignments(portfolio).drop("task_count"))
    members = materialize(_rank_within_peer_groups(portfolio.employees, links))
    worker_counts = links.groupBy("project_id").agg(F.count("*").alias("workers"))
    group_counts = (
        skew_join(links, members, "employee_id")
        .groupBy("project_id", "kind", "circle")
        .agg(F.count("*").alias("insiders"))
    )
    candidate_ranks = explode_range(
        skew_join(group_counts, worker_counts, "project_id"),
        col("insiders") + top_k,
        "rank",
    )
    candidates = skew_join(candidate_ranks, members, ["kind", "circle", "rank"])
    join_keys = ["project_id", "employee_id"]
    score = F.max(col("appeal") * col("insiders") / col("workers")).alias("score")
    unassigned = (
        candidates.groupBy(join_keys).agg(score).join(links, join_keys, "left_anti")
    )
    score_window = Window.partitionBy("project_id").orderBy(
        desc("score"), "employee_id"
    )
    ranked = unassigned.withColumn("place", F.row_number().over(score_window))
    return ranked.where(col("place") <= top_k).select(
        "project_id", "place", "employee_id", "score"
    )


def _rank_within_peer_groups(employees: DataFrame, links: DataFrame) -> DataFrame:
    """Return each assigned employee's ``rank`` and weighted score (``appeal``) per peer group."""
    employee_stats = (
        links.groupBy("employee_id")
        .agg(F.count("*").alias("projects"))
        .join(_label_by_closest_coworker(links), "employee_id")
        .join(employees.select("employee_id", "department_id"), "employee_id")
    )

    def build_peer_group(kind: str, group_id: Column) -> Column:
        weight = lit(PEER_GROUP_WEIGHTS[kind]).alias("weight")
        return struct(
            lit(kind).alias("kind"), group_id.cast("string").alias("circle"), weight
        )

    peer_groups = array(
        build_peer_group("team", col("label")),
        build_peer_group("department", col("department_id")),
        build_peer_group("everyone", lit("")),
    )
    members = employee_stats.select(
        "employee_id",
        "projects",
        (-col("projects")).alias("idleness"),
        inline(peer_groups),
    )
    by_projects_desc = ordered_groups(
        members, ["kind", "circle"], ["idleness", "employee_id"]
    )
    return by_projects_desc.add(
        rank=row_number(), total=group_sum("projects")
    ).rows.selectExpr(
        "employee_id", "kind", "circle", "rank", "weight * projects / total AS appeal"
    )
