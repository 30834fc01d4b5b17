"""Traverse parent-child hierarchies in a number of passes logarithmic in their depth.

The input is ``links(node, parent)`` with one row per node. Each pass advances nodes along the
pointers from the previous pass (pointer jumping) and is materialized before the next. Links may
contain cycles. Every operator runs to convergence rather than stopping at an iteration limit.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    lit,
    max_by,
    size,
    struct,
    when,
)

from taskfolio.operators.joins import flag_matches, skew_join
from taskfolio.sources.scratch import materialize, materialize_measured

JUMPS_PER_PASS = 5
"""Each pass multiplies the depth covered by this value plus one. Most hierarchies need one pass."""

SHALLOW_PASSES = 2
"""A hierarchy is shallow if it resolves within this many passes, which cover 36 levels."""

BROADCAST_NODES = 250_000
"""State with more nodes than this is never broadcast, regardless of its size on disk."""


def _apply_jump_join_hint(anchors: DataFrame, nodes: int) -> DataFrame:
    """Hint a sort-merge join for large state, since it can spill to disk.

    With broadcast joins, all jumps run in the same task, each with a hash table of every node.
    """
    return anchors.hint("merge") if nodes > BROADCAST_NODES else anchors


def _materialize_state(
    state: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Call ``materialize_measured`` with an additional ``nodes`` row count metric."""
    return materialize_measured(state, nodes=count("*"), **metric_exprs)


def _jump_pointers(
    moving: DataFrame, state: DataFrame, nodes: int, *update_exprs: str
) -> DataFrame:
    """Replace each row's ``anchor`` with its anchor's ``anchor``, ``JUMPS_PER_PASS`` times.

    ``update_exprs`` are SQL expressions for the other columns, where ``up`` is the anchor's state.
    Rows whose anchor is missing from ``state`` are dropped.
    """
    anchors = _apply_jump_join_hint(
        state.selectExpr("node AS anchor", "struct(*) AS up"), nodes
    )
    for _ in range(JUMPS_PER_PASS):
        moving = skew_join(moving, anchors, "anchor").selectExpr(
            "node", "up.anchor", *update_exprs
        )
    return moving


def find_roots(links: DataFrame) -> DataFrame:
    """Return ``(node, root, depth)`` for every node that reaches a root (a node with a null parent).

    Nodes that lead to a cycle or a missing parent are excluded.
    """
    metric_exprs = {
        "moving": count_if(~col("arrived")),
        "deepest": F.max(when(col("arrived"), col("depth")).otherwise(-1)),
    }
    initial_state = links.selectExpr(
        "node",
        "coalesce(parent, node) AS anchor",
        "bigint(parent IS NOT NULL) AS depth",
        "parent IS NULL AS arrived",
    )
    state, metrics = _materialize_state(initial_state, **metric_exprs)
    resolved_levels = 1
    # Depths 0..resolved_levels-1 are resolved. If the last one has no nodes, no deeper one does.
    while metrics["moving"] and metrics["deepest"] == resolved_levels - 1:
        update_exprs = ("depth + up.depth AS depth", "up.arrived")
        advanced = _jump_pointers(
            state.where("NOT arrived"), state, metrics["nodes"], *update_exprs
        )
        state, metrics = _materialize_state(
            state.where("arrived").unionByName(advanced), **metric_exprs
        )
        resolved_levels *= JUMPS_PER_PASS + 1
    return state.where("arrived").selectExpr(
        "node", "anchor AS root", "int(depth) AS depth"
    )


def sum_to_root(forest: DataFrame) -> DataFrame:
    """Return ``(node, amount)`` summed over each node and its ancestors. Links must be acyclic."""
    active_count = count("anchor")
    initial_state = forest.selectExpr("node", "parent AS anchor", "amount")
    state, metrics = _materialize_state(initial_state, moving=active_count)
    while metrics["moving"]:
        anchors = state.selectExpr(
            "node AS anchor", "anchor AS onward", "amount AS above"
        )
        anchors = _apply_jump_join_hint(anchors, metrics["nodes"])
        advanced = state.where("anchor IS NOT NULL")
        for _ in range(JUMPS_PER_PASS):
            advanced = skew_join(advanced, anchors, "anchor", "left").selectExpr(
                "node", "onward AS anchor", "amount + zeroifnull(above) AS amount"
            )
        resolved = state.where("anchor IS NULL")
        state, metrics = _materialize_state(
            resolved.union(advanced), moving=active_count
        )
    return state.select("node", "amount")


def find_cycles(links: DataFrame) -> DataFrame:
    """Return ``(node, loop)`` for every node on a cycle; ``loop`` is the cycle's minimum node.

    A long enough jump can only end on a cycle, so each pass keeps only the jump targets.
    """
    initial_state = links.where("parent IS NOT NULL").selectExpr(
        "node", "parent AS anchor", "node AS loop"
    )
    state, metrics = materialize_measured(initial_state, nodes=count("*"))
    while metrics["nodes"]:
        prev_node_count = metrics["nodes"]
        targets = state.selectExpr("anchor AS node").distinct()
        candidates = state.join(targets, "node", "left_semi").withColumn(
            "before", col("loop")
        )
        state, metrics = materialize_measured(
            _jump_pointers(
                candidates,
                state,
                prev_node_count,
                "least(loop, up.loop) AS loop",
                "before",
            ),
            nodes=count("*"),
            relabelled=count_if(col("loop") != col("before")),
        )
        if metrics["nodes"] == prev_node_count and not metrics["relabelled"]:
            break
    return state.select("node", "loop")


def compute_subtree_sizes(forest: DataFrame) -> DataFrame:
    """Return ``(node, size)``, counting each node and its descendants. Links must be acyclic."""
    initial_state = forest.selectExpr("node", "parent AS anchor", "1L AS size")
    state, metrics = materialize_measured(initial_state, moving=count("anchor"))
    while metrics["moving"]:
        # ``size`` covers k levels and ``anchor`` is k levels up, so adding it to the anchor doubles k.
        descendant_sizes = state.groupBy(col("anchor").alias("node")).agg(
            F.sum("size").alias("below")
        )
        next_anchors = state.selectExpr("node AS anchor", "anchor AS onward")
        advanced = skew_join(state, next_anchors, "anchor", "left").join(
            descendant_sizes, "node", "left"
        )
        state, metrics = materialize_measured(
            advanced.selectExpr(
                "node", "onward AS anchor", "size + zeroifnull(below) AS size"
            ),
            moving=count("anchor"),
        )
    return state.select("node", "size")


def find_ancestor_paths(links: DataFrame) -> DataFrame:
    """Return ``(node, route, endless, merged)``, a compact encoding of each node's ancestors.

    Every parent must be another node or null. Nodes are partitioned into chains of consecutive
    parent links, identified by ``line``. ``route`` lists the entry point into each chain as
    ``(line, depth, node)``, from the node's own position upwards; the path includes every smaller
    ``depth`` on that chain. ``endless`` flags nodes whose path leads to a cycle.

    In a shallow hierarchy each node is its own chain. That would be quadratic for deep hierarchies,
    which instead use heavy path decomposition, so a route crosses at most log2(nodes) chains. In
    that case, nodes on a cycle are flagged ``merged`` and share the position of its minimum node.
    """
    paths = _build_ancestor_paths(
        links.selectExpr(
            "struct(node AS line, 0 AS depth, node) AS place",
            "if(parent IS NULL, NULL, struct(parent AS line, 0 AS depth, parent AS node)) AS next",
        ),
        max_passes=SHALLOW_PASSES,
    )
    return (
        _find_deep_ancestor_paths(links)
        if paths is None
        else paths.withColumn("merged", lit(False))
    )


def _find_deep_ancestor_paths(links: DataFrame) -> DataFrame:
    cycles = find_cycles(links)
    labelled_links = links.join(cycles, "node", "left")
    labelled_links = materialize(
        skew_join(
            labelled_links, cycles.toDF("parent", "parent_loop"), "parent", "left"
        )
    )
    forest = labelled_links.where("loop IS NULL OR loop = node").selectExpr(
        "node", "if(loop IS NULL, coalesce(parent_loop, parent), NULL) AS parent"
    )
    paths = _build_ancestor_paths(_decompose_heavy_paths(forest)).selectExpr(
        "node AS stand_in", "route", "element_at(route, -1).line AS root"
    )
    paths = flag_matches(paths, cycles.selectExpr("loop AS root").distinct(), "endless")
    nodes = labelled_links.selectExpr(
        "node", "nvl(loop, node) AS stand_in", "loop IS NOT NULL AS merged"
    )
    return skew_join(nodes, paths, "stand_in").select(
        "node", "route", "endless", "merged"
    )


def _build_ancestor_paths(
    positions: DataFrame, max_passes: int | None = None
) -> DataFrame | None:
    """Build ancestor paths from the position of each node (``place``) and its parent (``next``).

    Return ``None`` if the paths do not converge within ``max_passes``.
    """
    initial_state = positions.where("NOT place.line <=> next.line").selectExpr(
        "place.line AS node",
        "coalesce(next.line, place.line) AS anchor",
        "array_compact(array(next)) AS above",
        "next IS NULL AS arrived",
        "false AS endless",
    )
    is_active = ~col("arrived") & ~col("endless")
    distinct_ancestors = array_distinct("above")
    cycle_updates = {
        "above": distinct_ancestors,
        "endless": size(distinct_ancestors) < size("above"),
    }
    state, metrics = _materialize_state(initial_state, moving=count_if(is_active))
    num_passes = 0
    while metrics["moving"]:
        if num_passes == max_passes:
            return None
        update_exprs = ("concat(above, up.above) AS above", "up.arrived")
        advanced = _jump_pointers(
            state.where(is_active), state, metrics["nodes"], *update_exprs
        )
        state, metrics = _materialize_state(
            state.where(~is_active).unionByName(advanced.withColumns(cycle_updates)),
            moving=count_if(is_active),
        )
        num_passes += 1
    chains = state.selectExpr("node AS line", "above", "endless")
    return skew_join(
        positions.select("place", "place.line"), chains, "line"
    ).selectExpr(
        "place.node", "array_distinct(array_prepend(above, place)) AS route", "endless"
    )


def _decompose_heavy_paths(forest: DataFrame) -> DataFrame:
    """Assign each node a position on a heavy path, following the child with the largest subtree."""
    heavy_children = (
        forest.where("parent IS NOT NULL")
        .join(compute_subtree_sizes(forest), "node")
        .groupBy("parent")
        .agg(max_by("node", struct("size", "node")).alias("node"))
    )
    positions = find_roots(
        forest.select("node").join(heavy_children, "node", "left")
    ).selectExpr("node", "struct(root AS line, depth, node) AS place")
    return skew_join(
        forest.join(positions, "node"),
        positions.toDF("parent", "next"),
        "parent",
        "left",
    )
