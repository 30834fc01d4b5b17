"""Resolve conflicts and dependencies between batches as if they were applied sequentially.

``constraints`` has one row per ``batch_id`` and constrained value (``domain``, ``value``). If
``claimed`` is true, the row is a uniqueness constraint and fails if an earlier accepted batch
claimed the same value. Otherwise it is a dependency and fails unless an earlier accepted batch
claimed the value. A constraint flagged ``hopeless`` always fails. A batch is accepted if none of
its constraints fail.

The result is computed by fixed-point iteration. All batches are first evaluated in parallel,
assuming the others are accepted. Later passes re-evaluate only the constraints on values claimed by
a batch whose verdict changed, until no verdict changes. Batches depend only on earlier batches, so
the fixed point is unique and equals the sequential result.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, when

from taskfolio.operators.frames import latest_per_key, union_all
from taskfolio.operators.hierarchy import sum_to_root
from taskfolio.operators.joins import skew_join
from taskfolio.sources.scratch import materialize, materialize_measured

PLAIN_PASSES = 8
"""Number of passes that propagate verdicts by one step. Later passes follow entire chains."""

_VALUE_KEY = ["domain", "value"]


def find_rejected_batches(constraints: DataFrame) -> DataFrame:
    """Return the ``batch_id`` of every rejected batch. ``constraints`` is scanned in each pass.

    The state between passes holds each batch's assumed verdict (``lost``), its number of failed
    constraints under the current assumptions (``failures``) and the verdict to assume next
    (``loses``). A batch that has never been rejected has no row.
    """
    invalid_batches = constraints.where("hopeless").select("batch_id").distinct()
    failed_constraints = find_failed_constraints(constraints, invalid_batches)
    failures = failed_constraints.selectExpr(
        "batch_id", "1L AS failures", "hopeless AS lost"
    )
    for pass_number in count(1):
        verdicts = failures.groupBy("batch_id").agg(
            F.sum("failures").alias("failures"),
            bool_or("lost").eqNullSafe(True).alias("lost"),
        )
        verdicts, metrics = materialize_measured(
            verdicts.withColumn("loses", col("failures") > 0),
            overturned=count_if(col("loses") != col("lost")),
        )
        if not metrics["overturned"]:
            break
        if pass_number > PLAIN_PASSES:
            verdicts = materialize(_propagate_verdict_changes(constraints, verdicts))
        prior_failures = verdicts.selectExpr("batch_id", "failures", "loses AS lost")
        failures = union_all(
            [prior_failures, _compute_failure_deltas(constraints, verdicts)]
        )
    return verdicts.where("loses").select("batch_id")


def find_failed_constraints(
    constraints: DataFrame, rejected_batches: DataFrame
) -> DataFrame:
    """Return the constraints that fail if all batches except ``rejected_batches`` are accepted."""
    claims = skew_join(
        constraints.where("claimed"), rejected_batches, "batch_id", "left_anti"
    )
    holders = claims.groupBy(_VALUE_KEY).agg(F.min("batch_id").alias("holder"))
    return skew_join(constraints, holders, _VALUE_KEY, "left").where(
        col("hopeless") | _constraint_fails("holder")
    )


def _constraint_fails(holder_col: str) -> Column:
    """Build the failure predicate; ``holder_col`` is the first accepted batch to claim the value."""
    return expr(f"claimed = (({holder_col} < batch_id) IS TRUE)")


def _first_accepted_batch_id(rejected_col: str) -> Column:
    return F.min(when(~col(rejected_col).eqNullSafe(True), col("batch_id")))


def _compute_failure_deltas(constraints: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return ``failures`` of +1 or -1 per constraint that flips when ``loses`` replaces ``lost``."""
    claims = skew_join(constraints.where("claimed"), verdicts, "batch_id", "left")
    affected_values = claims.where("loses != lost").select(_VALUE_KEY)
    holders = skew_join(claims, affected_values, _VALUE_KEY, "left_semi").groupBy(
        _VALUE_KEY
    )
    holders = holders.agg(
        _first_accepted_batch_id("lost").alias("before"),
        _first_accepted_batch_id("loses").alias("after"),
    )
    changed = skew_join(constraints.where("NOT hopeless"), holders, _VALUE_KEY)
    changed = changed.where(_constraint_fails("before") != _constraint_fails("after"))
    return changed.select(
        "batch_id", when(_constraint_fails("after"), 1).otherwise(-1).alias("failures")
    )


def _propagate_verdict_changes(
    constraints: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Propagate each verdict change transitively to dependent batches.

    A batch is linked to the latest earlier batch it depends on if flipping that batch's verdict
    alone would also flip its own. This is a heuristic that the next pass verifies, but it never
    corrupts a verdict derived from correct ones.
    """
    claims = skew_join(
        constraints.where("claimed"), verdicts, "batch_id", "left"
    ).groupBy(_VALUE_KEY)
    holders = claims.agg(
        _first_accepted_batch_id("lost").alias("holder"),
        F.min("batch_id").alias("first"),
    )
    dependencies = skew_join(
        constraints.where("NOT hopeless"), holders, _VALUE_KEY
    ).where("first < batch_id")
    failure_deltas = dependencies.groupBy(
        "batch_id", expr("if(holder < batch_id, holder, first) AS rival")
    )
    failure_deltas = failure_deltas.agg(
        F.sum(when(_constraint_fails("holder"), -1).otherwise(1)).alias("swing")
    )
    latest_dependencies = latest_per_key(failure_deltas, ["batch_id"], "rival")
    batches = materialize(
        latest_dependencies.join(verdicts, "batch_id", "full")
        .fillna(0, "failures")
        .fillna(False)
    )
    links = batches.selectExpr(
        "batch_id AS node",
        "if(loses != (failures + swing > 0), rival, NULL) AS parent",
        "bigint(loses != lost) AS amount",
    )
    flip_counts = sum_to_root(links).toDF("batch_id", "overturns")
    return batches.join(flip_counts, "batch_id").selectExpr(
        "batch_id", "failures", "lost", "lost != (overturns % 2 = 1) AS loses"
    )
