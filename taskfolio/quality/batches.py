"""Validate multi-row inserts as if each batch ran sequentially and atomically.

A batch's outcome depends on which earlier batches were accepted: one may have inserted the same
key, or the parent row it references. Rows are reduced to the few values that can affect the
outcome, and ``operators.contests`` resolves those without iterating over individual batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from taskfolio.operators.contests import find_rejected_batches, find_failed_constraints
from taskfolio.operators.frames import union_all
from taskfolio.operators.joins import skew_join
from taskfolio.quality.faults import has_no_violations
from taskfolio.quality.links import (
    VALUE_KEY,
    is_unique_constraint,
    extract_constraint_values,
    with_stored_count,
)
from taskfolio.quality.rows import add_constraint_violations
from taskfolio.sources.portfolio import Portfolio
from taskfolio.sources.scratch import materialize

_CONSTRAINT_KEY = ["batch_id", *VALUE_KEY]


def validate_batches(
    incoming: DataFrame, stored: Portfolio
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return batch decisions, accepted rows, and rejected rows with all their ``faults``.

    Each decision holds a batch's ``row_count`` and ``accepted`` flag. Primary key, unique and
    foreign key constraints are checked against the stored rows, accepted batches with a lower
    ``batch_id``, and all rows of the same batch.
    """
    invalid_batches = (
        incoming.where(~has_no_violations())
        .selectExpr("batch_id", "true AS hopeless")
        .distinct()
    )
    constraints = materialize(
        union_all(
            [
                _build_batch_constraints(extract_constraint_values(incoming), stored),
                invalid_batches,
            ]
        )
    )
    rejected_ids = find_rejected_batches(constraints)

    batch_sizes = incoming.groupBy("batch_id").agg(count("*").alias("row_count"))
    decisions = batch_sizes.join(
        rejected_ids.withColumn("accepted", lit(False)), "batch_id", "left"
    )
    rejected_rows = skew_join(incoming, rejected_ids, "batch_id", "left_semi")
    failures = find_failed_constraints(constraints, rejected_ids).select(
        *_CONSTRAINT_KEY, "claimed"
    )
    rejected_values = extract_constraint_values(rejected_rows).withColumn(
        "claimed", is_unique_constraint()
    )
    return (
        decisions.fillna(True, "accepted"),
        skew_join(incoming, rejected_ids, "batch_id", "left_anti"),
        add_constraint_violations(
            rejected_rows, skew_join(rejected_values, failures, failures.columns)
        ),
    )


def _build_batch_constraints(
    constraint_values: DataFrame, stored: Portfolio
) -> DataFrame:
    """Return the values that could violate a constraint, one row per batch and value.

    ``claimed`` is true for unique values and false for foreign keys. ``hopeless`` marks a
    constraint that fails regardless of other batches. Most values are pruned because exactly one
    row holds them, and that row is either stored or in the only batch that uses the value.
    """
    insert_count = count_if(is_unique_constraint()).alias("claims")
    value_stats = constraint_values.groupBy(VALUE_KEY).agg(
        insert_count, (F.min("batch_id") < F.max("batch_id")).alias("shared")
    )
    candidates = with_stored_count(value_stats, stored).where(
        "claims + stored_count != 1 OR (claims = 1 AND shared)"
    )
    return (
        skew_join(
            constraint_values, candidates.select(*VALUE_KEY, "stored_count"), VALUE_KEY
        )
        .groupBy(*_CONSTRAINT_KEY, "stored_count")
        .agg(insert_count)
        .where("claims > 0 OR stored_count = 0")
        .selectExpr(
            *_CONSTRAINT_KEY,
            "claims > 0 AS claimed",
            "claims + stored_count > 1 AS hopeless",
        )
    )
