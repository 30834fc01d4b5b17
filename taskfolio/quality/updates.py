"""Validate updates to stored rows as if they ran sequentially in ``row_id`` order.

An update is a staged row. Its primary key identifies the target, and it sets the other columns it
lists, except derived ones. It depends on earlier updates only if it sets a phone or email.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bitwise_not,
    coalesce,
    col,
    count_if,
    expr,
    get,
    getbit,
    isnull,
    lit,
    struct,
    when,
)

from taskfolio.model import DATE, MONEY, TABLES, TIME, Field, Table
from taskfolio.operators.frames import union_all
from taskfolio.operators.joins import flag_matches, skew_join
from taskfolio.operators.ordered import (
    lead,
    ordered_groups,
    lag,
    running_min,
    running_sum,
)
from taskfolio.operators.sieve import bloom_prefilter, with_keys, without_keys
from taskfolio.quality.faults import REFERENCE, RULES, SHAPE, UNIQUE
from taskfolio.quality.links import VALUE_KEY, with_stored_count
from taskfolio.quality.offered import (
    first_violated_row_rule,
    cells,
    is_well_formed,
    row_key,
)
from taskfolio.quality.rows import OK
from taskfolio.sources.portfolio import Portfolio
from taskfolio.sources.scratch import materialize, materialize_measured

UNKNOWN = "unknown"
TARGET = ["table_name", "row_key"]

_CELL_KEY = [*TARGET, "column_name"]


def is_settable(table: Table, field: Field) -> bool:
    """Return whether an update can set the field."""
    return field.name != table.key and not field.derived


def validate_updates(
    updates: DataFrame, stored: Portfolio
) -> tuple[DataFrame, DataFrame]:
    """Return the updates with ``row_key``, ``verdict`` and ``changed_columns``, and their writes.

    The verdict is ``shape``, ``unknown`` if the target is not stored, the first rule an assigned
    value violates, or ``ok``. A write is one column of an ``ok`` update, with its ``value`` as a
    string, the ``day`` it was sent, and ``is_last`` marking the final write to that row and column.
    """
    updates = updates.withColumn("row_key", when(is_well_formed(), row_key()))
    targets = materialize(_get_target_rows(updates, stored))
    assignments = materialize(_extract_assignments(updates, targets))
    constraint_values = materialize(_count_stored_matches(assignments, stored))
    orphans = constraint_values.where(
        (col("link") == REFERENCE) & (col("stored_count") == 0)
    )
    violations = assignments.where("rule IS NOT NULL").select("row_id", "rule")
    violations = materialize(violations.union(orphans.select("row_id", lit(REFERENCE))))
    conflicts = _find_unique_conflicts(
        constraint_values.where(col("link") == UNIQUE).drop("link"), violations
    )
    violations = violations.union(conflicts.withColumn("rule", lit(UNIQUE)))

    writes = materialize(_writes(without_keys(assignments, violations, "row_id")))
    outcomes = _summarize_outcomes(violations, writes)
    validated_df = skew_join(
        updates, targets.selectExpr(*TARGET, "true AS known"), TARGET, "left"
    )
    verdict = when(~is_well_formed(), SHAPE).when(isnull("known"), UNKNOWN)
    validated_df = validated_df.join(outcomes, "row_id", "left").withColumn(
        "verdict", coalesce(verdict, "rule", lit(OK))
    )
    changed_columns = when(col("verdict") == OK, coalesce("changed", array()))
    validated_df = validated_df.select(
        *updates.columns, "verdict", changed_columns.alias("changed_columns")
    )
    return validated_df, writes


def _writes(accepted_df: DataFrame) -> DataFrame:
    """Flag whether each accepted assignment ``changes`` its cell and ``is_last`` to write to it."""
    by_cell = ordered_groups(accepted_df, _CELL_KEY, ["row_id"])
    return by_cell.add(earlier=lag(struct("value")), later=lead("row_id")).rows.select(
        "row_id",
        *_CELL_KEY,
        "value",
        "day",
        expr("NOT value <=> nvl2(earlier, earlier.value, stored) AS changes"),
        isnull("later").alias("is_last"),
    )


def _summarize_outcomes(violations: DataFrame, writes: DataFrame) -> DataFrame:
    """Return each update's first violated ``rule`` and its ``changed`` columns.

    Both are encoded as integers for the shuffle: a rule index and a column bitmask.
    """
    column_names = {
        f.name
        for table in TABLES.values()
        for f in table.fields
        if is_settable(table, f)
    }
    rules = lit(list(RULES))
    columns = lit(sorted(column_names))
    changes = writes.where("changes").select(
        "row_id", array_position(columns, col("column_name")).cast("int").alias("place")
    )
    outcomes = (
        union_all([violations, changes])
        .groupBy("row_id")
        .agg(
            F.min(array_position(rules, col("rule"))).cast("int").alias("rule"),
            expr("bit_or(shiftleft(1L, place - 1)) AS places"),
        )
    )
    return outcomes.select(
        "row_id",
        get(rules, col("rule") - 1).alias("rule"),
        F.filter(columns, lambda _, index: getbit("places", index) == 1).alias(
            "changed"
        ),
    )


def _get_target_rows(updates: DataFrame, stored: Portfolio) -> DataFrame:
    """Return the targeted stored rows, with their settable values as a string map in ``row``."""
    target_keys = materialize(updates.select(TARGET).distinct())

    def get_table_targets(table: Table) -> DataFrame:
        keys = target_keys.where(col("table_name") == table.name).select("row_key")
        column_names = [
            field.name for field in table.fields if is_settable(table, field)
        ]
        map_entries = ", ".join(f"'{name}', string({name})" for name in column_names)
        df = with_keys(stored[table.name], keys.toDF(table.key), table.key)
        return df.selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS row_key",
            f"map({map_entries}) AS row",
        )

    return union_all(map(get_table_targets, TABLES.values()))


def _normalize_value(field: Column, value: Column) -> Column:
    """Convert a value to its canonical string form so that equivalent values compare equal."""
    canonical_forms = [
        when(
            field["type"] == data_type.simpleString(),
            value.try_cast(data_type).cast("string"),
        )
        for data_type in (DATE, TIME, MONEY)
    ]
    return coalesce(*canonical_forms, value)


def _extract_assignments(updates: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each assignment's new ``value``, ``stored`` value and any violated row-level ``rule``."""
    field, value = col("field"), col("value")
    matched_df = skew_join(updates, targets, TARGET).drop("row_key")
    return (
        cells(matched_df, is_settable, "row", "sent_at")
        .where("NOT omitted")
        .select(
            "row_id",
            *_CELL_KEY,
            "field.link",
            "field.domain",
            col("sent_at").cast("date").alias("day"),
            _normalize_value(field, value).alias("value"),
            col("row")[col("column_name")].alias("stored"),
            first_violated_row_rule(field, value).alias("rule"),
        )
    )


def _count_stored_matches(assignments: DataFrame, stored: Portfolio) -> DataFrame:
    """Return the phone, email and foreign key assignments with each value's ``stored_count``."""
    constraint_values = assignments.where(
        "link IS NOT NULL AND value IS NOT NULL"
    ).drop("day", "rule")
    return skew_join(
        constraint_values,
        with_stored_count(constraint_values.select(VALUE_KEY).distinct(), stored),
        VALUE_KEY,
    )


def _find_contested_claims(claims: DataFrame, violations: DataFrame) -> DataFrame:
    """Return the ``claims`` (unique-column assignments) that can cause or affect a conflict.

    A value is contested only if two rows have it or are assigned it. An update that assigns no such
    value is already resolved, and matters only if it may free a contested value by overwriting it.
    The ``broken`` column flags updates that already have a violation.
    """
    contested_values = claims.groupBy(VALUE_KEY).agg(
        expr("min(row_key) < max(row_key) AS is_shared"),
        expr("bool_or(stored_count > int(stored <=> value)) AS is_held"),
    )
    contested_values = materialize(
        contested_values.where("is_shared OR is_held").select(VALUE_KEY)
    )
    unresolved_df = skew_join(
        bloom_prefilter(claims, contested_values, *VALUE_KEY),
        contested_values,
        VALUE_KEY,
        "left_semi",
    )
    update_flags = [
        unresolved_df.selectExpr("row_id", "true AS open"),
        violations.select("row_id", "rule"),
    ]
    update_flags = (
        union_all(update_flags)
        .groupBy("row_id")
        .agg(expr("count(open) > 0 AS open"), expr("count(rule) > 0 AS broken"))
    )
    claims = claims.join(materialize(update_flags), "row_id", "left").fillna(
        False, ["open", "broken"]
    )
    claims = claims.where("open OR NOT broken")
    claims = flag_matches(
        claims, contested_values.toDF("domain", "stored"), "starts_contested"
    )
    by_cell = (
        ordered_groups(claims, _CELL_KEY, ["row_id"]).add(follows_open=lag("open")).rows
    )
    relevant_df = by_cell.where("open OR coalesce(follows_open, starts_contested)")
    return relevant_df.drop("open", "follows_open", "starts_contested")


def _find_unique_conflicts(claims: DataFrame, violations: DataFrame) -> DataFrame:
    """Return the ``row_id`` of each update that would violate a unique constraint when it runs.

    Start by assuming that no update conflicts, then re-evaluate against the previous result until
    a fixed point is reached. Updates depend only on earlier ones, so this matches sequential order.
    """
    claims = materialize(_find_contested_claims(claims, violations))
    conflicts = violations.select("row_id").limit(0)
    while True:
        flagged_df = flag_matches(claims, conflicts, "clashes")
        current_conflicts = _clashes_if(
            flagged_df.withColumn("refused", col("broken") | col("clashes"))
        )
        previous_conflicts = conflicts.selectExpr("row_id", "false")
        combined_df = current_conflicts.selectExpr("row_id", "true AS now").union(
            previous_conflicts
        )
        conflict_status, metrics = materialize_measured(
            combined_df.groupBy("row_id").agg(
                F.max("now").alias("now"), F.min("now").alias("new")
            ),
            overturned=count_if(col("now") == col("new")),
        )
        conflicts = conflict_status.where("now").select("row_id")
        if not metrics["overturned"]:
            return conflicts


def _clashes_if(claims: DataFrame) -> DataFrame:
    """Return the conflicting assignments, assuming exactly those not ``refused`` are applied."""
    is_accepted = ~col("refused")
    latest_accepted = running_min(
        when(is_accepted, struct(bitwise_not("row_id"), "value"))
    )
    by_cell = ordered_groups(claims, _CELL_KEY, ["row_id"]).add(grant=latest_accepted)
    history_df = by_cell.add(earlier=lag("grant")).rows
    history_df = history_df.withColumn("held", coalesce("earlier.value", "stored"))
    history_df = history_df.withColumn(
        "moves", (is_accepted & expr("NOT held <=> value")).cast("int")
    )

    increments = history_df.selectExpr(
        "row_id",
        *VALUE_KEY,
        "moves AS step",
        "stored_count - moves - int(held <=> value) AS others",
    )
    decrements = history_df.where("moves = 1 AND held IS NOT NULL")
    decrements = decrements.selectExpr(
        "row_id", "domain", "held AS value", "-1 AS step"
    )
    by_value = ordered_groups(
        union_all([increments, decrements]), VALUE_KEY, ["row_id"]
    )
    return by_value.add(gained=running_sum("step")).rows.where("others + gained > 0")
