"""Read-only audits that find invalid, unused or suspicious records in the stored tables."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    trim,
    when,
)

from taskfolio.functions.amounts import coalesce_to_zero
from taskfolio.functions.tasks import COMPLETE, is_complete
from taskfolio.model import TABLES, TASKS, Field
from taskfolio.operators.frames import union_all
from taskfolio.operators.joins import skew_join, tiled_join
from taskfolio.operators.ordered import ordered_groups, row_number
from taskfolio.plans.derived import union_people
from taskfolio.plans.staffing import with_project
from taskfolio.sources.portfolio import Portfolio
from taskfolio.sources.scratch import materialize


def find_dangling_references(portfolio: Portfolio) -> DataFrame:
    """Find foreign keys with no parent row. An orphaned parent still counts as existing."""
    return union_all(
        skew_join(
            portfolio[table.name].where(isnotnull(field.name)),
            portfolio[field.parent].select(
                col(TABLES[field.parent].key).alias(field.name)
            ),
            field.name,
            "left_anti",
        ).selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS row_key",
            f"'{field.name}' AS column_name",
            f"{field.name} AS value",
        )
        for table in TABLES.values()
        for field in table.references
    )


def idle_records(portfolio: Portfolio) -> DataFrame:
    """Find rows with no descendant tasks, along with their direct child counts."""
    idle_dfs = []
    for field in TASKS.references:
        referenced_keys = portfolio.tasks.select(field.name).distinct()
        child_stats = referenced_keys.selectExpr(
            "*", "true AS busy", "bigint(NULL) AS child_count"
        )
        idle_dfs += _find_idle_ancestors(portfolio, field, child_stats)
    return union_all(idle_dfs)


def _find_idle_ancestors(
    portfolio: Portfolio, foreign_key: Field, child_stats: DataFrame
) -> Iterator[DataFrame]:
    """Yield the idle rows of the table referenced by ``foreign_key`` and of its ancestor tables.

    ``child_stats`` holds the ``busy`` flag and ``child_count`` for each referenced key.
    """
    table = TABLES[foreign_key.parent]
    stats_by_key = child_stats.withColumnRenamed(foreign_key.name, table.key)
    joined = portfolio[table.name].join(stats_by_key, table.key, "left")
    yield joined.where("busy IS NOT TRUE").select(
        lit(table.name).alias("table_name"),
        col(table.key).alias("row_key"),
        *coalesce_to_zero("child_count"),
    )
    for parent_ref in table.references:
        if parent_ref.parent != table.name:
            stats_by_parent = joined.groupBy(parent_ref.name).agg(
                bool_or("busy").alias("busy"), count("*").alias("child_count")
            )
            yield from _find_idle_ancestors(portfolio, parent_ref, stats_by_parent)


def find_task_anomalies(portfolio: Portfolio) -> DataFrame:
    """Find tasks that pass validation but distort progress, timeliness or cost metrics.

    Returns one row per finding. Among tasks that differ only by id, all but the lowest id are
    flagged as ``entered_twice``.
    """
    contents = portfolio.tasks.select(
        "task_id", struct(TASKS.columns[1:]).alias("content")
    )
    ranked = (
        ordered_groups(contents, ["content"], ["task_id"]).add(copy=row_number()).rows
    )
    deadlines = portfolio.projects.select("project_id", "end_date")
    tasks = skew_join(ranked.select("*", "content.*"), deadlines, "project_id", "left")
    checks = {
        "complete_without_finish": is_complete() & isnull("finish_time"),
        "misspelt_complete": ~is_complete()
        & (lower(trim("status")) == COMPLETE.lower()),
        "finish_before_accept": col("finish_time") < col("accept_time"),
        "accepted_after_deadline": col("accept_time") > col("end_date"),
        "entered_twice": col("copy") > 1,
    }
    finding = explode(
        array([when(condition, name) for name, condition in checks.items()])
    )
    return tasks.select("task_id", finding.alias("finding"), "project_id").dropna(
        subset="finding"
    )


def duplicate_people(portfolio: Portfolio) -> DataFrame:
    """Find duplicate people by email, including case variants that the unique constraint misses.

    ``kept_id`` is the record to merge into: the lowest id with that email in the same table.
    ``same_birthday`` indicates whether the birthdays also match, as expected of a true duplicate.
    """
    people = union_people(portfolio, "email", "birthday").where("email != ''")
    people = people.withColumn("mailbox", lower("email"))
    dedup_keys = ["table_name", "mailbox"]
    duplicate_groups = (
        people.groupBy(dedup_keys)
        .agg(
            F.min(struct("person_id", "birthday")).alias("kept"),
            count("*").alias("people"),
        )
        .where("people > 1")
    )
    duplicates = skew_join(people, duplicate_groups, dedup_keys).where(
        "person_id != kept.person_id"
    )
    return duplicates.selectExpr(
        "table_name",
        "person_id",
        "email",
        "kept.person_id AS kept_id",
        "birthday = kept.birthday AS same_birthday",
    )


def match_customers_to_employees(portfolio: Portfolio) -> DataFrame:
    """Match customers to employees by phone or case-insensitive email.

    ``own_task_count`` counts the employee's tasks on the customer's projects, which indicate a
    conflict of interest.
    """

    def unpivot_contacts(people: DataFrame, key: str) -> DataFrame:
        stack_expr = "stack(2, true, phone, false, lower(email)) AS (is_phone, contact)"
        return people.selectExpr(key, stack_expr).where("contact != ''")

    pair_keys = ["customer_id", "employee_id"]
    matches = tiled_join(
        unpivot_contacts(portfolio.customers, "customer_id"),
        unpivot_contacts(portfolio.employees, "employee_id"),
        ["is_phone", "contact"],
    )
    pairs = materialize(
        matches.groupBy(pair_keys).agg(
            bool_or("is_phone").alias("same_phone"),
            bool_or(~col("is_phone")).alias("same_email"),
        )
    )
    matched_employees = pairs.select("employee_id").distinct()
    tasks = with_project(
        skew_join(portfolio.tasks, matched_employees, "employee_id"),
        portfolio,
        "requirement_id",
    )
    grouped = skew_join(tasks, portfolio.requirements, "requirement_id").groupBy(
        pair_keys
    )
    pair_counts = pairs.join(
        grouped.agg(count("*").alias("own_task_count")), pair_keys, "left"
    )
    return pair_counts.select(*pairs.columns, *coalesce_to_zero("own_task_count"))
