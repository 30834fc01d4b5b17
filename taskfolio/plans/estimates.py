"""Approximate distinct counts, quantiles and heavy hitters using mergeable sketches.

Each Spark task builds sketches for its own partition and only the sketches are shuffled, so shuffle
cost and memory do not grow with group size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from taskfolio.functions.amounts import coalesce_to_zero
from taskfolio.functions.dates import month_from_index, month_index
from taskfolio.functions.tasks import duration_seconds, has_duration
from taskfolio.model import TABLES, TEXT, Table
from taskfolio.operators.frames import union_all
from taskfolio.operators.joins import skew_join
from taskfolio.plans.staffing import company_tasks
from taskfolio.sources.portfolio import Portfolio

SKETCH_BITS = 14
"""HyperLogLog with 2**14 registers: about 0.8% standard error, less for small sets."""
QUANTILE_ACCURACY = 2_000
"""A quantile's rank error is at most the row count divided by this value."""
MERGE_GROUPS = 256
"""Number of partial merge groups for whole-table sketches, so no single task merges them all."""

_PROFILED_COLUMNS = [
    (name, column) for name in TABLES for column in TABLES[name].export_schema.names
]


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch of non-null values, hashed to support any type and empty strings."""
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), SKETCH_BITS)


def _group_for_partial_merge(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn("_group", spark_partition_id() % MERGE_GROUPS).groupBy(
        "_group", *keys
    )


def company_reach(portfolio: Portfolio) -> DataFrame:
    """Estimate the number of distinct projects and customers for each company."""
    requirements = portfolio.requirements.select("requirement_id", "customer_id")
    projects = skew_join(portfolio.projects, requirements, "requirement_id", "left")
    return (
        skew_join(company_tasks(portfolio), projects, "project_id")
        .groupBy("company_id")
        .agg(
            count("*").alias("task_count"),
            hll_sketch_estimate(_distinct_sketch("project_id")).alias(
                "project_estimate"
            ),
            hll_sketch_estimate(_distinct_sketch("customer_id")).alias(
                "customer_estimate"
            ),
        )
    )


def active_staff(portfolio: Portfolio, trailing_months: int = 12) -> DataFrame:
    """Estimate distinct employees who accepted tasks per project, by month and trailing window."""
    monthly = portfolio.tasks.groupBy(
        "project_id", month_index(col("accept_time")).alias("month")
    ).agg(
        count("*").alias("task_count"), _distinct_sketch("employee_id").alias("staff")
    )
    month_window = Window.partitionBy("project_id").orderBy("month")
    trailing_window = month_window.rangeBetween(1 - trailing_months, 0)
    return monthly.join(portfolio.projects.select("project_id"), "project_id").select(
        "project_id",
        month_from_index(col("month")).alias("month_start"),
        "task_count",
        hll_sketch_estimate("staff").alias("staff_month"),
        hll_sketch_estimate(hll_union_agg("staff").over(trailing_window)).alias(
            "staff_year"
        ),
    )


def task_duration_quantiles(portfolio: Portfolio) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of task duration for each company."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        duration_seconds(), [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        company_tasks(portfolio)
        .where(has_duration())
        .groupBy("company_id")
        .agg(
            count("*").alias("task_count"),
            *[quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)],
        )
    )


def find_heavy_hitters(tasks: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find all projects and employees with at least ``min_share`` of the tasks.

    A frequent-items sketch of ``k`` items has a count error below ``6 / k`` of its rows, and the
    bound also holds when summing over merge groups. That error is a quarter of ``min_share`` and
    the reporting threshold is three quarters, so no key below half of ``min_share`` is returned.
    """
    sketch_size = round(24 / min_share)
    columns = ["project_id", "employee_id"]
    partial_top_k = _group_for_partial_merge(tasks).agg(
        *[
            expr(f"approx_top_k({name}, {sketch_size}, {sketch_size}) AS {name}")
            for name in columns
        ]
    )
    return (
        partial_top_k.unpivot([], columns, "column_name", "items")
        .select("column_name", inline("items").alias("value", "tasks"))
        .groupBy("column_name", "value")
        .agg(F.sum("tasks").alias("task_estimate"))
        .where(
            col("task_estimate") >= tasks.agg(count("*")).scalar() * min_share * 0.75
        )
    )


def column_profile(portfolio: Portfolio) -> DataFrame:
    """Profile each exported column: row and null counts, max length and distinct count estimate."""
    cells = union_all(
        _unpivot_for_profile(portfolio[name], table) for name, table in TABLES.items()
    )
    partial_profiles = _group_for_partial_merge(cells, "column").agg(
        count("*").alias("rows"),
        count_if(isnull("hash")).alias("nulls"),
        F.max("length").alias("length"),
        hll_sketch_agg("hash", SKETCH_BITS).alias("sketch"),
    )
    profiles = partial_profiles.groupBy("column").agg(
        F.sum("rows").alias("row_count"),
        F.sum("nulls").alias("null_count"),
        F.max("length").alias("max_length"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
    )
    values_sql = ", ".join(
        f"({i}, '{t}', '{c}')" for i, (t, c) in enumerate(_PROFILED_COLUMNS)
    )
    column_lookup = cells.sparkSession.sql(f"VALUES {values_sql}").toDF(
        "column", "table_name", "column_name"
    )
    return column_lookup.join(profiles, "column", "left").select(
        "table_name",
        "column_name",
        *coalesce_to_zero("row_count", "null_count"),
        "max_length",
        *coalesce_to_zero("distinct_estimate"),
    )


def _unpivot_for_profile(df: DataFrame, table: Table) -> DataFrame:
    """Unpivot to one row per value: its column index in ``_PROFILED_COLUMNS``, length and hash."""

    def build_cell_expr(field: StructField) -> str:
        length_expr = f"length({field.name})" if field.dataType == TEXT else "NULL"
        hash_expr = f"nvl2({field.name}, xxhash64({field.name}), NULL)"
        return f"{_PROFILED_COLUMNS.index((table.name, field.name))}, {length_expr}, {hash_expr}"

    exprs = [build_cell_expr(field) for field in table.export_schema]
    return df.selectExpr(
        f"stack({len(exprs)}, {', '.join(exprs)}) AS (column, length, hash)"
    )
