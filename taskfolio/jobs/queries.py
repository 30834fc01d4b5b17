"""Dry runs of the batch jobs against a full export folder.

Each query runs its job in a new table folder under ``spark.checkpoint.dir`` and returns the job's
output. The export is not modified.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from taskfolio.jobs import inserts, load, outputs, refresh, updates
from taskfolio.model import EMPLOYEES, EXPORT_DATE, PERSON_TABLES, TABLES
from taskfolio.operators.frames import union_all
from taskfolio.plans.derived import union_people
from taskfolio.plans.people import PERSON_KEY
from taskfolio.sources.portfolio import Portfolio, read_feed, read_portfolio
from taskfolio.sources.table_folder import TableFolder, trial_folder


def _adopt_export(
    spark: SparkSession, folder: str, names: Iterable[str] = TABLES
) -> TableFolder:
    tables = trial_folder(spark)
    load.adopt(folder, tables, EXPORT_DATE, names)
    return tables


def _stage_tables(spark: SparkSession, folder: str, *names: str) -> TableFolder:
    target = trial_folder(spark)
    inserts.stage_typed_rows(read_feed(spark, folder, "insert_rows"), target, names)
    return target


def rebuild_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and load the export, and return each row's load status with its age or progress."""
    tables = trial_folder(spark)
    load.rebuild(folder, tables, EXPORT_DATE)
    loaded_dfs = [
        tables.read(name).selectExpr(
            f"'{name}' AS table_name",
            f"{table.key} AS row_key",
            "true AS loaded",
            *[field.name for field in table.fields if field.derived],
        )
        for name, table in TABLES.items()
    ]
    rejected_df = tables.read(load.QUARANTINE).selectExpr(
        "table_name", "row_key", "false AS loaded"
    )
    return union_all([*loaded_dfs, rejected_df])


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Dump the seven tables, read them back and return each row's values as strings."""
    tables = trial_folder(spark)
    load.dump(read_portfolio(spark, folder), tables)
    return load.union_tables_as_text(tables)


def _run_append_job(spark: SparkSession, folder: str) -> TableFolder:
    tables = _adopt_export(spark, folder)
    inserts.append_batches(read_feed(spark, folder, "insert_rows"), tables)
    return tables


def append_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Append the incoming batches in order and return whether each was accepted."""
    return _run_append_job(spark, folder).read(inserts.BATCH_LOG)


def rejected_batch_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Append the incoming batches in order and return each row's violations in rejected batches."""
    return inserts.explode_rejected_violations(
        _run_append_job(spark, folder).read(inserts.REJECTED_BATCHES)
    )


def portfolio_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all four feeds in one run and return the final rows as text, with age or progress."""
    tables = _adopt_export(spark, folder)
    feeds = ("insert_rows", "task_changes", "person_changes", "key_removals")
    refresh.refresh_portfolio(
        *[read_feed(spark, folder, name) for name in feeds], tables
    )
    return load.union_tables_as_text(tables)


def insert_rows_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load or quarantine each incoming row and return its validation result."""
    tables = _adopt_export(spark, folder)
    inserts.load_rows(read_feed(spark, folder, "insert_rows"), tables)
    return tables.read(inserts.ROW_LOG)


def typed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the incoming tasks that pass row-level checks, cast to the table schema."""
    return _stage_tables(spark, folder, "tasks").read("tasks")


def column_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed incoming projects that pass row-level checks; progress defaults to 0.00."""
    return _stage_tables(spark, folder, "projects").read("projects")


def typed_load_people(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed incoming customers and employees that pass row-level checks, with their ages."""
    staged_tables = _stage_tables(spark, folder, "customers", "employees")
    people_df = union_all(
        staged_tables.read(table.name)
        .withColumnRenamed(table.key, "person_id")
        .withColumn("table_name", lit(table.name))
        for table in PERSON_TABLES
    )
    return people_df.select("row_id", *PERSON_KEY, *EMPLOYEES.columns[1:])


def task_changes_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change log and return each task with the ``seq`` of its last applied change."""
    tables = _adopt_export(spark, folder, ["tasks"])
    updates.merge_task_changes(read_feed(spark, folder, "task_changes"), tables)
    return tables.read("tasks").join(tables.read(updates.TASK_LOG), "task_id", "left")


def progress_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each project's progress before and after merging the change log."""
    tables = _adopt_export(spark, folder, ["projects", "tasks"])
    before_df = tables.read("projects").selectExpr(
        "project_id", "progress AS progress_before"
    )
    updates.merge_task_changes(read_feed(spark, folder, "task_changes"), tables)
    after_df = tables.read("projects").selectExpr(
        "project_id", "progress AS progress_after"
    )
    return before_df.join(after_df, "project_id")


def birthday_update(spark: SparkSession, folder: str) -> DataFrame:
    """Merge person changes and return each person's birthday, job, and age with its as-of date."""
    tables = _adopt_export(spark, folder, ["customers", "employees"])
    updates.merge_person_changes(read_feed(spark, folder, "person_changes"), tables)
    people_df = union_people(Portfolio(tables.read), "birthday", "job", "age")
    age_date = coalesce("age_date", lit(EXPORT_DATE)).alias("age_date")
    joined_df = people_df.join(tables.read(updates.PERSON_LOG), PERSON_KEY, "left")
    return joined_df.select(*PERSON_KEY, "birthday", "job", age_date, "age")


def key_removals_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the delete and key update requests and return the outcome of each."""
    tables = _adopt_export(spark, folder)
    updates.apply_removals(read_feed(spark, folder, "key_removals"), tables)
    return tables.read(updates.REQUEST_LOG)


def report_calls_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write the results of all saved report calls and return each call's outcome and row count."""
    target = trial_folder(spark)
    calls_df = read_feed(spark, folder, "report_calls")
    outputs.run_report_calls(calls_df, read_portfolio(spark, folder), target)
    return target.read(outputs.CALL_LOG)


def task_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the denormalized task fact table with customer and company attributes."""
    target = trial_folder(spark)
    outputs.write_task_facts(read_portfolio(spark, folder), target)
    return target.read(outputs.TASK_FACTS)


def task_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the version history of all tasks."""
    target = trial_folder(spark)
    changes_df = read_feed(spark, folder, "task_changes")
    outputs.write_task_history(changes_df, read_portfolio(spark, folder), target)
    return target.read(outputs.TASK_HISTORY)
