"""Run data quality checks and audits on an export folder and its feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskfolio.quality import audits, checks, removals, stored
from taskfolio.sources.portfolio import read_feed, read_portfolio


def _read_staged_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "insert_rows")


def _read_removal_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "key_removals")


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Find required values that are null or omitted in staged rows."""
    return checks.find_missing_values(_read_staged_rows(spark, folder))


def check_type_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged values that do not fit their declared type."""
    return checks.find_type_violations(_read_staged_rows(spark, folder))


def check_allowed_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged gender values that are not in the allowed list."""
    return checks.find_disallowed_values(_read_staged_rows(spark, folder))


def check_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged birth dates before year 1."""
    return checks.find_early_dates(_read_staged_rows(spark, folder))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged primary keys that already exist or are staged more than once."""
    return checks.find_primary_key_conflicts(
        _read_staged_rows(spark, folder), read_portfolio(spark, folder)
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged phones and emails that are not unique within their table."""
    return checks.find_contact_conflicts(
        _read_staged_rows(spark, folder), read_portfolio(spark, folder)
    )


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged foreign keys whose parent row does not exist yet."""
    return checks.find_missing_parents(
        _read_staged_rows(spark, folder), read_portfolio(spark, folder)
    )


def check_manager_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged employees whose manager does not exist yet."""
    return checks.find_missing_managers(
        _read_staged_rows(spark, folder), read_portfolio(spark, folder)
    )


def check_parent_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored child rows that block each delete or re-key request."""
    return removals.removal_blockers(
        _read_removal_requests(spark, folder), read_portfolio(spark, folder)
    )


def removal_cascade_plan(spark: SparkSession, folder: str) -> DataFrame:
    """List all rows that must be deleted or reassigned for the requested deletes to succeed."""
    return removals.plan_cascade_deletes(
        _read_removal_requests(spark, folder), read_portfolio(spark, folder)
    )


def manager_reassignment_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Propose a new manager for each employee whose manager has a delete request."""
    employees = read_portfolio(spark, folder).employees
    return removals.plan_reassignments(_read_removal_requests(spark, folder), employees)


def stored_reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored foreign keys with no matching parent row."""
    return audits.find_dangling_references(read_portfolio(spark, folder))


def stored_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List every rule violation in the stored rows, showing what a rebuild would reject and why."""
    return stored.find_rule_violations(read_portfolio(spark, folder))


def idle_records(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored rows with no dependent tasks."""
    return audits.idle_records(read_portfolio(spark, folder))


def task_anomaly_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find tasks that are valid but anomalous."""
    return audits.find_task_anomalies(read_portfolio(spark, folder))


def duplicate_people(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate customers and employees whose emails differ only by case."""
    return audits.duplicate_people(read_portfolio(spark, folder))


def customer_employee_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find people who are both customer and employee, and their tasks on their own projects."""
    return audits.match_customers_to_employees(read_portfolio(spark, folder))
