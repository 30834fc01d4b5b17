"""SQL table functions for the reports, e.g. ``SELECT * FROM company_summary('CO1')``.

Each function filters a temporary view of its report over all subjects. Spark inlines both and
pushes the filter down to the subject table scan, so report logic is not duplicated in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskfolio.functions.text import REDUNDANT_ESCAPE_PATTERN
from taskfolio.operators.parallel import run_concurrently
from taskfolio.reports.definitions import (
    INVALID_SEARCH_MODE_MESSAGE,
    BY_ID,
    BY_NAME,
    REPORTS,
    Report,
    SearchMode,
)
from taskfolio.sources.portfolio import Portfolio

# Parameters are prefixed because a column with the same name would silently shadow them.
_ID_PREDICATE = "subject_id = p_argument"
_NAME_PREDICATE = (
    "lower(subject_name) LIKE"
    f" regexp_replace(lower('%' || p_argument || '%'), r'{REDUNDANT_ESCAPE_PATTERN}', '$1')"
)


def register_sql_functions(spark: SparkSession, portfolio: Portfolio) -> None:
    """Create or replace one temporary table function per report over ``portfolio``."""

    def register(report: Report) -> None:
        search_columns = (
            ["subject_id"]
            if report.search is SearchMode.ID
            else ["subject_id", "subject_name"]
        )
        report.for_all(portfolio, *search_columns).createOrReplaceTempView(
            _view_name(report)
        )
        spark.sql(_build_function_ddl(report))

    run_concurrently(spark, register, REPORTS.values())


def drop_sql_functions(spark: SparkSession) -> None:
    """Drop the table functions and their views from the session, if they exist."""
    for report in REPORTS.values():
        spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {report.name}")
        spark.catalog.dropTempView(_view_name(report))


def call_sql_function(
    spark: SparkSession, report_name: str, *arguments: str | None
) -> DataFrame:
    """Call a registered function. Arguments are bound as parameters, never interpolated."""
    placeholders = ", ".join("?" for _ in arguments)
    return spark.sql(
        f"SELECT * FROM {REPORTS[report_name].name}({placeholders})",
        args=list(arguments),
    )


def _view_name(report: Report) -> str:
    return f"{report.name}_for_all"


def _build_function_ddl(report: Report) -> str:
    select = f"SELECT {', '.join(report.columns)} FROM {_view_name(report)}"
    parameters = "p_argument STRING"
    if report.search is SearchMode.ID:
        body = f"{select} WHERE {_ID_PREDICATE}"
    elif report.search is SearchMode.ID_OR_NAME:
        body = f"{select} WHERE {_ID_PREDICATE} OR {_NAME_PREDICATE}"
    else:
        parameters = f"p_search_by STRING, {parameters}"
        # Validate in a separate UNION branch so an invalid mode raises even when there are no rows.
        body = f"""
            {select}
            WHERE (p_search_by = '{BY_ID}' AND {_ID_PREDICATE})
               OR (p_search_by = '{BY_NAME}' AND {_NAME_PREDICATE})
            UNION ALL
            SELECT {", ".join("NULL" for _ in report.columns)}
            WHERE if(p_search_by IN ('{BY_ID}', '{BY_NAME}'), false,
                     raise_error('{INVALID_SEARCH_MODE_MESSAGE}'))
        """
    signature = f"{report.name}({parameters})"
    return (
        f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS TABLE RETURN {body}"
    )
