"""Load an export into a table folder, or dump a portfolio back to files."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from taskfolio.functions.text import columns_to_string_array
from taskfolio.model import PERSON_TABLES, PROJECTS, TABLES
from taskfolio.operators.frames import union_all
from taskfolio.plans.derived import with_age, with_progress
from taskfolio.quality.faults import first_violated_rule
from taskfolio.quality.references import drop_invalid_rows
from taskfolio.quality.stored import find_invalid_stored_rows
from taskfolio.sources.portfolio import (
    Portfolio,
    export_path,
    read_portfolio,
    read_table,
)
from taskfolio.sources.table_folder import TableFolder

QUARANTINE = "quarantined_export_rows"


def rebuild(export: str, target: TableFolder, as_of: date | None = None) -> None:
    """Overwrite ``target`` with the rows of an export or dump that pass validation.

    Age is a required column, so it is computed before validation, as of ``as_of`` (default: today).
    Progress is computed last, from the loaded tasks. Invalid rows are written to ``QUARANTINE``
    with their values and violations.
    """
    source = read_portfolio(target.spark, export)
    source = source.replace(
        **{t.name: with_age(source[t.name], as_of) for t in PERSON_TABLES}
    )
    with target.new_version() as version:
        invalid_dfs = find_invalid_stored_rows(source)
        valid_dfs = {
            name: drop_invalid_rows(source[name], TABLES[name], invalid_dfs[name])
            for name in TABLES
        }
        valid_dfs["projects"] = with_progress(valid_dfs["projects"], valid_dfs["tasks"])
        version.clear()
        for name, df in valid_dfs.items():
            version.replace(name, df)
        version.replace(
            QUARANTINE,
            union_all(_build_quarantine_rows(*item) for item in invalid_dfs.items()),
        )


def _build_quarantine_rows(table_name: str, invalid_df: DataFrame) -> DataFrame:
    return invalid_df.select(
        lit(table_name).alias("table_name"),
        col(TABLES[table_name].key).alias("row_key"),
        first_violated_rule().alias("verdict"),
        "faults",
        columns_to_string_array(TABLES[table_name].export_schema).alias("cells"),
    )


def adopt(
    export: str,
    target: TableFolder,
    as_of: date | None = None,
    names: Iterable[str] = TABLES,
) -> None:
    """Reinitialize ``target`` from an export without validation.

    Only tables that gain a derived column are written. The others, notably the tasks table, are
    linked rather than copied, so the export must not be moved or deleted.
    """
    spark = target.spark
    with target.new_version() as version:
        version.clear()
        for name in names:
            df = read_table(spark, export, name)
            if TABLES[name] in PERSON_TABLES:
                version.replace(name, with_age(df, as_of))
            elif TABLES[name] is PROJECTS:
                version.replace(
                    name, with_progress(df, read_table(spark, export, "tasks"))
                )
            else:
                version.link(name, export_path(export, name), df.schema)


def dump(portfolio: Portfolio, target: TableFolder) -> None:
    """Write all rows of the seven tables, without validation or derived columns."""
    with target.new_version() as version:
        for name, table in TABLES.items():
            version.replace(name, portfolio[name].to(table.export_schema))


def compact(tables: TableFolder, names: Iterable[str] = TABLES) -> None:
    """Rewrite each table as a single snapshot to avoid merging a long change history on read."""
    with tables.new_version() as version:
        for name in names:
            version.replace(name, tables.read(name))


def union_tables_as_text(
    tables: TableFolder, names: Iterable[str] = TABLES
) -> DataFrame:
    """Union tables into one schema: ``table_name``, ``row_key``, ``cells`` and derived columns."""

    def serialize_table(name: str) -> DataFrame:
        df = tables.read(name)
        export_schema = TABLES[name].export_schema
        return df.select(
            lit(name).alias("table_name"),
            col(TABLES[name].key).alias("row_key"),
            columns_to_string_array(export_schema).alias("cells"),
            *[column for column in df.columns if column not in export_schema.names],
        )

    return union_all(map(serialize_table, names))
