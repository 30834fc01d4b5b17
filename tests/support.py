"""Helpers for building test inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from taskfolio.crosscheck import get_duckdb_sql
from taskfolio.model import FEED_SCHEMAS, TABLES

SCHEMAS = {
    **{name: table.export_schema for name, table in TABLES.items()},
    **FEED_SCHEMAS,
}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table or feed schema. Missing columns are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def make_table_df(spark, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def make_df(spark, schema: str, rows) -> DataFrame:
    """Build a DataFrame from tuples, keeping the data in the JVM so no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_export(export_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table and feed as Parquet. Those missing from ``tables`` are written empty."""
    export_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), export_dir / f"{name}.parquet"
        )
    return str(export_dir)


def connect_duckdb(export, **extra_views) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB with views over the exported tables and any extra Arrow tables."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{export}/{name}.parquet").create_view(name)
    for name, table in extra_views.items():
        connection.register(name, table)
    return connection


def run_reference_sql(export, query_name: str) -> pa.Table:
    """Run a built-in query's DuckDB reference SQL against an export."""
    return connect_duckdb(export).sql(get_duckdb_sql(query_name)).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, (list, dict)):
        return tuple(
            map(_normalize_value, value.values() if isinstance(value, dict) else value)
        )
    return value


def to_multiset(data: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return the rows as a multiset of tuples, rounding floats to ten significant digits."""
    if columns:
        data = data.select(list(columns))
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return Counter(_normalize_value(row) for row in table.to_pylist())


def to_sorted_strings(df: DataFrame, *columns: str) -> list[str]:
    """Return the rows as sorted strings of space-separated values."""
    return sorted(
        " ".join(map(str, row)) for row in to_multiset(df, *columns).elements()
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final plan if ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
