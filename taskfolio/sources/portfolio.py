"""Readers for the seven tables and the feeds, using their declared schemas.

An *export* is a folder with one Parquet file or folder per table, named ``<table>.parquet``.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from taskfolio.model import FEED_SCHEMAS, TABLES
from taskfolio.sources.files import HadoopFileSystem, glob_escape
from taskfolio.sources.table_folder import TableFolder

MICRO_BATCH_BYTES = 16 * 2**30
"""Micro-batch size for reading a backlog, which also bounds the data per key in each batch."""


class Portfolio:
    """The seven tables as DataFrames, each loaded lazily on first access."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open = cache(load_table)

    @classmethod
    def of(cls, **tables: DataFrame) -> Portfolio:
        """Create a portfolio from existing DataFrames. Unused tables may be omitted."""
        return cls(tables.__getitem__)

    def replace(self, **tables: DataFrame) -> Portfolio:
        """Return a copy of the portfolio with the given tables replaced."""
        return Portfolio(lambda name: tables[name] if name in tables else self[name])

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)

    def get(self, name: str) -> DataFrame | None:
        """Return an optional table, such as a job's log, or ``None`` if it is absent."""
        try:
            return self[name]
        except KeyError:
            return None

    customers = property(lambda self: self["customers"])
    requirements = property(lambda self: self["requirements"])
    projects = property(lambda self: self["projects"])
    companies = property(lambda self: self["companies"])
    departments = property(lambda self: self["departments"])
    employees = property(lambda self: self["employees"])
    tasks = property(lambda self: self["tasks"])


def export_path(folder: str, name: str) -> str:
    """Return the path of the table or feed ``name`` within an export."""
    return posixpath.join(folder, f"{name}.parquet")


def read_portfolio(spark: SparkSession, folder: str) -> Portfolio:
    """Read a portfolio from an export or from a table folder maintained by the jobs."""
    table_folder = TableFolder(spark, folder)
    if table_folder.version:
        return Portfolio(table_folder.read)
    return Portfolio(lambda name: read_table(spark, folder, name))


def read_table(spark: SparkSession, export_folder: str, name: str) -> DataFrame:
    """Read one table from an export. Exports omit the derived columns ``age`` and ``progress``."""
    return _read_with_schema(
        spark, export_path(export_folder, name), name, TABLES[name].export_schema
    )


def _read_with_schema(
    spark: SparkSession, path: str, name: str, schema: StructType
) -> DataFrame:
    """Read Parquet with ``schema``, raising on missing columns instead of filling in nulls."""
    df = spark.read.schema(schema).parquet(path)
    # One footer check usually suffices. Schema inference also finds partition columns but runs a job.
    if (
        set(schema.names) - set(HadoopFileSystem(spark, path).parquet_columns(path))
        and df.inputFiles()
    ):
        actual_columns = [column.lower() for column in spark.read.parquet(path).columns]
        if missing := [
            f"{name}.{column}"
            for column in schema.names
            if column not in actual_columns
        ]:
            raise ValueError(f"{path} lacks declared columns: {', '.join(missing)}")
    return df


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the feed ``name`` from an export folder."""
    return read_feed_files(spark, export_path(folder, name), name)


def read_feed_files(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet file or folder at ``path`` using the schema of the feed ``name``."""
    return _read_with_schema(spark, path, name, FEED_SCHEMAS[name])


def stream_feed_files(
    spark: SparkSession, path: str, name: str, batch_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Stream the same input as ``read_feed_files``, including files that arrive later."""
    return stream_parquet(spark, path, FEED_SCHEMAS[name], batch_bytes)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str, batch_bytes: int
) -> DataFrame:
    """Stream a Parquet file or growing folder in micro-batches of about ``batch_bytes``."""
    # The file source treats a plain path as a directory; use a glob so single files work too.
    parent, separator, basename = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(f"{parent}{separator}{{{glob_escape(basename)}}}")
