"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, least, lit, max_by, sequence, struct
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer prune the joins and unions that use it."""
    return spark.createDataFrame([], schema).limit(0)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` for expensive per-row work if it has fewer input files than cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if 0 < len(df.inputFiles()) < parallelism else df


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the highest ``order_col`` for each key.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    value_cols = [column for column in df.columns if column not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), order_col).alias("latest")
    )
    return latest.select(*keys, "latest.*")


def explode_range(
    df: DataFrame, end: Column, output_col: str, block: int = 4_096
) -> DataFrame:
    """Repeat each row for every integer from 1 to ``end`` inclusive, stored in ``output_col``.

    The range is shuffled in blocks before it is exploded, so a very large ``end`` causes no skew.
    """
    block_starts = explode(sequence(lit(1), end, lit(block)))
    blocks = df.withColumn(output_col, block_starts).repartition(
        *df.columns, output_col
    )
    block_end = least(col(output_col) + block - 1, end)
    return blocks.withColumn(output_col, explode(sequence(output_col, block_end)))
