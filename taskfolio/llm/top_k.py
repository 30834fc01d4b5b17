"""Exact top-k maximum inner product search using dual cover trees over blocks of vectors."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from taskfolio.llm.batches import prepare_session
from taskfolio.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch
from taskfolio.sources.scratch import materialize_measured

BLOCK_ROWS = 8_192

_MATCHES_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or null if it is null, non-finite or overflows."""

    def to_fixed_point(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, to_fixed_point)


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``(query_id, rank, vec_id, score)``.

    Both inputs have ``vec_id`` and ``vector``, an array of integers. They are hash-partitioned by
    id into blocks of about ``block_rows``, so duplicate vectors do not cause skew. A task indexes
    one block from each input and runs a dual-tree search, emitting at most ``k`` rows per query.

    Ties go to the smaller ``vec_id``. Shorter vectors are zero-padded. Rows with a null id, vector
    or component are dropped, as are vectors whose squared norm overflows a bigint. Rows are
    deduplicated by id, keeping the smallest vector. Empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = data.sparkSession
    prepare_session(spark)
    queries, num_query_blocks = _assign_blocks(queries, "query_block", block_rows)
    data, num_data_blocks = _assign_blocks(data, "data_block", block_rows)
    # An explicit partition count stops AQE from coalescing small but compute-heavy tiles.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def group_by_tile(df: DataFrame, other_block_col: str, num_other_blocks: int):
        other_block_id = explode(sequence(lit(0), lit(num_other_blocks - 1)))
        replicated = df.withColumn(other_block_col, other_block_id)
        tile_cols = ["query_block", "data_block"]
        return replicated.repartition(num_partitions, *tile_cols).groupBy(*tile_cols)

    def search(query_table: pa.Table, data_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, data_table, k, exclude_self)

    matches = (
        group_by_tile(queries, "data_block", num_data_blocks)
        .cogroup(group_by_tile(data, "query_block", num_query_blocks))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = matches.withColumn("rank", row_number().over(rank_window))
    return ranked.where(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _assign_blocks(
    df: DataFrame, block_col: str, block_rows: int
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated rows with a block id in ``block_col``, and the block count."""
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df = df.where(col("vec_id").isNotNull() & (squared_norm < 2.0**63))
    deduped_df = valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    deduped_df, metrics = materialize_measured(deduped_df, rows=count("*"))
    num_blocks = max(1, ceil(metrics["rows"] / block_rows))
    return (
        deduped_df.withColumn(
            block_col, pmod(xxhash64("vec_id"), num_blocks).cast("int")
        ),
        num_blocks,
    )


def _search_tile(
    queries: pa.Table, data: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    if not queries.num_rows or not data.num_rows:
        return _MATCHES_SCHEMA.empty_table()
    data = data.sort_by("vec_id")
    excluded_indices = np.full(queries.num_rows, -1)
    if exclude_self:
        excluded_indices = (
            pc.index_in(queries["vec_id"], data["vec_id"]).fill_null(-1).to_numpy()
        )
    dim = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (queries, data)
    )
    trees = [CoverTree(_to_matrix(table["vector"], dim)) for table in (queries, data)]
    search = DualTreeSearch(*trees, k, excluded_indices)
    query_indices, ranks = np.nonzero(search.scores != NO_SCORE)
    columns = [
        queries["vec_id"].take(query_indices),
        data["vec_id"].take(search.found[query_indices, ranks]),
        search.scores[query_indices, ranks],
    ]
    return pa.table(columns, schema=_MATCHES_SCHEMA)


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    value_mask = np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix = np.zeros(value_mask.shape, np.int64)
    matrix[value_mask] = pc.list_flatten(vectors).to_numpy()
    return matrix
