"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    ceil,
    col,
    conv,
    count,
    explode,
    expr,
    getbit,
    isnotnull,
    lit,
    pmod,
    sequence,
    shiftright,
    substring,
    xxhash64,
)

TILE_ROWS = 512

_BITMAP_BITS = 32_768


def skew_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with support for hot keys in ``rows``, such as a project with most of the tasks.

    Adaptive query execution (AQE) splits skewed partitions across tasks, but silently skips this
    when one side is already partitioned by the key (as after an aggregation) or a downstream step
    reuses the join's partitioning. Adding a hash of the key to the join condition leaves the result
    unchanged and gives the join its own partitioning, so the split is always possible. Spark still
    broadcasts a side that is small enough at runtime. ``how`` is ``inner``, ``left``, ``left_semi``
    or ``left_anti``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    other_keys = [f"_other_{key}" for key in keys]
    conditions = [f"{key} = {other_key}" for key, other_key in zip(keys, other_keys)]
    # Cast to string first, because equal numbers of different widths have different hashes.
    conditions.append(f"hash(string({keys[0]})) = hash(string({other_keys[0]}))")
    renamed = other.withColumnsRenamed(dict(zip(keys, other_keys)))
    return rows.join(renamed, expr(" AND ".join(conditions)), how).drop(*other_keys)


def prefilter_by_join_keys(rows: DataFrame, other: DataFrame, on: str) -> DataFrame:
    """Filter out, at scan time, most ``rows`` whose join key is not in ``other``.

    The number of keys in ``other`` is known only at runtime, too late to broadcast it and avoid
    shuffling ``rows``. Its keys are instead hashed into a fixed-size bitmap, as in a Bloom filter.
    The filter is selective for few keys and passes every row once the bitmap is saturated.
    """
    # Hash the column name too, so two nested bitmaps differ even when both are empty. Otherwise
    # Spark reuses the outer bitmap's stage for the inner one, creating a cycle in the plan.
    bit = pmod(F.hash(on, lit(on)), _BITMAP_BITS)
    bitmap = other.agg(bitmap_construct_agg(bit)).scalar()
    byte = conv(F.hex(substring(bitmap, shiftright(bit, 3) + 1, 1)), 16, 10).cast("int")
    return rows.where(getbit(byte, bit % 8) == 1)


def lookup_join(rows: DataFrame, found: DataFrame, on: str) -> DataFrame:
    """Prefilter a large table, then inner ``skew_join`` it to search results of any size."""
    return skew_join(prefilter_by_join_keys(rows, found, on), found, on)


def flag_matches(rows: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` marking the rows that match ``keys``, which must be distinct."""
    joined = skew_join(rows, keys.withColumn(flag_col, lit(True)), keys.columns, "left")
    return joined.withColumn(flag_col, isnotnull(flag_col))


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a salted many-to-many inner equi-join for keys that are hot on both sides.

    Such keys produce large output from small input, so splitting by input size misses them. Each
    side of a key is salted into buckets of about ``tile_rows`` rows, and every pair of left and
    right buckets (a tile) gets its own join key.
    """
    keys = list(on)

    def count_buckets(rows: DataFrame, side: str) -> DataFrame:
        return rows.groupBy(keys).agg(
            ceil(count("*") / tile_rows).alias(f"_{side}_bands")
        )

    bucket_counts = count_buckets(left, "left").join(
        count_buckets(right, "right"), keys
    )

    def add_salt(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = pmod(xxhash64(*rows.columns), col(f"_{side}_bands"))
        other_salts = explode(sequence(lit(0), col(f"_{other_side}_bands") - 1))
        return skew_join(rows, bucket_counts, keys).select(
            *rows.columns, salt.alias(f"_{side}"), other_salts.alias(f"_{other_side}")
        )

    joined = _join_tiles(
        add_salt(left, "left", "right"), add_salt(right, "right", "left"), keys
    )
    return joined.drop("_left", "_right")


def tiled_pairs(
    rows: DataFrame, on: Sequence[str], member_col: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each pair of distinct ``member_col`` values once per key, as ``lower`` and ``higher``.

    Works like a ``tiled_join`` self-join, but joins each pair of buckets in only one order.
    """
    keys = list(on)
    bucket_counts = rows.groupBy(keys).agg(ceil(count("*") / tile_rows).alias("_bands"))
    salt = pmod(xxhash64(member_col), col("_bands"))
    salted = skew_join(rows, bucket_counts, keys).withColumn("_band", salt)
    right_salts = "explode(sequence(_band, _bands - 1))"
    left_salts = "explode(sequence(0, _band))"
    left = salted.selectExpr(
        *keys, f"{member_col} AS one", "_band AS _left", f"{right_salts} AS _right"
    )
    right = salted.selectExpr(
        *keys, f"{member_col} AS other", f"{left_salts} AS _left", "_band AS _right"
    )
    pairs = _join_tiles(left, right, keys).where("_left < _right OR one < other")
    return pairs.selectExpr(
        *keys, "least(one, other) AS lower", "greatest(one, other) AS higher"
    )


def _join_tiles(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    tile_keys = [*keys, "_left", "_right"]
    # An explicit partition count prevents AQE from coalescing the small tiles.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return left.repartition(num_partitions, *tile_keys).join(right, tile_keys)
