"""Dealing documents into shards by jump consistent hashing, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

LANES_PER_SHARD = 1_024

# The generator of Lamping and Veach, "A fast, minimal memory, consistent hash algorithm".
_LCG_MULTIPLIER = 2_862_933_555_777_941_757

# A key jumps about ln(shards) times. That it jumps this often has a chance below 1e-50.
_MAX_JUMPS = 128


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, of a bigint key. A null key counts as 0.

    One more shard takes a fair share of keys from each of the others, and no other key moves.
    Hash a key of another type first, with ``xxhash64``.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")

    def unsigned(number: Column) -> Column:
        # Decimals, because overflowing a bigint is an error in ANSI mode.
        return pmod(number, lit(str(2**64)).cast("decimal(20)")).cast("decimal(20)")

    def walk(random: Column, shard: Column, target: Column) -> Column:
        return struct(
            random.alias("random"), shard.alias("shard"), target.alias("target")
        )

    def jump(state: Column, _: Column) -> Column:
        random = unsigned(state["random"] * _LCG_MULTIPLIER + 1)
        high_bits = call_function("div", random, lit(2**33))
        target = floor((state["target"] + 1) * (2.0**31 / (high_bits + 1)))
        jumped = walk(random, state["target"], target)
        return when(state["target"] < shards, jumped).otherwise(state)

    zero = lit(0).cast("long")
    start = walk(unsigned(coalesce(key.cast("long"), zero)), zero, zero)
    jumps = sequence(lit(1), lit(min(shards, _MAX_JUMPS)))
    return aggregate(jumps, start, jump)["shard"].cast("int")


def assign_shards(
    rows: DataFrame, shards: int, key: str = "doc_id", lanes: int = LANES_PER_SHARD
) -> DataFrame:
    """``rows`` with their ``shard``, and their ``slot`` in it, which counts from 0 without gaps.

    No task numbers a whole shard: each is split into ``lanes`` by a hash of the key, and a lane's
    slots begin where those of the lane before it end. Slots therefore also shuffle a shard.

    Rows with equal keys get one shard and adjacent slots, and a null key counts as 0. Columns
    named ``shard`` or ``slot`` are replaced and all others are kept. No rows give no rows.
    """
    placed = rows.select(
        jump_hash(col(key), shards).alias("shard"),
        pmod(xxhash64(key), lanes).alias("lane"),
        col(key).alias("key"),
        struct("*").alias("row"),
    )
    earlier_lanes = Window.partitionBy("shard").orderBy("lane")
    first_slot = F.sum("count").over(earlier_lanes) - col("count")
    sizes = placed.groupBy("shard", "lane").count()
    starts = sizes.select("shard", "lane", first_slot.alias("first_slot"))
    in_lane = Window.partitionBy("shard", "lane").orderBy("key")
    numbered = placed.withColumn("place", row_number().over(in_lane) - 1)
    kept = [name for name in rows.columns if name.lower() not in ("shard", "slot")]
    return numbered.join(starts, ["shard", "lane"]).select(
        *[col("row")[name].alias(name) for name in kept],
        "shard",
        (col("first_slot") + col("place")).alias("slot"),
    )


def write_shards(rows: DataFrame, path: str, shards: int, key: str = "doc_id") -> None:
    """Write ``rows`` to a new folder, as Parquet files under ``shard=N`` sorted by ``slot``."""
    ordered = assign_shards(rows, shards, key).orderBy("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)
