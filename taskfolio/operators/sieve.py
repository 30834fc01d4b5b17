"""Semi and anti joins that use a Bloom filter to avoid shuffling a large table's unmatched rows.

The key set may be too large to broadcast, so a Bloom filter of bounded size is broadcast instead.
It has no false negatives. As the key set grows, more false positives reach the exact join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, bitwise_not, broadcast, col, expr

FILTER_WORDS = 1 << 20
"""Maximum number of 64-bit words in the Bloom filter. Each key sets three bits in one word."""


def bloom_prefilter(rows: DataFrame, keys: DataFrame, *on: str) -> DataFrame:
    """Return the ``rows`` that match ``keys``, plus false positives, without shuffling them."""
    return _apply_bloom_filter(rows, keys, on, "left_semi")


def with_keys(rows: DataFrame, keys: DataFrame, *on: str) -> DataFrame:
    """Semi join ``rows`` to ``keys``, shuffling only the rows that pass the Bloom filter."""
    return bloom_prefilter(rows, keys, *on).join(keys, list(on), "left_semi")


def without_keys(rows: DataFrame, keys: DataFrame, *on: str) -> DataFrame:
    """Anti join to ``keys``, scanning ``rows`` twice but shuffling only Bloom filter matches."""
    false_positives = bloom_prefilter(rows, keys, *on).join(keys, list(on), "left_anti")
    return _apply_bloom_filter(rows, keys, on, "left_anti").unionByName(false_positives)


def _apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: tuple[str, ...], how: str
) -> DataFrame:
    # Cast to string first, because equal numbers of different widths hash differently.
    key_hash = f"xxhash64({', '.join(f'string(`{name}`)' for name in on)})"
    word_index = expr(f"pmod(shiftright({key_hash}, 18), {FILTER_WORDS})")
    bits = [
        f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
        for offset in (0, 6, 12)
    ]
    mask = expr(" | ".join(bits))
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return rows.join(broadcast(bloom_filter), might_contain, how)
