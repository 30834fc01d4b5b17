"""Tests that Bloom filter joins return exact results and shuffle few rows."""

import pytest

from taskfolio.operators import sieve
from tests.shuffles import NO_BROADCAST_CONF, count_shuffled_rows
from tests.support import to_multiset, settings

JOIN_CASES = [(sieve.with_keys, "left_semi"), (sieve.without_keys, "left_anti")]


@pytest.mark.parametrize(("join", "how"), JOIN_CASES)
def test_saturated_filter_join_is_exact_with_null_and_duplicate_keys(
    spark, monkeypatch, join, how
):
    monkeypatch.setattr(sieve, "FILTER_WORDS", 4)
    df = spark.range(1_000).selectExpr("nullif(id % 400, 3) AS key", "id")
    keys_df = df.where("id % 10 = 3").selectExpr("int(key) AS key")
    assert to_multiset(join(df, keys_df, "key")) == to_multiset(
        df.join(keys_df, "key", how)
    )


@pytest.mark.parametrize("join", [sieve.with_keys, sieve.without_keys])
def test_unmatched_rows_are_not_shuffled(spark, join):
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            0
            < count_shuffled_rows(
                join(spark.range(10_000), spark.range(0, 10_000, 100), "id")
            )
            < 600
        )
