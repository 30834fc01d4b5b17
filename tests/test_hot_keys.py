"""Tests that skew-handling operators split hot keys across tasks without changing the results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lag, lead, spark_partition_id, xxhash64
from taskfolio.operators import ordered
from taskfolio.operators.frames import explode_range
from taskfolio.operators.joins import (
    prefilter_by_join_keys,
    skew_join,
    tiled_join,
    tiled_pairs,
)
from tests.support import to_multiset, make_df, get_physical_plan, settings

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}


def _get_max_partition_size(df) -> int:
    with_partition_id = df.withColumn("partition", spark_partition_id()).toArrow()
    return max(to_multiset(with_partition_id, "partition").values())


@pytest.fixture
def half_one_key(spark):
    with settings(spark, SKEW_JOIN_CONF):
        range_df = spark.range(0, 40_000, numPartitions=16)
        yield range_df.selectExpr(
            "if(id % 2 = 0, 0, id % 5000) AS key", "id", "xxhash64(id) AS load"
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_partitions_between_aggregations_on_join_key(
    half_one_key, how
):
    counts_df = half_one_key.where("key % 3 = 0").groupBy("key").count()

    def checksum_by_key(joined_df):
        return joined_df.groupBy("key").agg(bit_xor(xxhash64(*joined_df.columns)))

    actual_df = checksum_by_key(skew_join(half_one_key, counts_df, "key", how))
    assert sorted(actual_df.collect()) == sorted(
        checksum_by_key(half_one_key.join(counts_df, "key", how)).collect()
    )
    assert "skew=true" in get_physical_plan(actual_df)


def test_skew_join_matches_int_and_long_keys(spark):
    int_df, long_df = (
        make_df(spark, f"key {key_type}", [(7,), (None,)])
        for key_type in ("int", "long")
    )
    assert list(to_multiset(skew_join(int_df, long_df, "key")).elements()) == [(7,)]


@pytest.mark.parametrize("rows_per_sample", [100, 1])
def test_ordered_groups_split_hot_key_across_partitions(
    half_one_key, monkeypatch, rows_per_sample
):
    monkeypatch.setattr(ordered, "ROWS_PER_SAMPLE", rows_per_sample)
    monkeypatch.setattr(ordered, "SAMPLES_TO_CUT", 20)
    groups = ordered.ordered_groups(half_one_key, ["key"], ["id"])
    numbered_df = groups.add(place=ordered.row_number()).rows
    assert numbered_df.where("key = 0 AND place != id / 2 + 1").isEmpty()
    assert _get_max_partition_size(numbered_df) < 4_000


def test_tiled_join_splits_key_skewed_on_both_sides(half_one_key):
    left_df = half_one_key.where("id < 400").selectExpr("key", "id AS a")
    right_df = half_one_key.where("id < 300").selectExpr("key", "id AS b")
    joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=16)
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key"))
    assert _get_max_partition_size(joined_df) < 200 * 150 / 8


def test_tiled_pairs_returns_each_pair_once(half_one_key):
    df = half_one_key.where("id < 200").select("key", "id")
    expected_df = df.toDF("key", "lower").join(df.toDF("key", "higher"), "key")
    expected_df = expected_df.where("lower < higher")
    assert to_multiset(tiled_pairs(df, ["key"], "id", tile_rows=16)) == to_multiset(
        expected_df
    )


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(50_000)
    filtered_df = prefilter_by_join_keys(df, df.where("id % 500 = 0"), "id")
    assert (
        filtered_df.where("id % 500 = 0").count() == 100 and filtered_df.count() < 400
    )
    assert prefilter_by_join_keys(df, df.where("id < 0"), "id").isEmpty()


def test_explode_range_numbers_rows_across_blocks(spark):
    df = make_df(spark, "last long", [(1,), (4,), (9,)])
    numbered_df = explode_range(df, col("last"), "number", block=4)
    assert sorted(to_multiset(numbered_df).elements()) == [
        (n, i + 1) for n in (1, 4, 9) for i in range(n)
    ]


@pytest.mark.parametrize(
    ("rows_per_sample", "max_cuts"), [(3, 1000), (1, 20), (10**9, 1000)]
)
def test_ordered_groups_match_window_functions_for_any_split_points(
    spark, monkeypatch, rows_per_sample, max_cuts
):
    monkeypatch.setattr(ordered, "ROWS_PER_SAMPLE", rows_per_sample)
    monkeypatch.setattr(ordered, "MAX_CUTS", max_cuts)
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot", "warm", f"cold{n}"]),
            rng.randrange(9),
            n,
            rng.randint(-50, 50),
        )
        for n in range(400)
    ]
    df = make_df(spark, "key string, day int, id int, value long", rows)
    actual = (
        ordered.ordered_groups(df, ["key"], ["day", "id"])
        .add(before=ordered.lag("value"), total=ordered.group_sum("value"))
        .where(col("before") > 10)
        .add(
            after=ordered.lead("value"),
            so_far=ordered.running_sum("value"),
            lowest=ordered.running_min("value"),
        )
    )
    window = Window.partitionBy("key").orderBy("day", "id")
    pre_filter_cols = [
        lag("value").over(window).alias("before"),
        F.sum("value").over(Window.partitionBy("key")),
    ]
    post_filter_cols = [
        function("value").over(window) for function in (lead, F.sum, F.min)
    ]
    expected_df = (
        df.select("*", *pre_filter_cols)
        .where("before > 10")
        .select("*", *post_filter_cols)
    )
    assert to_multiset(actual.rows) == to_multiset(expected_df)
