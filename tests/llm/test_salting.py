"""Tests for salting, which distributes skewed shingle buckets across tasks."""

from collections import defaultdict

import numpy as np
import pytest

from taskfolio.llm.shingles import SaltingPlan

# Bucket count for 100 TB of text. One hot bucket holds a shingle found in a third of all documents.
NUM_BUCKETS = 20_000_000
SALT_COUNTS = {0: 1, 5: 7_000, 6: 3, 7: 3, 8: 2, NUM_BUCKETS - 1: 1}


def make_salt_counts_df(spark, salt_counts):
    return spark.createDataFrame(
        list(salt_counts.items()), "address int, salts long"
    ).coalesce(1)


def get_salted_addresses(plan, bucket):
    hashes = np.arange(10_000, dtype=np.uint64)
    return set(plan.addresses(np.full_like(hashes, bucket), hashes).tolist())


@pytest.mark.parametrize("listed", [1, 2, 3, 100])
def test_postings_are_routed_only_to_replicas_of_their_bucket(spark, listed):
    salt_counts_df = make_salt_counts_df(spark, SALT_COUNTS).selectExpr(
        "*", "address AS bucket"
    )
    plan = SaltingPlan.of(salt_counts_df, NUM_BUCKETS, listed)
    replicas = defaultdict(set)
    for row in plan.copies(salt_counts_df).collect():
        replicas[row.bucket].add(row.address)

    assert len(plan.hot) <= listed
    assert replicas == {
        bucket: get_salted_addresses(plan, bucket) for bucket in SALT_COUNTS
    }
    assert all(
        len(replicas[bucket]) >= num_salts for bucket, num_salts in SALT_COUNTS.items()
    )
    addresses = set().union(*replicas.values())
    assert len(addresses) == sum(map(len, replicas.values()))
    assert 0 <= min(addresses) and max(addresses) < 2**31


def test_hot_bucket_is_distributed_across_all_tasks(spark):
    num_tasks = 2_000
    addresses = get_salted_addresses(
        SaltingPlan.of(make_salt_counts_df(spark, SALT_COUNTS), NUM_BUCKETS), 5
    )
    assert {address % num_tasks for address in addresses} == set(range(num_tasks))


@pytest.mark.parametrize("salts", [{}, {3: 1}])
def test_salting_is_noop_without_hot_buckets(spark, salts):
    salt_counts_df = make_salt_counts_df(spark, salts)
    plan = SaltingPlan.of(salt_counts_df, 8)
    assert get_salted_addresses(plan, 3) == {3}
    assert plan.copies(salt_counts_df).collect() == salt_counts_df.collect()
