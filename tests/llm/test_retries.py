"""Tests that operators that write or number rows return complete results after task retries."""

import pytest
from pyspark.sql.functions import expr

from taskfolio.llm import exact_dedup, near_dedup, packing, sharding
from taskfolio.llm.batches import prepare_session
from tests.failures import fail_first_attempt

SAMPLE_TEXT = " ".join(f"word{i}" for i in range(200))


@pytest.fixture
def docs(spark):
    prepare_session(spark)
    rows = [
        (1, SAMPLE_TEXT),
        (2, SAMPLE_TEXT + " "),
        (3, SAMPLE_TEXT + " more"),
        (4, "something else entirely"),
    ]
    return fail_first_attempt(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    )


def test_exact_dedup_tolerates_task_retries(docs):
    assert sorted(
        row.doc_id for row in exact_dedup.drop_exact_duplicates(docs).collect()
    ) == [2, 3, 4]


def test_near_dedup_tolerates_task_retries(docs):
    clusters = near_dedup.cluster_near_duplicates(docs).collect()
    assert sorted(map(tuple, clusters)) == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)]


def test_packing_tolerates_task_retries(spark):
    prepare_session(spark)
    pieces_df = spark.range(600, numPartitions=2).withColumn(
        "length", expr("id * 37 % 100 + 1")
    )
    packed_rows = packing.pack(
        fail_first_attempt(pieces_df), capacity=100, group_pieces=200
    ).collect()
    assert sorted(row.id for row in packed_rows) == list(range(600))
    sequence_lengths = {}
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths.get(row.sequence_id, 0)
        sequence_lengths[row.sequence_id] = row.offset + row.length
    assert max(sequence_lengths.values()) <= 100


def test_sharding_tolerates_task_retries(spark):
    docs_df = spark.range(500, numPartitions=2).toDF("doc_id")
    expected = sorted(sharding.assign_shards(docs_df, 5).collect())
    assert (
        sorted(sharding.assign_shards(fail_first_attempt(docs_df), 5).collect())
        == expected
    )
