"""Tests for jump consistent hashing and slot assignment within shards."""

import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from taskfolio.llm import queries
from taskfolio.llm.sharding import assign_shards, jump_hash, write_shards
from tests.llm.corpus import make_edge_case_documents, read_texts
from tests.support import to_multiset, make_df, get_physical_plan


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


@pytest.mark.parametrize("shards", [1, 2, 40, 2**31 - 1])
def test_jump_hash_matches_published_algorithm(spark, shards):
    rng = random.Random(shards)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *[rng.getrandbits(64) - 2**63 for _ in range(500)],
    ]
    assignments_df = make_df(spark, "key long", zip(keys)).select(
        "key", jump_hash(col("key"), shards)
    )
    assert dict(assignments_df.collect()) == {
        key: reference_jump_hash(key, shards) for key in keys
    }


def test_adding_shard_moves_proportional_share_of_keys_only_to_new_shard(spark):
    shard_columns = [
        jump_hash(col("id"), num_shards).alias(f"of_{num_shards}")
        for num_shards in (10, 11)
    ]
    transitions = to_multiset(spark.range(22_000).select(shard_columns))
    assert set(transitions) == {
        (source, target) for source in range(10) for target in (source, 10)
    }
    for (_, target), count in transitions.items():
        assert count == pytest.approx(200 if target == 10 else 2000, rel=0.25)


def test_preserves_columns_of_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    sharded_df = assign_shards(docs_df, 3, lanes=2)
    rows = sharded_df.collect()
    assert to_multiset(sharded_df.drop("shard", "slot")) == to_multiset(
        docs_df.drop("shard", "slot")
    )
    assert [row.shard for row in rows] == [
        reference_jump_hash(row.doc_id or 0, 3) for row in rows
    ]
    assert_contiguous_slots(rows)
    assert assign_shards(docs_df.limit(0), 3).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(docs_df, 0)


def test_written_shards_contain_all_rows(spark, tmp_path):
    docs_df = make_edge_case_documents(spark).select("doc_id", "text")
    write_shards(docs_df, str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(written_df, "doc_id", "text") == to_multiset(docs_df)
    assert_contiguous_slots(written_df.collect())


def test_query_assigns_shards_without_python_udfs(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    sharded_df = queries.shard_assignments(spark, str(corpus_dir))
    assert_contiguous_slots(sharded_df.collect())
    assert not re.search("Python|Arrow|SinglePartition", get_physical_plan(sharded_df))
    assert sorted(sharded_df.drop("slot").collect()) == [
        (
            doc_id,
            len(data) + 16,
            zlib.crc32(data),
            "key",
            *[reference_jump_hash(doc_id, n) for n in (40, 41)],
        )
        for doc_id, text in sorted(read_texts(corpus_dir).items())
        for data in [text.encode()]
    ]
