"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

Improved consistent weighted sampling (Ioffe, 2010) gives two documents the same sample with
probability equal to their weighted Jaccard similarity. Documents that share an LSH band are
compared exactly, and each connected component of the similarity graph forms a cluster.

Candidate pairs are never materialized. The lowest document id in each LSH bucket is its leader, and
buckets with the same leader form a candidate group. Tasks compare each group in tiles of bounded
size and emit only the edges that merge clusters, so the cost of a very large group of
near-duplicates is roughly linear in its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from taskfolio.llm.batches import GOLDEN_RATIO, RaggedArray, splitmix64
from taskfolio.llm.documents import join_keys, session_settings
from taskfolio.llm.shingles import (
    SHINGLES_PER_BUCKET,
    SHINGLE_WORDS,
    compute_weighted_shingles,
)
from taskfolio.operators.components import connected_components
from taskfolio.operators.joins import skew_join
from taskfolio.sources.scratch import (
    new_scratch_path,
    materialize,
    materialize_measured,
    scratch_scope,
)

_SHINGLE_BATCH_SIZE = 256

# Every step is materialized, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class MatchingConfig:
    """Similarity search settings. With the defaults, LSH misses 1 in 14,000 pairs at the threshold."""

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    bands: int = 24
    band_samples: int = 5
    tile_nodes: int = 64
    tile_shingles: int = 1 << 17
    bucket_shingles: int = SHINGLES_PER_BUCKET


def cluster_near_duplicates(
    docs: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, class_id, class_size)`` for each input row.

    ``class_id`` is the lowest document id in the cluster. Case and whitespace type are ignored. A
    text shorter than one shingle matches only texts with the same words, so null, empty and
    whitespace-only texts form one cluster. Rows with the same id are treated as one document with
    their shingles combined. A row with a null id is a singleton cluster with a null ``class_id``.
    """
    spark = docs.sparkSession
    path = new_scratch_path(spark, "near-duplicates")
    with scratch_scope(spark), session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        _find_cluster_members(docs, config).write.parquet(path)
    members = spark.read.schema("doc_id long, class_id long").parquet(path)
    sizes = members.groupBy("class_id").agg(count("*").alias("class_size"))
    doc_ids = docs.select(col("doc_id").cast("long"))
    return skew_join(
        doc_ids, skew_join(members, sizes, "class_id"), "doc_id", "left"
    ).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Keep one row with the lowest id from each cluster, plus all rows with a null id."""
    clusters = cluster_near_duplicates(docs, config).where("doc_id IS NOT NULL")
    duplicates = (
        clusters.groupBy("doc_id", "class_id")
        .count()
        .where("doc_id != class_id OR count > 1")
    )
    duplicates, metrics = materialize_measured(
        duplicates, repeated=expr("count_if(doc_id = class_id)")
    )
    rows = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    deduplicated = join_keys(rows, duplicates.select("doc_id"), "doc_id", "left_anti")
    if metrics["repeated"]:
        repeated_ids = duplicates.where("doc_id = class_id").select("doc_id")
        repeated_rows = join_keys(rows, repeated_ids, "doc_id", "left_semi")
        deduplicated = deduplicated.union(repeated_rows.dropDuplicates(["doc_id"]))
    return deduplicated.select("row.*")


def weighted_minhash(
    shingles: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Compute a weighted set's MinHash signature. Each sample hashes a shingle and weight level."""
    min_ranks = np.full(num_samples, np.inf, np.float32)
    samples = np.zeros(num_samples, np.uint64)
    seeds = np.arange(-(-5 * num_samples // 4), dtype=np.uint64) * GOLDEN_RATIO
    sample_indices = np.arange(num_samples)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        batch = slice(start, start + _SHINGLE_BATCH_SIZE)
        # Derive five uniform variates deterministically from each shingle and sample index.
        bits = splitmix64(shingles[batch, None] + seeds).view(np.uint16)[
            :, : 5 * num_samples
        ]
        uniform = np.hsplit((bits.astype(np.float32) + 0.5) * np.float32(2**-16), 5)
        step = -np.log(uniform[0] * uniform[1])
        scale = -np.log(uniform[2] * uniform[3])
        level = np.floor(np.log(weights[batch, None]) / step + uniform[4])
        rank = np.log(scale) - step * (level - uniform[4] + 1)
        min_indices = rank.argmin(axis=0)
        batch_samples = shingles[batch][min_indices] + level[
            min_indices, sample_indices
        ].astype(np.int64).view(np.uint64)
        samples = np.where(
            rank[min_indices, sample_indices] < min_ranks, batch_samples, samples
        )
        min_ranks = np.minimum(rank[min_indices, sample_indices], min_ranks)
    return samples


def _find_cluster_members(docs: DataFrame, config: MatchingConfig) -> DataFrame:
    """Return ``(doc_id, class_id)`` for documents that share enough shingles to possibly match."""
    features = compute_weighted_shingles(
        docs, config.threshold, config.shingle_words, config.bucket_shingles
    )
    digest = unhex(sha2(concat("shingles", "weights"), 256))
    features = materialize(features.withColumn("digest", digest))
    # Documents with identical weighted shingles are compared once, as a node with their lowest id.
    representatives = features.groupBy("digest").agg(F.min("doc_id").alias("node"))
    nodes = features.selectExpr("doc_id AS node", "shingles", "weights")
    nodes = join_keys(nodes, representatives.select("node"), "node", "left_semi")

    candidates = _assign_tiles(
        _build_candidate_groups(nodes, config), ["leader"], config
    )
    candidates, metrics = materialize_measured(
        candidates, split=count_if(col("tiles") > 1)
    )
    edges = materialize(
        _build_similarity_edges(_plan_intra_tile_comparisons(candidates), nodes, config)
    )
    clusters = connected_components(edges)
    if metrics["split"]:
        cross_tile_plan = _plan_cross_tile_comparisons(
            candidates.where("tiles > 1"), clusters, config
        )
        edges = clusters.toDF("a", "b").union(
            materialize(_build_similarity_edges(cross_tile_plan, nodes, config))
        )
        clusters = connected_components(edges)

    members = skew_join(features.select("doc_id", "digest"), representatives, "digest")
    members = skew_join(members, clusters, "node", "left")
    return members.select("doc_id", coalesce("component", "node").alias("class_id"))


def _build_candidate_groups(nodes: DataFrame, config: MatchingConfig) -> DataFrame:
    """Return ``(leader, node, size)``, pairing nodes with the lowest node of each shared LSH bucket."""
    num_samples = config.bands * config.band_samples
    salts = splitmix64(np.arange(num_samples))

    def compute_band_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = RaggedArray.of_binary(batch["shingles"], "u8")
            weights = RaggedArray.of_binary(batch["weights"], "f4")
            rows = range(batch.num_rows)
            samples = [
                weighted_minhash(shingles.row(i), weights.row(i), num_samples)
                for i in rows
            ]
            bands = (
                splitmix64(salts + samples).reshape(-1, config.band_samples).sum(axis=1)
            )
            bands = pa.FixedSizeListArray.from_arrays(
                bands.view(np.int64), config.bands
            )
            columns = [
                batch["node"],
                shingles.lengths,
                bands.cast(pa.list_(pa.int64())),
            ]
            yield pa.record_batch(columns, ["node", "size", "bands"])

    signatures = materialize(
        nodes.mapInArrow(compute_band_hashes, "node long, size long, bands array<long>")
    )
    node_bands = signatures.select("node", "size", explode("bands").alias("band"))
    leaders = node_bands.groupBy("band").agg(
        F.min("node").alias("leader"), count("*").alias("nodes")
    )
    candidates = skew_join(node_bands, leaders.where("nodes > 1"), "band")
    return candidates.select("leader", "node", "size").distinct()


def _assign_tiles(
    members: DataFrame, group_keys: list[str], config: MatchingConfig
) -> DataFrame:
    """Hash-partition each group, adding its tile count (``tiles``) and each member's ``tile``."""
    tiles_by_size = least(F.sum("size") / config.tile_shingles, count("*") / 2)
    num_tiles = ceil(greatest(tiles_by_size, count("*") / config.tile_nodes))
    with_counts = skew_join(
        members, members.groupBy(group_keys).agg(num_tiles.alias("tiles")), group_keys
    )
    return with_counts.withColumn(
        "tile", pmod(xxhash64("leader", "node"), col("tiles"))
    )


def _plan_intra_tile_comparisons(candidates: DataFrame) -> DataFrame:
    """Plan the comparisons within each tile.

    The leader is replicated to every tile in its group, which is usually enough to connect them.
    """
    all_tiles = sequence(lit(0), col("tiles") - 1)
    node_tiles = when(col("node") == col("leader"), all_tiles).otherwise(array("tile"))
    assignments = candidates.select("leader", "node", explode(node_tiles).alias("tile"))
    return assignments.selectExpr(
        "leader", "tile", "tile AS other_tile", "node", "true AS asks"
    )


def _plan_cross_tile_comparisons(
    candidates: DataFrame, clusters: DataFrame, config: MatchingConfig
) -> DataFrame:
    """Plan comparisons of the nodes outside a group's largest cluster against the whole group.

    Any missing edge connects two clusters, so at least one endpoint is outside the largest one.
    """
    members = skew_join(candidates, clusters, "node", "left")
    members = materialize(
        members.withColumn("component", coalesce("component", "node"))
    )
    sizes = members.groupBy("leader", "component").agg(F.sum("size").alias("size"))
    largest = sizes.groupBy("leader").agg(
        F.max(struct("size", "component")).alias("largest")
    )
    largest = largest.select("leader", "largest.component")
    query_nodes = skew_join(members, largest, ["leader", "component"], "left_anti")
    query_nodes = query_nodes.selectExpr("leader", "node", "size", "tiles AS others")
    query_nodes = materialize(_assign_tiles(query_nodes, ["leader"], config))
    queries = query_nodes.selectExpr(
        "leader",
        "tile",
        "explode(sequence(0, others - 1)) AS other_tile",
        "node",
        "true AS asks",
    )
    query_tile_counts = query_nodes.selectExpr("leader", "tiles AS asking").distinct()
    targets = skew_join(members, query_tile_counts, "leader")
    targets = targets.selectExpr(
        "leader",
        "explode(sequence(0, asking - 1)) AS asker",
        "tile",
        "node",
        "false AS asks",
    )
    return queries.union(targets)


def _build_similarity_edges(
    plan: DataFrame, nodes: DataFrame, config: MatchingConfig
) -> DataFrame:
    """Return enough ``(a, b)`` edges to connect all similar nodes within each planned tile pair."""
    group_keys = ["leader", "tile", "other_tile"]
    # An explicit partition count stops AQE from coalescing small but compute-heavy tiles.
    num_partitions = int(plan.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    planned_nodes = join_keys(
        nodes, plan.select("node").distinct(), "node", "left_semi"
    )
    grouped = (
        skew_join(plan, planned_nodes, "node")
        .repartition(num_partitions, *group_keys)
        .groupBy(group_keys)
    )
    threshold = config.threshold
    return grouped.applyInArrow(
        lambda table: _link_similar_nodes(table, threshold), "a long, b long"
    )


def _link_similar_nodes(table: pa.Table, threshold: float) -> pa.Table:
    """Compare query nodes (``asks``) with all others and link each node to its cluster's lowest id."""
    table = table.sort_by("node")
    nodes = table["node"].to_numpy()
    is_query = table["asks"].to_numpy()
    shingles = RaggedArray.of_binary(table["shingles"], "u8")
    weights = RaggedArray.of_binary(table["weights"], "f4")
    unique_shingles, shingle_indices = np.unique(shingles.values, return_inverse=True)
    indices_by_node = RaggedArray(shingle_indices, shingles.offsets)
    totals = weights.sums(weights.values)
    labels = np.arange(len(nodes))
    for query_idx in np.flatnonzero(is_query):
        # If every node is a query, skip the first cluster: its other members will match against it.
        if query_idx and not labels[query_idx] and is_query.all():
            continue
        query_weights = np.zeros(len(unique_shingles), np.float32)
        query_weights[indices_by_node.row(query_idx)] = weights.row(query_idx)
        intersections = weights.sums(
            np.minimum(query_weights[shingle_indices], weights.values)
        )
        matched_labels = labels[
            intersections
            >= (threshold - 1e-7) * (totals + totals[query_idx] - intersections)
        ]
        labels[np.isin(labels, matched_labels)] = matched_labels.min()
    is_linked = nodes != nodes[labels]
    return pa.table({"a": nodes[labels][is_linked], "b": nodes[is_linked]})
