"""Tests that near-duplicate clusters match a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from math import log

import numpy as np
import pytest

from taskfolio.llm import queries
from taskfolio.llm.batches import splitmix64
from taskfolio.llm.near_dedup import (
    MatchingConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
    weighted_minhash,
)
from taskfolio.llm.shingles import compute_weighted_shingles
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    read_texts,
)
from tests.support import to_multiset


def compute_tf_idf(texts):
    term_freqs = {}
    for doc_id, text in texts.items():
        words = text.lower().split()
        term_freqs[doc_id] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
    doc_freqs = Counter(shingle for counts in term_freqs.values() for shingle in counts)
    idf = {
        shingle: 1 + log(len(texts) / n, len(texts)) for shingle, n in doc_freqs.items()
    }
    return {
        doc_id: {
            hash(shingle): count * idf[shingle] for shingle, count in counts.items()
        }
        for doc_id, counts in term_freqs.items()
    }


def brute_force_duplicate_clusters(texts):
    weights = compute_tf_idf(texts)
    totals = {
        doc_id: sum(doc_weights.values()) for doc_id, doc_weights in weights.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = sum(
            min(weights[a][s], weights[b][s]) for s in weights[a].keys() & weights[b]
        )
        if overlap >= 0.8 * (totals[a] + totals[b] - overlap) and b not in clusters[a]:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, min(members), len(members)) for doc_id, members in clusters.items()
    )


@pytest.fixture(scope="module")
def texts():
    """Build large exact and near-duplicate groups with outliers, a transitive chain, and shared boilerplate."""
    base = generate_text(150, 1)
    boilerplate = generate_text(60, 2)
    chain = [generate_text(200, 3)]
    variant = replace_random_words(base, 7, seed=999)
    for step in range(15):
        chain.append(replace_random_words(chain[-1], 2, seed=step))
    rows = [
        *[replace_random_words(base, 1 + n % 5, seed=n) for n in range(80)],
        *[replace_random_words(variant, n % 3, seed=100 + n) for n in range(30)],
        *[replace_random_words(base, 4 + n % 3, seed=200 + n // 6) for n in range(30)],
        *[generate_text(100, 4).upper(), generate_text(100, 4)] * 30,
        *[f"{boilerplate} {generate_text(5 + 2 * n, 300 + n)}" for n in range(40)],
        *[f"{'spam ' * 900} {generate_text(30, 400 + n)}" for n in range(3)],
        *chain,
        *[generate_text(80, 500 + n) for n in range(40)],
    ]
    return {37 * n % 1009: text for n, text in enumerate(rows)}


@pytest.mark.parametrize(
    "matching",
    [MatchingConfig(), MatchingConfig(tile_shingles=600, bucket_shingles=1500)],
    ids=["default", "small tiles and salted buckets"],
)
def test_clusters_match_brute_force(spark, texts, matching):
    clusters_df = cluster_near_duplicates(
        documents(spark, texts.items()).repartition(3), matching
    )
    assert sorted(clusters_df.collect()) == brute_force_duplicate_clusters(texts)


def test_weights_are_tf_idf_over_all_documents(spark, texts):
    shingles_df = compute_weighted_shingles(
        documents(spark, texts.items()), min_shared=0, bucket_shingles=3000
    )
    totals = {
        row.doc_id: np.frombuffer(row.weights, "f4").sum()
        for row in shingles_df.collect()
    }
    expected = {
        doc_id: sum(doc_weights.values())
        for doc_id, doc_weights in compute_tf_idf(texts).items()
    }
    assert totals == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("spread", [0.1, 0.5, 2.0])
def test_minhash_match_rate_approximates_weighted_jaccard_similarity(spread):
    rng = np.random.default_rng(1)
    shingles = splitmix64(np.arange(600))
    weights_a = rng.lognormal(0, 1.5, 600).astype("f4")
    weights_b = weights_a * rng.lognormal(0, spread, 600).astype("f4")
    signature = weighted_minhash(shingles, weights_a, 3000)
    matches = signature == weighted_minhash(shingles[::-1], weights_b[::-1], 3000)
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert matches.mean() == pytest.approx(similarity, abs=0.03)


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    assert to_multiset(cluster_near_duplicates(docs_df)) == {
        **{(doc_id, 1, 3): 1 for doc_id in (1, 2, 3)},
        **{(doc_id, doc_id, 1): 1 for doc_id in (4, -7, 2**62)},
        (5, 5, 1): 2,
        (None, None, 1): 2,
    }
    expected_df = docs_df.where("doc_id IS NULL OR doc_id NOT IN (2, 3)").distinct()
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(expected_df)


def test_query_matches_brute_force(spark, data_dir):
    corpus_dir = data_dir / "sf0.001"
    expected = [
        (*row, row[0] == row[1])
        for row in brute_force_duplicate_clusters(read_texts(corpus_dir))
    ]
    assert sorted(queries.near_duplicates(spark, str(corpus_dir)).collect()) == expected
