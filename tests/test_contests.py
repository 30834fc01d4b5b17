"""Test that resolving batch conflicts in parallel matches sequential processing."""

import random

import pytest

from taskfolio.operators import contests
from tests.support import to_multiset, make_df


def _find_losers_sequentially(constraints):
    existing, rejected = set(), set()
    for batch_id in sorted({constraint[0] for constraint in constraints}):
        batch_constraints = [
            constraint[2:] for constraint in constraints if constraint[0] == batch_id
        ]
        if any(
            is_invalid or is_insert == (value in existing)
            for value, is_insert, is_invalid in batch_constraints
        ):
            rejected.add(batch_id)
        else:
            existing |= {
                value for value, is_insert, _ in batch_constraints if is_insert
            }
    return rejected


def _find_losers_with_spark(spark, constraints):
    schema = (
        "batch_id long, domain string, value string, claimed boolean, hopeless boolean"
    )
    return {
        batch_id
        for (batch_id,) in to_multiset(
            contests.find_rejected_batches(make_df(spark, schema, constraints))
        )
    }


def test_resolves_long_dependency_and_conflict_chains(spark):
    """Resolve two chains of 1,000 batches.

    In one, each batch depends on its predecessor and the first batch fails.
    In the other, each batch conflicts with its predecessor.
    """
    dependency_chain = [
        (n, "id", f"a{n - lag}", not lag, False) for n in range(1000) for lag in (0, 1)
    ]
    conflict_chain = [
        (n, "id", f"b{n - lag}", True, False)
        for n in range(1000, 2000)
        for lag in (0, 1)
    ]
    assert _find_losers_with_spark(spark, dependency_chain + conflict_chain) == {
        *range(1000),
        *range(1001, 2000, 2),
    }


def test_rejection_propagates_through_batches_with_multiple_dependencies(spark):
    constraints = [
        (n, "id", str(n - lag), not lag, False) for n in range(1000) for lag in range(3)
    ]
    assert _find_losers_with_spark(spark, constraints) == set(range(1000))


@pytest.mark.parametrize(("seed", "plain_passes"), [(7, 0), (60, 0), (7, 1000)])
def test_plain_passes_and_chain_traversal_match_sequential_reference(
    spark, monkeypatch, seed, plain_passes
):
    monkeypatch.setattr(contests, "PLAIN_PASSES", plain_passes)
    rng = random.Random(seed)
    constraints = [(-1, "id", str(value), True, False) for value in range(0, 200, 8)]
    for batch_id in range(120):
        values = rng.sample(
            range(batch_id, batch_id + 20), rng.choice([1, 2, 2, 3, 15])
        )
        constraints += [
            (batch_id, "id", str(value), rng.random() < 0.7, False) for value in values
        ]
        if rng.random() < 0.1:
            constraints.append((batch_id, None, None, None, True))
    assert _find_losers_with_spark(spark, constraints) == _find_losers_sequentially(
        constraints
    )
