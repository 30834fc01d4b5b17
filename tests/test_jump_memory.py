"""Tests that pointer jumping never broadcasts a large hierarchy, which costs memory per jump."""

import pytest

from taskfolio.operators import hierarchy
from taskfolio.operators.components import connected_components
from taskfolio.plans.organisation import management_chain
from tests.support import make_df, get_physical_plan


@pytest.fixture
def plans(monkeypatch) -> list[str]:
    """Capture each iteration's physical plan, with the broadcast threshold set to five nodes."""
    captured_plans = []
    original_materialize = hierarchy.materialize_measured

    def capture_and_materialize(df, **metrics):
        captured_plans.append(get_physical_plan(df))
        return original_materialize(df, **metrics)

    monkeypatch.setattr(hierarchy, "materialize_measured", capture_and_materialize)
    monkeypatch.setattr(hierarchy, "BROADCAST_NODES", 5)
    return captured_plans


def test_connected_components_does_not_broadcast_large_state(spark, plans):
    edges_df = make_df(spark, "a long, b long", [(n, n + 1) for n in range(9)])
    assert dict(connected_components(edges_df).collect()) == dict.fromkeys(range(10), 0)
    assert len(plans) > 1 and not any(
        "BroadcastHashJoin [anchor" in plan for plan in plans
    )


def test_management_chain_does_not_broadcast_large_state(spark, plans):
    chain = [(f"E{n}", f"E{n - 1}") for n in range(10)]
    employees_df = make_df(spark, "employee_id string, manager_id string", chain)
    assert sorted(management_chain(employees_df).collect()) == [
        (f"E{n}", "E0", n) for n in range(10)
    ]
    assert len(plans) > 1 and not any(
        "BroadcastHashJoin [anchor" in plan for plan in plans
    )
