"""Tests that only conflicting phone updates are revalidated and results match a sequential run."""

import random
from collections import Counter

from taskfolio import read_portfolio
from taskfolio.quality import updates
from taskfolio.sources.portfolio import read_feed
from tests import small
from tests.sequential import update_sequentially
from tests.support import to_multiset, write_export


def test_only_conflicting_updates_are_revalidated(spark, tmp_path, monkeypatch):
    # Phone values are synthetic. Each customer's initial phone is their customer ID.
    rng = random.Random(0)
    phone_updates = [
        ("C1", "C0"),
        ("C0", "new"),
        ("C0", "newer"),
        ("C1", "C0"),
        ("C2", "C0"),
    ]
    phone_updates += [(f"C{rng.randrange(30)}", f"free{n}") for n in range(300)]
    for _ in range(20):
        phone_update = (
            f"C{rng.randrange(30)}",
            rng.choice(["C0", "C5", "C35", "wanted"]),
        )
        phone_updates.insert(rng.randrange(5, len(phone_updates)), phone_update)
    rows = [
        {"customer_id": customer_id, "phone": phone}
        for customer_id, phone in phone_updates
    ]
    for row in rows[10::7]:
        row["gender"] = "unlisted"
    tables = {
        "customers": [small.make_customer(f"C{n}") for n in range(40)],
        "insert_rows": [
            small.make_insert_row(n, 1, "customers", row) for n, row in enumerate(rows)
        ],
    }
    export = write_export(tmp_path / "export", tables)
    claim_counts = []
    original_clashes_if = updates._clashes_if

    def clashes_if_spy(claims_df):
        claim_counts.append(claims_df.count())
        return original_clashes_if(claims_df)

    monkeypatch.setattr(updates, "_clashes_if", clashes_if_spy)
    staged_df = read_feed(spark, export, "insert_rows")
    validated_df, _ = updates.validate_updates(staged_df, read_portfolio(spark, export))
    expected = update_sequentially(export)
    assert {verdict for _, verdict, _ in expected} == {"ok", "unique", "allowed_values"}
    assert to_multiset(validated_df, "row_id", "verdict", "changed_columns") == Counter(
        expected
    )
    assert max(claim_counts) < 60
