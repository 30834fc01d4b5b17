"""Sequential Python reference implementations of the Spark insert and update jobs."""

from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from taskfolio.crosscheck import get_duckdb_sql
from taskfolio.model import TABLES
from tests.support import connect_duckdb

ROW_RULES = {1: "not_null", 2: "type", 3: "allowed_values", 4: "date_range"}
PARSERS = {
    "text": str,
    "date": date.fromisoformat,
    "time": datetime.fromisoformat,
    "money": lambda text: Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP),
}


def insert_sequentially(export) -> tuple[list[tuple], set[tuple]]:
    """Simulate the insert batches in order and return their decisions and constraint violations.

    Decisions are ``(batch_id, row_count, accepted)``. Violations are
    ``(row_id, rule, column_name)`` and cover primary key, unique and foreign key constraints.
    """
    connection = connect_duckdb(export)

    def fetch_rows(statement):
        return connection.sql(statement).to_arrow_table().to_pylist()

    existing = {
        (row["table_name"], "key", row["row_key"])
        for row in fetch_rows(get_duckdb_sql("stored_keys"))
    }
    existing |= {
        tuple(row.values()) for row in fetch_rows(get_duckdb_sql("stored_contacts"))
    }
    valid_row_ids = {
        row["row_id"] for row in fetch_rows(get_duckdb_sql("sound_offered_rows"))
    }
    batch_row_ids = defaultdict(set)
    unique_keys = defaultdict(dict)
    foreign_keys = defaultdict(dict)
    for row in fetch_rows("SELECT row_id, batch_id FROM insert_rows"):
        batch_row_ids[row["batch_id"]].add(row["row_id"])
    for cell in fetch_rows(
        f"FROM ({get_duckdb_sql('offered_cells')}) WHERE value IS NOT NULL"
    ):
        batch_id, row, column, value = (
            cell[c] for c in ("batch_id", "row_id", "column_name", "value")
        )
        if cell["is_key"]:
            unique_keys[batch_id][row, "primary_key", column] = (
                cell["table_name"],
                "key",
                value,
            )
        elif column in ("phone", "email"):
            unique_keys[batch_id][row, "unique", column] = (
                cell["table_name"],
                column,
                value,
            )
        elif cell["parent"]:
            foreign_keys[batch_id][row, "reference", column] = (
                cell["parent"],
                "key",
                value,
            )

    decisions, violations = [], set()
    for batch_id in sorted(batch_row_ids):
        key_counts = Counter(unique_keys[batch_id].values())
        failed = {
            check
            for check, value in unique_keys[batch_id].items()
            if key_counts[value] > 1 or value in existing
        }
        failed |= {
            check
            for check, key in foreign_keys[batch_id].items()
            if not (key in key_counts or key in existing)
        }
        accepted = batch_row_ids[batch_id] <= valid_row_ids and not failed
        if accepted:
            existing.update(key_counts)
        decisions.append((batch_id, len(batch_row_ids[batch_id]), accepted))
        violations |= failed
    return decisions, violations


def update_sequentially(export, get_target_key=lambda key: key) -> list[tuple]:
    """Simulate incoming rows as updates, returning ``(row_id, verdict, changed_columns)`` for each.

    ``get_target_key`` maps an incoming row's key to the key of the stored row to update.
    """
    connection = connect_duckdb(export)

    def fetch_rows(statement):
        return connection.sql(statement).to_arrow_table().to_pylist()

    stored_rows = {
        (t.name, row[t.key]): row
        for t in TABLES.values()
        for row in fetch_rows(f"FROM {t.name}")
    }
    contact_counts = Counter(
        tuple(row.values()) for row in fetch_rows(get_duckdb_sql("stored_contacts"))
    )
    updates = defaultdict(list)
    for cell in fetch_rows(get_duckdb_sql("offered_cells")):
        updates[cell["row_id"]].append(cell)

    def apply_update(cells):
        table = cells[0]["table_name"]
        key = cells[0]["row_key"]
        row = stored_rows.get((table, key and get_target_key(key)))
        if row is None:
            return "unknown", None
        cells = [
            c
            for c in cells
            if c["column_name"] in row and not (c["omitted"] or c["is_key"])
        ]
        if violated_rules := [
            cell["broken_rule"] for cell in cells if cell["broken_rule"]
        ]:
            return ROW_RULES[min(violated_rules)], None
        new_values = {
            c["column_name"]: c["value"] and PARSERS[c["kind"]](c["value"])
            for c in cells
        }
        contact_cols = new_values.keys() & {"phone", "email"}
        if any(
            contact_counts[table, name, new_values[name]]
            > (row[name] == new_values[name])
            for name in contact_cols
        ):
            return "unique", None
        foreign_keys = [
            (c["parent"], c["value"])
            for c in cells
            if c["parent"] and c["value"] is not None
        ]
        if not all(parent in stored_rows for parent in foreign_keys):
            return "reference", None
        contact_counts.subtract((table, name, row[name]) for name in contact_cols)
        contact_counts.update((table, name, new_values[name]) for name in contact_cols)
        changed_cols = tuple(
            sorted(name for name in new_values if new_values[name] != row[name])
        )
        row.update(new_values)
        return "ok", changed_cols

    return [(row_id, *apply_update(updates[row_id])) for row_id in sorted(updates)]
