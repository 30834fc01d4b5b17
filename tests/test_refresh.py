"""Tests that a refresh from all four feeds matches applying them sequentially in DuckDB."""

from itertools import count

import pyarrow as pa
import pytest

from taskfolio.crosscheck import get_duckdb_sql
from taskfolio.jobs import queries
from taskfolio.model import TABLES
from tests.sequential import insert_sequentially
from tests.support import to_multiset, connect_duckdb

FINAL_ROWS_SQL = f"""
    SELECT s.table_name, s.row_key, cells, age,
        if(task_count = 0 AND old_key NOT IN (FROM worked_on),
            coalesce(added.cell['progress']::DECIMAL(5, 2), 0), derived.progress) AS progress
    FROM (
        SELECT scan.*, coalesce(moved.row_key, scan.row_key) AS old_key
        FROM ({get_duckdb_sql("table_scan")}) scan
        LEFT JOIN granted moved ON (moved.table_name, new_key) = (scan.table_name, scan.row_key)
    ) s
    LEFT JOIN ages ON ages.table_name = s.table_name AND person_id = old_key
    LEFT JOIN added ON added.table_name = s.table_name AND added.row_key = old_key
    LEFT JOIN (SELECT 'projects' AS table_name, * FROM ({get_duckdb_sql("project_progress")})) derived
        ON derived.table_name = s.table_name AND project_id = s.row_key
"""
AGES_SQL = f"""
    SELECT table_name, person_id, birthday, job,
        if(sent_at IS NULL OR is_set, age,
            date_part('year', age(sent_at::DATE::TIMESTAMP, birthday::TIMESTAMP))) AS age
    FROM ({get_duckdb_sql("birthday_update")})
    LEFT JOIN (SELECT row_key AS person_id, * FROM added) USING (table_name, person_id)
    LEFT JOIN (
        SELECT table_name, person_id, count(birthday) > 0 AS is_set FROM person_changes GROUP BY ALL
    ) USING (table_name, person_id)
"""


def refresh_sequentially(export) -> pa.Table:
    accepted_batch_ids = [
        batch_id for batch_id, _, accepted in insert_sequentially(export)[0] if accepted
    ]
    conn = connect_duckdb(export, accepted=pa.table({"batch_id": accepted_batch_ids}))
    step_counter = count()

    def materialize_view(view_name, sql):
        step_table = f"step_{next(step_counter)}"
        conn.execute(f"CREATE TABLE {step_table} AS {sql}")
        conn.execute(f"CREATE OR REPLACE VIEW {view_name} AS FROM {step_table}")

    accepted_row_ids_sql = (
        "SELECT row_id FROM insert_rows JOIN accepted USING (batch_id)"
    )
    materialize_view(
        "added",
        f"FROM ({get_duckdb_sql('sound_offered_rows')}) WHERE row_id IN ({accepted_row_ids_sql})",
    )
    for name, table in TABLES.items():
        column_types = {
            f.name: f.dataType.simpleString().replace("_ntz", "")
            for f in table.export_schema
        }
        cast_exprs = ", ".join(
            f"cell['{column}']::{sql_type}" for column, sql_type in column_types.items()
        )
        new_rows_sql = f"SELECT {cast_exprs} FROM added WHERE table_name = '{name}'"
        materialize_view(name, f"FROM {name} UNION ALL {new_rows_sql}")

    projects_with_tasks_sql = (
        "SELECT project_id FROM tasks WHERE project_id IS NOT NULL"
    )
    materialize_view("worked_on", projects_with_tasks_sql)
    materialize_view(
        "tasks",
        f"SELECT * EXCLUDE (last_seq) FROM ({get_duckdb_sql('task_changes_merge')})",
    )
    materialize_view("worked_on", f"FROM worked_on UNION {projects_with_tasks_sql}")

    materialize_view("ages", AGES_SQL)
    for name in ("customers", "employees"):
        materialize_view(
            name,
            f"""SELECT t.* REPLACE (ages.birthday AS birthday, ages.job AS job)
            FROM {name} t JOIN ages ON table_name = '{name}' AND person_id = {TABLES[name].key}""",
        )

    outcomes_sql = (
        f"key_removals JOIN ({get_duckdb_sql('key_removals_apply')}) USING (request_id)"
    )
    materialize_view(
        "granted", f"FROM {outcomes_sql} WHERE outcome IN ('deleted', 'rekeyed')"
    )
    for name, table in TABLES.items():
        materialize_view(
            name,
            f"""SELECT t.* REPLACE (coalesce(new_key, {table.key}) AS {table.key}) FROM {name} t
            LEFT JOIN (FROM granted WHERE table_name = '{name}') ON row_key = {table.key}
            WHERE outcome IS DISTINCT FROM 'deleted'""",
        )
    return conn.sql(FINAL_ROWS_SQL).to_arrow_table()


@pytest.mark.parametrize("source", ["generated", "awkward"])
def test_refresh_matches_sequential_reference(spark, data_dir, awkward_export, source):
    export = {"generated": str(data_dir / "sf0.01"), "awkward": awkward_export}[source]
    expected = to_multiset(refresh_sequentially(export))
    assert to_multiset(queries.portfolio_refresh(spark, export)) == expected
