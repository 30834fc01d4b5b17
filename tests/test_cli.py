"""End-to-end CLI tests, from loading an export to maintaining tables and running reports."""

import pyarrow.parquet as pq
import pytest

from taskfolio import read_portfolio
from taskfolio.catalog import QUERIES
from taskfolio.cli import main
from tests.small import delete, make_insert_row, make_task
from tests.support import make_arrow_table, to_sorted_strings


@pytest.fixture
def log(tmp_path):
    path = tmp_path / "changes.parquet"
    pq.write_table(make_arrow_table("task_changes", [delete(1, "T3")]), path)
    return str(path)


def test_adopt_merge_and_report(spark, small_export, log, tmp_path, capsys):
    tables_dir = str(tmp_path / "tables")
    output_dir = str(tmp_path / "answer")
    main(["adopt", small_export, tables_dir, "--as-of", "2023-02-28"])
    main(["merge-tasks", log, tables_dir])
    main(["report", "customer_details", tables_dir, "novak", "--output", output_dir])
    assert to_sorted_strings(spark.read.parquet(output_dir), "progress") == [
        "100.00",
        "50.00",
    ]

    statement = (
        "SELECT age FROM customer_details('C2') JOIN customers ON cus_id = customer_id"
    )
    main(["sql", tables_dir, statement])
    assert "|32 |" in capsys.readouterr().out


def test_stream_and_show(spark, small_export, log, tmp_path, capsys):
    main(["stream-progress", log, small_export, str(tmp_path / "live")])
    main(["show", str(tmp_path / "live"), "progress"])
    assert "100.00" in capsys.readouterr().out


def test_append_typed_update_rows_and_stream_tasks(spark, small_export, log, tmp_path):
    tables_dir, typed_rows_path, updates_path = (
        str(tmp_path / name) for name in ("tables", "typed", "asked")
    )
    status_update = make_insert_row(
        1, 1, "tasks", {"task_id": "T6", "status": "Complete"}
    )
    pq.write_table(make_arrow_table("tasks", [make_task("T6", "P2")]), typed_rows_path)
    pq.write_table(make_arrow_table("insert_rows", [status_update]), updates_path)
    main(["adopt", small_export, tables_dir])
    main(["append-typed", typed_rows_path, "tasks", tables_dir, "Monday"])
    main(["update-rows", updates_path, tables_dir])
    main(["stream-tasks", log, tables_dir])
    assert to_sorted_strings(
        read_portfolio(spark, tables_dir).projects, "progress"
    ) == ["0.00", "100.00", "66.67"]


def test_query(spark, small_export, capsys):
    main(["query", "project_progress", small_export])
    assert "66.67" in capsys.readouterr().out


def test_train_and_score(spark, small_export, tmp_path, capsys):
    models_dir = str(tmp_path / "models")
    main(["train", small_export, models_dir, "--known-on", "2025-02-28"])
    main(["score-tasks", small_export, models_dir])
    assert "|T3 " in capsys.readouterr().out
    main(["score-projects", small_export, models_dir])
    assert "|P3 " in capsys.readouterr().out


def test_lists_all_queries_with_descriptions(capsys):
    main(["queries"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines if line.endswith(".")] == list(QUERIES)


def test_unknown_report_exits_and_lists_valid_choices(capsys):
    with pytest.raises(SystemExit):
        main(["report", "no_such_report", "anywhere", "CO1"])
    assert "company_summary" in capsys.readouterr().err
