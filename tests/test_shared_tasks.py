"""Tests that saved report calls share narrow task projections without changing their results."""

from taskfolio import read_portfolio
from taskfolio.jobs import outputs
from taskfolio.reports import definitions
from taskfolio.sources.table_folder import PendingVersion
from tests import small
from tests.support import to_multiset, make_table_df, write_export


def test_reports_avoid_redundant_task_scans(spark, folder, tmp_path, monkeypatch):
    tasks = [*small.TABLES["tasks"], *[small.make_task(f"again{n}") for n in range(5)]]
    export = write_export(tmp_path / "export", {**small.TABLES, "tasks": tasks})
    portfolio = read_portfolio(spark, export)
    call_rows = [
        {"call_id": n, "report": name, "search_by": "Name", "argument": ""}
        for n, name in enumerate(definitions.REPORTS)
    ]
    calls_df = make_table_df(spark, "report_calls", call_rows)
    reports_scanning_tasks = set()
    original_replace = PendingVersion.replace

    def replace_spy(version, name, df):
        if any(file.endswith("/tasks.parquet") for file in df.inputFiles()):
            reports_scanning_tasks.add(name)
        original_replace(version, name, df)

    monkeypatch.setattr(PendingVersion, "replace", replace_spy)
    monkeypatch.setattr(definitions, "_MOST_TASKS_PER_ROW", 2)
    outputs.run_report_calls(calls_df, portfolio, folder)
    assert reports_scanning_tasks == {"task_timeliness"}
    for name in ("company_projects", "company_summary", "employee_tasks"):
        expected = to_multiset(definitions.REPORTS[name].answer(portfolio, calls_df))
        assert expected and to_multiset(folder.read(name)) == expected
