"""Tests for the tables that jobs write, including after interruptions and reruns."""

import random
import shutil
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from taskfolio import TableFolder, read_portfolio
from taskfolio.jobs import inserts, load, outputs, queries, refresh, updates
from taskfolio.model import EXPORT_DATE, TABLES
from taskfolio.quality import offered as offered_rows
from taskfolio.sources.files import HadoopFileSystem
from tests import small
from tests.sequential import insert_sequentially, update_sequentially
from tests.small import (
    make_customer,
    delete,
    make_employee,
    make_insert_row,
    make_project,
    make_task,
    upsert,
)
from tests.support import (
    to_multiset,
    make_df,
    make_table_df,
    to_sorted_strings,
    write_export,
)


@pytest.fixture(scope="module")
def adopted(spark, small_export, tmp_path_factory):
    path = tmp_path_factory.mktemp("adopted")
    load.adopt(small_export, TableFolder(spark, str(path)), EXPORT_DATE)
    return path


@pytest.fixture
def tables(spark, adopted, tmp_path) -> TableFolder:
    """Return an isolated table folder containing a copy of the small portfolio."""
    return TableFolder(spark, str(shutil.copytree(adopted, tmp_path / "copy")))


def _read_progress(tables):
    return to_sorted_strings(tables.read("projects"), "project_id", "progress")


def _make_insert_rows_df(spark, *rows):
    return make_table_df(
        spark,
        "insert_rows",
        [make_insert_row(n, *row) for n, row in enumerate(rows, 1)],
    )


def _count_last_written_rows(tables, table_name):
    table_path = Path(tables.path.removeprefix("file:"), table_name)
    files = table_path.glob(f"{tables.version:010d}-*/*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)


def test_rebuild_quarantines_invalid_rows_and_overwrites_tables(tables, tmp_path):
    dirty_tables = {
        **small.TABLES,
        "customers": [
            make_customer("C1"),
            make_customer("C2", gender="male"),
            make_customer("C3", job=None),
        ],
        "employees": [
            *small.TABLES["employees"],
            make_employee("E2", phone="1", email="1"),
        ],
    }
    load.rebuild(write_export(tmp_path / "export", dirty_tables), tables, EXPORT_DATE)
    assert to_sorted_strings(tables.read(load.QUARANTINE), "row_key", "verdict") == [
        "C2 allowed_values",
        "C3 not_null",
        "E2 primary_key",
        "E2 primary_key",
        *[f"{key} reference" for key in ("E3", "P3", "R2", "R3", "T1", "T2", "T3")],
    ]
    assert _read_progress(tables) == ["P1 0.00", "P2 50.00"]
    assert to_sorted_strings(tables.read("customers"), "customer_id", "age") == [
        "C1 35"
    ]
    assert all(
        tables.read(name).columns == table.columns for name, table in TABLES.items()
    )


def test_dump_round_trips(spark, awkward_export, folder):
    original = read_portfolio(spark, awkward_export)
    load.dump(original, folder)
    restored = read_portfolio(spark, folder.path)
    assert all(
        to_multiset(restored[name]) == to_multiset(original[name]) for name in TABLES
    )


def test_append_batches_is_atomic_and_idempotent_after_interruption(
    spark, tables, monkeypatch
):
    incoming_df = _make_insert_rows_df(
        spark,
        (1, "projects", make_project("P4")),
        (1, "tasks", make_task("T6", "P3", "E404")),
        (2, "tasks", make_task("T7", "P4")),
        (3, "tasks", make_task("T6", "P3", "E6", "Complete")),
        (3, "projects", make_project("P4")),
        (3, "projects", make_project("P5", progress="12.345")),
        (3, "employees", make_employee("E6", "E6", age=1)),
        (4, "projects", make_project("P5")),
    )

    def raise_interrupt(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(HadoopFileSystem, "create_text", raise_interrupt)
        inserts.append_batches(incoming_df, tables)
    for _ in range(2):
        tables = TableFolder(spark, tables.path)
        inserts.append_batches(incoming_df, tables)

    decisions = to_sorted_strings(tables.read(inserts.BATCH_LOG))
    assert decisions == ["1 2 False", "2 1 False", "3 4 True", "4 1 False"]
    assert dict(
        to_multiset(
            tables.read(inserts.REJECTED_BATCHES), "row_id", "faults"
        ).elements()
    ) == {
        1: (),
        2: (("reference", "employee_id"),),
        3: (("reference", "project_id"),),
        8: (("primary_key", "project_id"),),
    }
    assert to_sorted_strings(tables.read("tasks"), "task_id") == [
        "T1",
        "T2",
        "T3",
        "T4",
        "T5",
        "T6",
    ]
    assert _read_progress(tables) == [
        "P1 66.67",
        "P2 50.00",
        "P3 100.00",
        "P4 0.00",
        "P5 12.35",
    ]
    assert to_sorted_strings(
        tables.read("employees").where("employee_id = 'E6'"), "age"
    ) == ["35"]


def _make_conflicting_batches():
    """Build well-formed batches with colliding keys and phones, and cross-batch references."""
    rng = random.Random(3)
    rows = []
    for row_id in range(150):
        employee_id, manager_id, phone = (
            f"N{rng.randrange(row_id // 3 + 3)}" for _ in range(3)
        )
        row = make_employee(
            employee_id, rng.choice([None, manager_id]), phone=phone, email=str(row_id)
        )
        rows.append(
            make_insert_row(row_id, row_id - rng.randrange(2), "employees", row)
        )
    return {**small.TABLES, "insert_rows": rows}


@pytest.mark.parametrize("source", ["generated", "awkward", "rivals"])
def test_batch_decisions_match_sequential_inserts(
    spark, data_dir, awkward_export, folder, tmp_path, monkeypatch, source
):
    exports = {"generated": str(data_dir / "sf0.001"), "awkward": awkward_export}
    export = exports.get(source) or write_export(tmp_path, _make_conflicting_batches())
    decisions, expected_violations = insert_sequentially(export)
    assert {accepted for _, _, accepted in decisions} == {True, False}
    monkeypatch.setattr(queries, "trial_folder", lambda spark: folder)
    assert to_multiset(queries.append_rows(spark, export)) == Counter(decisions)

    violations_df = folder.read(inserts.REJECTED_BATCHES).selectExpr(
        "row_id", "inline(faults)"
    )
    key_violations_df = violations_df.where(
        "rule IN ('primary_key', 'unique', 'reference')"
    )
    assert to_multiset(key_violations_df) == Counter(expected_violations)
    row_violations_df = inserts.explode_rejected_violations(
        folder.read(inserts.REJECTED_BATCHES)
    ).where("rule != 'batch'")
    assert set(to_multiset(row_violations_df, "batch_id")) == {
        (batch_id,) for batch_id, _, accepted in decisions if not accepted
    }
    original = read_portfolio(spark, export)
    inserted_count = sum(
        folder.read(name).count() - original[name].count() for name in TABLES
    )
    assert inserted_count == sum(
        row_count for _, row_count, accepted in decisions if accepted
    )


def test_csv_is_appended_by_column_name(spark, tables, tmp_path):
    lines = [
        "company_id,department_name,department_id",
        "CO10,Quality,D5",
        "CO2,Sales,D6",
    ]
    (tmp_path / "new.csv").write_text("\n".join(lines))
    csv_df = spark.read.csv(str(tmp_path / "new.csv"), header=True)
    batch_df = offered_rows.stage_batch(
        csv_df, "departments", batch_id=1, first_row_id=1
    )
    inserts.append_batches(batch_df, tables)
    assert to_sorted_strings(tables.read("departments"))[4:] == [
        "D5 Quality CO10",
        "D6 Sales CO2",
    ]


def test_late_row_for_processed_batch_is_quarantined_once(spark, tables):
    rows = [
        (1, "tasks", make_task("T6")),
        (1, "tasks", make_task("T7")),
        (2, "tasks", make_task("T8")),
    ]
    for row_count in (1, 3, 3):
        inserts.append_batches(_make_insert_rows_df(spark, *rows[:row_count]), tables)
    assert to_sorted_strings(tables.read("tasks"), "task_id")[5:] == ["T6", "T8"]
    assert to_sorted_strings(tables.read(inserts.BATCH_LOG)) == ["1 1 True", "2 1 True"]
    assert to_sorted_strings(tables.read(inserts.LATE_ROWS), "row_id", "reason") == [
        "2 its batch was already decided"
    ]


def test_rejected_batch_reports_every_violation_with_raw_value(spark, tmp_path):
    rows = [
        (1, "employees", make_employee("E6", "E404", phone="E1", gender="x" * 51)),
        (1, "tasks", make_task("T6", employee_id="E6")),
        (2, "departments", {"department_id": "D1", "company_id": "CO1"}),
        (3, "plans", make_project("P4")),
        (4, "projects", make_project("P4")),
    ]
    insert_rows = [make_insert_row(row_id, *row) for row_id, row in enumerate(rows, 1)]
    export = write_export(tmp_path, {**small.TABLES, "insert_rows": insert_rows})
    assert to_sorted_strings(queries.rejected_batch_faults(spark, export)) == [
        f"1 1 employees allowed_values gender {'x' * 51}",
        "1 1 employees reference manager_id E404",
        f"1 1 employees type gender {'x' * 51}",
        "1 1 employees unique phone E1",
        "1 2 tasks batch  None",
        "2 3 departments not_null department_name None",
        "2 3 departments primary_key department_id D1",
        "3 4 plans shape  None",
    ]


def test_stage_batch_preserves_typed_values(spark, tables):
    start_time = datetime(2024, 3, 10, 2, 30, 0, 123_456)
    schema = (
        "project_id string, project_name string, cost double, requirement_id string, "
    )
    schema += "start_date timestamp_ntz, end_date string"
    for batch_id, (project_id, end_date) in enumerate(
        [("P4", "2024-06-30"), ("P5", "2024-6-30")]
    ):
        df = make_df(
            spark, schema, [(project_id, "New", 25e6, "R1", start_time, end_date)]
        )
        inserts.append_batches(
            offered_rows.stage_batch(df, "projects", batch_id, batch_id), tables
        )
    assert to_sorted_strings(
        tables.read("projects"), "project_id", "cost", "start_date", "progress"
    )[3:] == [f"P4 25000000.00 {start_time} 0.00"]


def test_append_typed_rows_is_lossless_idempotent_and_atomic_per_batch(spark, tables):
    valid_task = make_task(
        "T6", "P3", status="Complete", finish=datetime(2024, 5, 1, 0, 0, 0, 1)
    )
    tasks_df = make_table_df(
        spark,
        "tasks",
        [valid_task, make_task("T7", "P1"), make_task("T8", "P1", "E404")],
    )
    for num_partitions in (1, 3):
        repartitioned_df = tasks_df.repartition(num_partitions)
        inserts.append_typed_rows(
            repartitioned_df, "tasks", tables, load="May", batch_by="project_id"
        )
    inserted_df = tables.read("tasks").where("task_id > 'T5'")
    assert to_multiset(inserted_df) == to_multiset(
        make_table_df(spark, "tasks", [valid_task])
    )
    assert _read_progress(tables) == ["P1 66.67", "P2 50.00", "P3 100.00"]
    violations_df = inserts.explode_rejected_violations(
        tables.read(inserts.TYPED_PREFIX + inserts.REJECTED_BATCHES)
    )
    assert to_sorted_strings(violations_df, "rule", "value") == [
        "batch None",
        "reference E404",
    ]
    assert inserts.TYPED_PREFIX + inserts.LATE_ROWS not in tables


def test_updates_enforce_constraints_and_recompute_derived_columns(spark, tables):
    def make_employee_update(employee_id, **values):
        return 0, "employees", {"employee_id": employee_id, **values}

    updates_by_outcome = {
        "unique None": make_employee_update("E2", phone="E1", manager_id="E404"),
        "ok ('phone',)": make_employee_update("E1", phone="555", salary="1000.004"),
        "ok ('birthday', 'manager_id', 'phone')": make_employee_update(
            "E2", phone="E1", manager_id=None, birthday="2000-03-01", age=99
        ),
        "reference None": make_employee_update("E3", manager_id="E404"),
        "not_null None": make_employee_update("E3", job=None, salary="much"),
        "unknown None": make_employee_update("E404", job="Cook"),
        "shape None": make_employee_update("E3", colour="red"),
        "ok ()": make_employee_update("E3"),
        "ok ('end_date',)": (
            0,
            "projects",
            {"project_id": "P1", "end_date": "2024-07-01"},
        ),
        "ok ('project_id',)": (0, "tasks", {"task_id": "T2", "project_id": "P3"}),
    }
    for _ in range(2):
        updates.update_rows(
            _make_insert_rows_df(spark, *updates_by_outcome.values()), tables
        )
    log = sorted(
        to_multiset(
            tables.read(updates.UPDATE_LOG).drop("table_name", "row_key")
        ).elements()
    )
    assert [
        f"{verdict} {changed_columns}" for _, verdict, changed_columns in log
    ] == list(updates_by_outcome)
    assert to_sorted_strings(tables.read(updates.REFUSED_UPDATES), "row_id") == [
        "1",
        "4",
        "5",
        "6",
        "7",
    ]
    employees = to_sorted_strings(
        tables.read("employees"), "employee_id", "phone", "manager_id", "age"
    )
    assert employees[:3] == ["E1 555 E1 35", "E2 E1 None 25", "E3 E3 E2 35"]
    assert _read_progress(tables) == ["P1 50.00", "P2 50.00", "P3 100.00"]
    assert (
        to_sorted_strings(tables.read("projects"), "end_date")[-1]
        == "2024-07-01 00:00:00"
    )


def test_conflicting_updates_match_sequential_updates(spark, tables, tmp_path):
    rng = random.Random(5)

    def make_random_update(row_id):
        employee_id, phone, email = (
            f"E{rng.randint(1, upper_bound)}" for upper_bound in (5, 9, 9)
        )
        values = {
            "phone": phone,
            "email": f"{email}@mail.example",
            "manager_id": f"E{row_id % 6}",
        }
        sampled_values = dict(rng.sample(sorted(values.items()), rng.randint(1, 2)))
        return make_insert_row(
            row_id, 0, "employees", {"employee_id": employee_id, **sampled_values}
        )

    rows = [make_random_update(row_id) for row_id in range(30)]
    expected = update_sequentially(
        write_export(tmp_path / "in", {**small.TABLES, "insert_rows": rows})
    )
    updates.update_rows(make_table_df(spark, "insert_rows", rows), tables)
    assert {verdict for _, verdict, _ in expected} == {"ok", "unique", "reference"}
    assert to_multiset(
        tables.read(updates.UPDATE_LOG).drop("table_name", "row_key")
    ) == Counter(expected)


def test_refresh_commits_all_four_feeds_atomically_and_idempotently(
    spark, tables, monkeypatch
):
    removals = [("projects", "P3"), ("employees", "E4")]
    person_change = {
        "seq": 1,
        "table_name": "employees",
        "person_id": "E6",
        "job": "Cook",
    }
    feeds = [
        _make_insert_rows_df(
            spark,
            (1, "employees", make_employee("E6")),
            (1, "tasks", make_task("T6", "P3", "E6", "Complete")),
            (2, "projects", make_project("P4", progress="12.50")),
        ),
        make_table_df(spark, "task_changes", [delete(1, "T5")]),
        make_table_df(spark, "person_changes", [person_change]),
        make_table_df(
            spark,
            "key_removals",
            [
                dict(request_id=n, table_name=t, row_key=key)
                for n, (t, key) in enumerate(removals)
            ],
        ),
    ]
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(updates, "merge_task_changes", None)
        refresh.refresh_portfolio(*feeds, tables)
    assert TableFolder(spark, tables.path).version == 1

    for _ in range(2):
        refresh.refresh_portfolio(*feeds, tables)
    assert TableFolder(spark, tables.path).version == 3
    assert to_sorted_strings(tables.read(updates.REQUEST_LOG)) == [
        "0 blocked",
        "1 deleted",
    ]
    assert to_sorted_strings(tables.read("employees"), "employee_id", "job")[3:] == [
        "E5 Job of E5",
        "E6 Cook",
    ]
    assert _read_progress(tables) == ["P1 66.67", "P2 0.00", "P3 100.00", "P4 12.50"]


def test_single_task_change_writes_only_affected_rows(spark, tables):
    removal = {"request_id": 1, "table_name": "tasks", "row_key": "T4"}
    jobs = [
        (
            updates.merge_task_changes,
            make_table_df(spark, "task_changes", [delete(1, "T3")]),
        ),
        (updates.apply_removals, make_table_df(spark, "key_removals", [removal])),
        (
            inserts.append_batches,
            _make_insert_rows_df(
                spark, (1, "tasks", make_task("T3", "P3", status="Complete"))
            ),
        ),
    ]
    for job, feed_df in jobs:
        job(feed_df, tables)
        assert [
            _count_last_written_rows(tables, name) for name in ("tasks", "projects")
        ] == [1, 1]
    assert to_sorted_strings(tables.read("tasks"), "task_id") == [
        "T1",
        "T2",
        "T3",
        "T5",
    ]
    assert _read_progress(tables) == ["P1 100.00", "P2 100.00", "P3 100.00"]


def test_compaction_preserves_rows_in_single_directory(spark, tables):
    changes = [delete(1, "T3"), upsert(2, make_task("T1", "P3"))]
    updates.merge_task_changes(make_table_df(spark, "task_changes", changes), tables)
    expected = to_multiset(tables.read("tasks"))
    load.compact(tables, ["tasks"])
    assert to_multiset(tables.read("tasks")) == expected
    assert len({Path(file).parent for file in tables.read("tasks").inputFiles()}) == 1


def test_rows_are_loaded_or_quarantined_exactly_once(spark, tables):
    incoming_df = _make_insert_rows_df(
        spark,
        (1, "tasks", make_task("T6", "P3", "E6", "Complete")),
        (1, "employees", make_employee("E6", "E7")),
        (1, "employees", make_employee("E7", "E6")),
        (1, "tasks", make_task("T7", "P3", "E9")),
        (1, "employees", make_employee("E9", "E8")),
        (1, "employees", make_employee("E8", phone="E1")),
    )
    for _ in range(2):
        inserts.load_rows(incoming_df, tables)
    quarantine_df = tables.read(inserts.QUARANTINE)
    assert to_sorted_strings(quarantine_df, "row_id", "verdict") == [
        "4 reference",
        "5 reference",
        "6 unique",
    ]
    assert to_multiset(quarantine_df, *incoming_df.columns) == to_multiset(
        incoming_df.where("row_id >= 4")
    )
    assert to_sorted_strings(tables.read("employees"), "employee_id", "age")[5:] == [
        "E6 35",
        "E7 35",
    ]
    assert _read_progress(tables) == ["P1 66.67", "P2 50.00", "P3 100.00"]


def test_staging_defaults_missing_progress_but_rejects_explicit_null(spark, folder):
    incoming_df = _make_insert_rows_df(
        spark,
        (
            1,
            "projects",
            make_project("P1" + " " * 20, cost="-0.005", start_date="2024-03-10"),
        ),
        (1, "projects", make_project("P2", progress=None)),
        (1, "projects", make_project("P3", progress="999.995")),
        (1, "projects", make_project("P4", colour="red")),
        (1, "plans", make_project("P5")),
    )
    inserts.stage_typed_rows(incoming_df, folder)
    staged_rows = to_sorted_strings(
        folder.read("projects"),
        "project_id",
        "cost",
        "start_date",
        "progress",
        "defaulted",
    )
    assert staged_rows == ["P1         -0.01 2024-03-10 00:00:00 0.00 True"]
    verdicts = to_sorted_strings(folder.read(inserts.QUARANTINE), "row_id", "verdict")
    assert verdicts == ["2 not_null", "3 type", "4 shape", "5 shape"]


def test_merge_handles_overlapping_and_out_of_order_task_changes(spark, tables):
    newer = [
        delete(8, "T4"),
        delete(9, "T5"),
        upsert(7, make_task("T1", "P3", status="Complete")),
    ]
    older = [upsert(1, make_task("T4", "P2")), delete(2, "T1"), delete(3, "T3")]
    updates.merge_task_changes(make_table_df(spark, "task_changes", newer), tables)
    assert _read_progress(tables) == ["P1 50.00", "P2 0.00", "P3 100.00"]
    for changes in (older, older + newer):
        updates.merge_task_changes(
            make_table_df(spark, "task_changes", changes), tables
        )
        assert to_sorted_strings(tables.read("tasks"), "task_id", "project_id") == [
            "T1 P3",
            "T2 P1",
        ]
        assert _read_progress(tables) == ["P1 100.00", "P2 0.00", "P3 100.00"]


def test_merge_recomputes_age_only_for_newer_birthday_change(spark, tables):
    def make_change(seq, person_id, year, **values):
        person_key = {"table_name": "customers", "person_id": person_id}
        return {"seq": seq, **person_key, "changed_at": datetime(year, 6, 1), **values}

    newer = [
        make_change(5, "C1", 2030, birthday=date(2000, 2, 29)),
        make_change(6, "C2", 2030, job="Brewer"),
    ]
    older = [
        make_change(1, "C1", 2026, birthday=date(1950, 1, 1), job="Baker"),
        make_change(2, "C2", 2026, job=""),
    ]
    for changes in (newer, older, newer):
        updates.merge_person_changes(
            make_table_df(spark, "person_changes", changes), tables
        )
    customers = to_sorted_strings(tables.read("customers"), "birthday", "age", "job")
    assert customers == [
        "1985-02-28 40 Job of C3",
        "1990-03-01 34 Brewer",
        "2000-02-29 30 Baker",
    ]

    updates.refresh_ages(tables, date(2040, 3, 1))
    job_only_changes = [make_change(9, "C1", 2041, job="Cook")]
    updates.merge_person_changes(
        make_table_df(spark, "person_changes", job_only_changes), tables
    )
    assert to_sorted_strings(tables.read("customers"), "customer_id", "age") == [
        "C1 40",
        "C2 50",
        "C3 55",
    ]


def test_removals_preserve_referential_integrity(spark, tables):
    requests = [
        ("projects", "P1", None),
        ("projects", "P3", "P9"),
        ("projects", "P9", None),
        ("tasks", "T3", None),
        ("tasks", "T3", "T8"),
        ("tasks", "T4", "T5"),
    ]
    columns = ("request_id", "table_name", "row_key", "new_key")
    rows = [
        dict(zip(columns, (request_id, *request)))
        for request_id, request in enumerate(requests, 1)
    ]
    for _ in range(2):
        updates.apply_removals(make_table_df(spark, "key_removals", rows), tables)
    rejected = to_sorted_strings(
        tables.read(updates.REFUSED_REQUESTS), "request_id", "outcome"
    )
    assert rejected == ["1 blocked", "3 unknown", "5 repeat", "6 bad_key"]
    assert to_sorted_strings(tables.read("tasks"), "task_id") == [
        "T1",
        "T2",
        "T4",
        "T5",
    ]
    assert _read_progress(tables) == ["P1 100.00", "P2 50.00", "P9 0.00"]


def test_invalid_report_call_is_logged_and_rerun_overwrites_results(
    spark, small_portfolio, folder
):
    def run_reports(*calls):
        columns = ("call_id", "report", "argument")
        rows = [dict(zip(columns, call)) for call in calls]
        outputs.run_report_calls(
            make_table_df(spark, "report_calls", rows), small_portfolio, folder
        )

    run_reports((1, "task_timeliness", "T2"), (2, "company_summary", ""))
    run_reports(
        (3, "task_timeliness", "T1"),
        (4, "timeliness_search", "E1"),
        (5, "company_summary", None),
    )
    log = to_sorted_strings(
        folder.read(outputs.CALL_LOG), "call_id", "outcome", "row_count"
    )
    assert log == ["3 ok 1", "4 error None", "5 ok 0"]
    assert to_sorted_strings(folder.read("task_timeliness")) == ["3 Task T1 In Time"]
    assert folder.read("company_summary").isEmpty()


def test_rerun_overwrites_reporting_tables(spark, small_portfolio, folder):
    changes_df = make_table_df(
        spark, "task_changes", [delete(1, "T1"), upsert(2, make_task("T1"))]
    )
    for _ in range(2):
        outputs.write_task_facts(small_portfolio, folder)
        outputs.write_task_history(changes_df, small_portfolio, folder)
    assert (
        to_sorted_strings(folder.read(outputs.TASK_FACTS), "accept_month")
        == ["2024-01-01"] * 5
    )
    versions_df = folder.read(outputs.TASK_HISTORY).where("task_id = 'T1'")
    assert to_sorted_strings(versions_df, "version", "from_seq", "to_seq") == [
        "1 None 1",
        "2 2 None",
    ]
