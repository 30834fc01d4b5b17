"""Tests for streaming correctness across micro-batches, out-of-order input, replays and restarts."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from taskfolio import TableFolder, read_portfolio, reports
from taskfolio.jobs import load, updates
from taskfolio.model import EXPORT_DATE
from taskfolio.operators.frames import union_all
from taskfolio.quality.rows import ROUTES
from taskfolio.sources.portfolio import stream_feed_files
from taskfolio.streaming import intake, live, monitors, totals
from tests.small import delete, make_task, upsert
from tests.support import make_arrow_table, make_table_df, to_sorted_strings


def _without_portfolio(start):
    return lambda changes_df, portfolio, target: start(changes_df, target)


STREAMS = {
    "progress_stream": (totals.maintain_progress, [totals.PROGRESS]),
    "company_summary_stream": (
        totals.maintain_company_summary,
        [totals.COMPANY_SUMMARY],
    ),
    "late_finish_alerts_stream": (monitors.raise_late_finish_alerts, [monitors.ALERTS]),
    "project_activity_stream": (
        _without_portfolio(monitors.count_project_activity),
        [monitors.ACTIVITY],
    ),
    "reopened_tasks_stream": (
        _without_portfolio(monitors.spot_reopened_tasks),
        [monitors.REOPENINGS],
    ),
    "stalled_tasks_stream": (
        _without_portfolio(monitors.watch_stalled_tasks),
        [monitors.STALLED],
    ),
    "insert_rows_stream": (intake.route_offered_rows, ROUTES),
    "birthday_update_stream": (
        partial(intake.maintain_ages, loaded_on=EXPORT_DATE),
        [intake.AGES],
    ),
}
OTHER_FEEDS = {
    "insert_rows_stream": "insert_rows",
    "birthday_update_stream": "person_changes",
}


def _run_in_micro_batches(spark, export, work, query):
    """Stream the out-of-order feed as three files over two runs, simulating a crash in the first."""
    start, table_names = STREAMS[query]
    feed = OTHER_FEEDS.get(query, "task_changes")
    feed_table = pq.read_table(f"{export}/{feed}.parquet")
    chunk_size = feed_table.num_rows // 3 + 1
    input_dir = work / "new rows"
    input_dir.mkdir()

    def write_chunks_and_run(*chunk_indices):
        for i in chunk_indices:
            pq.write_table(
                feed_table.slice(i * chunk_size, chunk_size), input_dir / f"{i}.parquet"
            )
        target = TableFolder(spark, str(work / "tables"))
        stream_df = stream_feed_files(spark, str(input_dir), feed, batch_bytes=1)
        start(stream_df, read_portfolio(spark, export), target).awaitTermination()
        return target

    write_chunks_and_run(2)
    # Simulate a crash after the batch is published but before Spark writes its commit log entry.
    commit_files = list(work.glob("tables/_checkpoints/*/commits/*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    target = write_chunks_and_run(0, 1)
    assert target.notes["batch_id"] == 2
    return union_all(target.read(name) for name in table_names).toArrow()


@pytest.fixture(scope="module")
def piecewise(spark, awkward_export, tmp_path_factory):
    with ThreadPoolExecutor(len(STREAMS)) as pool:
        return {
            name: pool.submit(
                _run_in_micro_batches,
                spark,
                awkward_export,
                tmp_path_factory.mktemp("s"),
                name,
            )
            for name in STREAMS
        }


@pytest.fixture
def inbox(spark, tmp_path):
    """Return a stream of task changes and a function that writes a file to its input directory."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_changes(*changes):
        staging_file = tmp_path / "draft.parquet"
        pq.write_table(make_arrow_table("task_changes", list(changes)), staging_file)
        staging_file.rename(input_dir / f"{changes[0]['seq']}.parquet")

    return stream_feed_files(spark, str(input_dir), "task_changes"), write_changes


def test_progress_updates_while_stream_runs(small_portfolio, folder, inbox):
    changes_df, write_changes = inbox

    def process_and_read_progress():
        query.processAllAvailable()
        return to_sorted_strings(folder.read(totals.PROGRESS), "project_id", "progress")

    query = totals.maintain_progress(
        changes_df, small_portfolio, folder, "100 milliseconds"
    )
    try:
        assert process_and_read_progress() == ["P1 66.67", "P2 50.00", "P3 0.00"]
        write_changes(delete(5, "T3"))
        assert process_and_read_progress() == ["P1 100.00", "P2 50.00", "P3 0.00"]
        write_changes(
            upsert(4, make_task("T3")),
            upsert(6, make_task("T5", "P3", status="Complete")),
        )
        assert process_and_read_progress() == ["P1 100.00", "P2 0.00", "P3 100.00"]
    finally:
        query.stop()


@pytest.fixture
def tables(spark, small_export, tmp_path) -> TableFolder:
    target = TableFolder(spark, str(tmp_path / "adopted"))
    load.adopt(small_export, target, EXPORT_DATE)
    return target


TOTALS_WITHOUT_T3 = [
    (totals.maintain_progress, totals.PROGRESS, "P1 2 2 100.00"),
    (
        totals.maintain_company_summary,
        totals.COMPANY_SUMMARY,
        "CO1 Alder Works 2 300.00",
    ),
]


@pytest.mark.parametrize(("start", "name", "expected"), TOTALS_WITHOUT_T3)
def test_change_merged_into_portfolio_between_runs_still_updates_totals(
    spark, tables, folder, inbox, start, name, expected
):
    changes_df, write_changes = inbox
    start(changes_df, read_portfolio(spark, tables.path), folder).awaitTermination()
    updates.merge_task_changes(
        make_table_df(spark, "task_changes", [delete(5, "T3")]), tables
    )
    write_changes(delete(5, "T3"))
    start(changes_df, read_portfolio(spark, tables.path), folder).awaitTermination()
    assert expected in to_sorted_strings(folder.read(name))


@pytest.mark.parametrize(("start", "name", "expected"), TOTALS_WITHOUT_T3)
def test_change_superseded_before_stream_start_is_ignored(
    spark, tables, folder, inbox, start, name, expected
):
    changes_df, write_changes = inbox
    updates.merge_task_changes(
        make_table_df(spark, "task_changes", [delete(5, "T3")]), tables
    )
    write_changes(upsert(4, make_task("T3")))
    start(changes_df, read_portfolio(spark, tables.path), folder).awaitTermination()
    assert expected in to_sorted_strings(folder.read(name))


def test_micro_batch_reads_only_affected_task_buckets(
    small_portfolio, folder, inbox, tmp_path, monkeypatch
):
    changes_df, write_changes = inbox
    monkeypatch.setattr(totals, "BUCKET_TASKS", 1)
    totals.maintain_progress(changes_df, small_portfolio, folder).awaitTermination()
    files = tmp_path.glob(f"tables/{totals.TRACKED_TASKS}/*/bucket=*/*.parquet")
    unaffected_files = [
        file for file in files if "T3" not in pq.read_table(file)["task_id"].to_pylist()
    ]
    assert unaffected_files
    for file in unaffected_files:
        # Deliberately corrupt the file so that the test fails if it is read.
        file.write_bytes(b"unreadable")
    write_changes(delete(1, "T3"))
    totals.maintain_progress(changes_df, small_portfolio, folder).awaitTermination()
    assert "P1 2 2 100.00" in to_sorted_strings(folder.read(totals.PROGRESS))


def test_reports_show_streamed_progress_while_stream_runs(spark, tables, inbox):
    changes_df, write_changes = inbox
    initial_snapshot = read_portfolio(spark, tables.path)

    def apply_and_read_progress(*changes):
        write_changes(*changes)
        query.processAllAvailable()
        details_df = reports.requirement_details(
            read_portfolio(spark, tables.path), "R1"
        )
        return to_sorted_strings(details_df, "project_name", "progress")

    query = live.maintain_tasks(changes_df, tables, "100 milliseconds")
    try:
        assert apply_and_read_progress(delete(5, "T3")) == [
            "Project P1 100.00",
            "Project P2 50.00",
        ]
        query.stop()
        query = live.maintain_tasks(
            changes_df, TableFolder(spark, tables.path), "100 milliseconds"
        )
        late_and_new_changes = upsert(4, make_task("T3")), upsert(
            6, make_task("T6", "P2")
        )
        assert apply_and_read_progress(*late_and_new_changes) == [
            "Project P1 100.00",
            "Project P2 33.33",
        ]
    finally:
        query.stop()
    assert to_sorted_strings(
        reports.requirement_details(initial_snapshot, "R1"), "progress"
    ) == ["50.00", "66.67"]


def test_alert_stream_stores_only_late_finishes(small_portfolio, folder, inbox):
    changes_df, write_changes = inbox
    on_time_task, late_task = (
        make_task(f"T{n}", finish=datetime(2024, n, 1)) for n in (6, 7)
    )
    for seq in (1, 3):
        write_changes(upsert(seq, on_time_task), upsert(seq + 1, late_task))
        query = monitors.raise_late_finish_alerts(changes_df, small_portfolio, folder)
        query.awaitTermination()
    assert to_sorted_strings(
        folder.read(monitors.ALERTS), "task_id", "overrun_seconds"
    ) == ["T7 86400"]
    assert folder.names == [monitors.ALERTS] and not query.lastProgress.stateOperators


def test_late_changes_create_and_update_reopen_events(folder, inbox):
    changes_df, write_changes = inbox

    def make_status_change(seq, day, status):
        return upsert(seq, make_task("T1", status=status), datetime(2025, 3, day))

    def apply_and_read_reopenings(*changes):
        write_changes(*changes)
        monitors.spot_reopened_tasks(changes_df, folder).awaitTermination()
        return to_sorted_strings(
            folder.read(monitors.REOPENINGS), "complete_seq", "reopen_seq"
        )

    assert (
        apply_and_read_reopenings(
            make_status_change(20, 10, "Complete"),
            make_status_change(25, 18, "Blocked"),
        )
        == []
    )
    assert apply_and_read_reopenings(make_status_change(40, 11, None)) == ["20 40"]
    assert apply_and_read_reopenings(make_status_change(30, 17, "Queued")) == ["20 30"]
    assert apply_and_read_reopenings(make_status_change(10, 4, "Complete")) == [
        "10 40",
        "20 30",
    ]


def test_tasks_are_added_to_and_removed_from_stalled_table(folder, inbox):
    changes_df, write_changes = inbox
    days = [datetime(2025, 3, 1) + timedelta(days=offset) for offset in range(20)]

    def apply_and_read_stalled_tasks(*changes):
        write_changes(*changes)
        monitors.watch_stalled_tasks(changes_df, folder).awaitTermination()
        return to_sorted_strings(folder.read(monitors.STALLED), "task_id", "idle_days")

    first_batch = (
        upsert(1, make_task("T1"), days[0]),
        upsert(2, make_task("T2"), days[1]),
        delete(3, "T3", days[14]),
    )
    assert apply_and_read_stalled_tasks(*first_batch) == ["T1 14"]
    assert apply_and_read_stalled_tasks(upsert(4, make_task("T1"), days[17])) == [
        "T2 16"
    ]
    with pytest.raises(ValueError, match="another stream"):
        monitors.count_project_activity(changes_df, folder)
