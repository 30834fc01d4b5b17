"""Tests for table folders, scratch storage and readers."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from taskfolio import TableFolder, read_portfolio
from taskfolio.cli import main
from taskfolio.sources import table_folder
from taskfolio.sources.scratch import new_scratch_path, materialize, scratch_scope
from tests import small
from tests.support import make_arrow_table, make_df, to_sorted_strings, write_export


def _make_key_value_df(spark, *rows):
    return make_df(spark, "key string, value int", rows)


def test_replace_append_and_upsert_are_visible_to_new_reader(spark, folder):
    for value in (1, 2):
        df = _make_key_value_df(spark, ("a", value), (f"only{value}", 0))
        with folder.new_version(value=value) as version:
            version.replace("replaced", df)
            version.append("appended", df)
            version.upsert("upserted", df, ["key"])
    reader = TableFolder(spark, folder.path)
    assert (reader.version, reader.notes) == (2, {"value": 2})
    assert to_sorted_strings(reader.read("replaced")) == ["a 2", "only2 0"]
    assert to_sorted_strings(reader.read("appended")) == [
        "a 1",
        "a 2",
        "only1 0",
        "only2 0",
    ]
    assert to_sorted_strings(reader.read("upserted")) == ["a 2", "only1 0", "only2 0"]
    assert [path.split("/")[-2] for path in reader.superseded()] == ["replaced"]


def test_failed_write_does_not_commit_partial_version(spark, folder):
    with folder.new_version() as version:
        version.replace("first", _make_key_value_df(spark, ("a", 1)))
    with pytest.raises(
        SparkRuntimeException, match="lost"
    ), folder.new_version() as version:
        version.replace("first", _make_key_value_df(spark, ("a", 2)))
        version.replace(
            "second", spark.range(1).selectExpr("string(raise_error('lost')) AS value")
        )
    reader = TableFolder(spark, folder.path)
    assert reader.names == ["first"]
    assert to_sorted_strings(reader.read("first")) == ["a 1"]


def test_commit_from_stale_writer_is_rejected(spark, folder):
    stale_writer = TableFolder(spark, folder.path)
    with folder.new_version(writer="first"):
        pass
    with pytest.raises(FileExistsError), stale_writer.new_version(writer="second"):
        pass
    assert TableFolder(spark, folder.path).notes == {"writer": "first"}


def test_small_parts_are_compacted(spark, folder, monkeypatch):
    monkeypatch.setattr(table_folder, "MAX_PARTS", 3)
    for value in range(6):
        df = _make_key_value_df(spark, (f"k{value % 4}", value))
        with folder.new_version() as version:
            version.append("all", df)
            version.upsert("latest", df, ["key"])
    assert to_sorted_strings(folder.read("all"), "value") == list("012345")
    assert to_sorted_strings(folder.read("latest")) == ["k0 4", "k1 5", "k2 2", "k3 3"]
    assert len({Path(file).parent for file in folder.read("all").inputFiles()}) <= 3


def test_compaction_preserves_deletes_and_skips_large_part(spark, folder, monkeypatch):
    monkeypatch.setattr(table_folder, "MAX_PARTS", 3)
    large_df = spark.range(20_000).selectExpr("md5(string(id)) AS key", "0 AS value")
    batches = [
        (_make_key_value_df(spark, ("a", 1), ("b", 1), ("c", 1)), []),
        (large_df, []),
        (_make_key_value_df(spark, ("d", 2)), [("a",), ("b",)]),
        (_make_key_value_df(spark, ("b", 3)), [("d",)]),
        (_make_key_value_df(spark, ("e", 4)), []),
    ]
    for df, deleted_keys in batches:
        with folder.new_version() as version:
            version.upsert(
                "latest", df, ["key"], make_df(spark, "key string", deleted_keys)
            )
    assert to_sorted_strings(folder.read("latest").where("value > 0")) == [
        "b 3",
        "c 1",
        "e 4",
    ]
    assert any("/0000000002-" in file for file in folder.read("latest").inputFiles())


def test_reading_unknown_table_raises_unless_schema_is_given(folder):
    with pytest.raises(KeyError, match="no table 'tasks'"):
        folder.read("tasks")
    assert folder.read("tasks", or_empty="task_id string").isEmpty()


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(3)))
        assert scoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_file.exists()
    assert not scoped_file.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "tables")


@pytest.mark.parametrize(
    "command", ["dump", "adopt", "rebuild", "report requirement_details"]
)
def test_every_reader_reports_missing_declared_column(spark, tmp_path, command):
    export = write_export(tmp_path, small.TABLES)
    tasks = make_arrow_table("tasks", small.TABLES["tasks"])
    pq.write_table(tasks.drop_columns("status"), tmp_path / "tasks.parquet")
    with pytest.raises(ValueError, match="lacks declared columns: tasks.status"):
        main([*command.split(), export, str(tmp_path / "out")])


def test_declared_column_can_be_partition_column(spark, small_portfolio, tmp_path):
    small_portfolio.tasks.write.partitionBy("project_id").parquet(
        f"{tmp_path}/tasks.parquet"
    )
    tasks_df = read_portfolio(spark, str(tmp_path)).tasks
    assert to_sorted_strings(tasks_df, "project_id") == ["P1"] * 3 + ["P2"] * 2
