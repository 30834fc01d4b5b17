"""Test that reading a large table after upserts and deletes does not shuffle unchanged rows."""

from taskfolio.sources import table_folder
from tests.shuffles import NO_BROADCAST_CONF, count_shuffled_rows
from tests.support import make_df, settings


def test_unchanged_rows_are_read_without_shuffle(spark, folder, monkeypatch):
    monkeypatch.setattr(table_folder, "SIFTED_BYTES", 0)
    with folder.new_version() as version:
        version.replace("notes", spark.range(5_000).selectExpr("'old' AS note", "id"))
    with folder.new_version() as version:
        upserts_df = make_df(
            spark, "note string, id long", [("new", 1), ("new", 5_000)]
        )
        version.upsert("notes", upserts_df, ["id"], removed=spark.range(1))
    with settings(spark, NO_BROADCAST_CONF):
        notes_df = folder.read("notes")
        assert count_shuffled_rows(notes_df) < 50
        expected = [("new", 1), ("new", 5_000), *[("old", n) for n in range(2, 5_000)]]
        assert sorted(notes_df.collect()) == expected
