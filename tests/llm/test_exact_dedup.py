"""Tests for streaming exact deduplication, including restarts and hash collisions."""

from hashlib import sha256
from pathlib import Path

from pyspark.sql.functions import left, lit

from taskfolio.llm import exact_dedup, queries
from tests.llm.corpus import documents, make_edge_case_documents, run_reference_sql
from tests.support import to_multiset

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def append_documents(spark, input_dir, rows):
    documents(spark, rows).coalesce(1).write.mode("append").parquet(str(input_dir))


def test_state_survives_restart_and_longest_duplicate_is_kept(spark, folder, tmp_path):
    input_dir = tmp_path / "in box+1"
    append_documents(
        spark,
        input_dir,
        [(5, "a b"), (4, "a\tb"), (9, "A b"), (7, None), (8, "a\u00a0b")],
    )
    assert sorted(
        to_multiset(
            exact_dedup.find_exact_duplicates(str(input_dir), folder), *DECISION_COLUMNS
        )
    ) == [
        (4, 4, 2, True),
        (5, 4, 2, False),
        (7, 7, 1, True),
        (8, 8, 1, True),
        (9, 9, 1, True),
    ]
    append_documents(spark, input_dir, [(1, "ab"), (6, " a\r\n\v\fb"), (2, "")])
    decisions_df = exact_dedup.find_exact_duplicates(str(input_dir), folder)
    assert sorted(
        to_multiset(decisions_df.where("group_size > 1"), *DECISION_COLUMNS).elements()
    ) == [
        (1, 6, 4, False),
        (2, 2, 2, True),
        (4, 6, 4, False),
        (5, 6, 4, False),
        (6, 6, 4, True),
        (7, 2, 2, False),
    ]
    assert decisions_df.where("doc_id = 6").first().digest == sha256(b"ab").digest()


def test_hash_collisions_do_not_merge_different_texts(spark, folder, tmp_path):
    input_dir = tmp_path / "inbox"
    append_documents(spark, input_dir, [(1, "aa"), (2, "bb"), (3, "a a")])
    append_documents(spark, input_dir, [(4, "bb"), (5, "aa"), (6, ""), (7, None)])
    stream = exact_dedup.start_dedup_stream(
        str(input_dir),
        folder,
        batch_bytes=1,
        digest=lambda text: left(text, lit(0)).cast("binary"),
    )
    stream.awaitTermination()
    assert sorted(
        to_multiset(
            exact_dedup.read_dedup_decisions(folder), "doc_id", "keep_id"
        ).elements()
    ) == list(zip(range(1, 8), [3, 2, 3, 2, 3, 6, 6]))
    (state_operator,) = stream.lastProgress.stateOperators
    assert stream.lastProgress.batchId == 1 and state_operator.numRowsTotal == 1
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    docs_df = make_edge_case_documents(spark)
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df) == to_multiset(
        docs_df.where("text != ''").distinct()
    )


def test_query_matches_reference_sql(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    expected = run_reference_sql(corpus_dir, "exact_duplicates")
    assert to_multiset(queries.exact_duplicates(spark, str(corpus_dir))) == to_multiset(
        expected
    )


def test_state_stores_are_closed_after_stream_terminates(spark, folder, tmp_path):
    def get_open_lock_files():
        fds = Path(f"/proc/{spark.sparkContext._gateway.proc.pid}/fd").iterdir()
        return {path for fd in fds if (path := fd.resolve()).name == "LOCK"}

    locks_before = get_open_lock_files()
    append_documents(spark, tmp_path / "inbox", [(1, "a b"), (2, "ab"), (3, "c")])
    decisions_df = exact_dedup.find_exact_duplicates(str(tmp_path / "inbox"), folder)
    assert get_open_lock_files() <= locks_before
    assert sorted(to_multiset(decisions_df, "doc_id", "keep_id")) == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]
