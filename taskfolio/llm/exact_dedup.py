"""Exact deduplication as a stateful stream over Parquet files, using only built-in functions.

Texts are duplicates if they are identical after removing ASCII whitespace. For each digest, the
RocksDB state store holds the id and location (file and row) of its first document, with no expiry.
A later document with that digest is a candidate duplicate: both texts are read back and compared
byte for byte to rule out a hash collision. Every document is recorded in a ledger exactly once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    expr,
    isnull,
    length,
    lit,
    replace,
    sha2,
    struct,
    unhex,
    url_decode,
)
from pyspark.sql.streaming import StreamingQuery

from taskfolio.llm.documents import join_keys, session_settings, text_or_empty
from taskfolio.operators.joins import skew_join
from taskfolio.sources.files import glob_escape
from taskfolio.sources.portfolio import stream_parquet
from taskfolio.sources.scratch import new_scratch_path, materialize
from taskfolio.sources.table_folder import PendingVersion, TableFolder, trial_folder
from taskfolio.streaming.sink import publish_stream

LEDGER = "ledger"
BATCH_BYTES = 256 * 2**30

_WHITESPACE = " \t\n\v\f\r"
_DOCUMENT_SCHEMA = "doc_id long, text string"
_LEDGER_SCHEMA = (
    "doc_id long, place struct<file: string, row: long>, characters int, "
    "digest binary, variant string"
)
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Avoid preallocating megabytes of disk for every partition, regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Close each partition's state store so it does not hold native memory during later jobs.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def remove_whitespace(text: Column) -> Column:
    """Normalize text for comparison by removing all ASCII whitespace."""
    return reduce(lambda acc, char: replace(acc, lit(char)), _WHITESPACE, text)


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def start_dedup_stream(
    source: str,
    target: TableFolder,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    digest: Callable[[Column], Column] = sha256,
) -> StreamingQuery:
    """Start or resume ingesting documents from the file or folder ``source`` into the ledger.

    Without ``interval``, the stream processes the available data and stops. Source files must not
    change after they arrive, because later candidate duplicates are verified against them.
    """
    spark = target.spark
    docs = stream_parquet(spark, source, _DOCUMENT_SCHEMA, batch_bytes)
    char_count = length(text_or_empty()).alias("characters")
    hashed_docs = docs.select(
        digest(remove_whitespace(text_or_empty())).alias("digest"),
        struct("doc_id", _source_location().alias("place"), char_count).alias(
            "arrival"
        ),
    )
    # Both branches reuse this exchange, so the texts are scanned and hashed only once.
    hashed_docs = hashed_docs.repartition("arrival")
    by_digest = hashed_docs.withColumn("seen", current_timestamp()).groupBy("digest")
    state = by_digest.agg(F.min(struct("seen", "arrival")).alias("first"))

    def write_batch(batch: DataFrame, version: PendingVersion) -> None:
        batch = materialize(batch)
        first_seen = batch.selectExpr(
            "digest", "first.arrival.place AS first_place"
        ).dropna()
        new_docs = batch.where("first IS NULL").select("arrival.*", "digest")
        entries = skew_join(new_docs, first_seen, "digest")
        version.append(LEDGER, _with_variants(materialize(entries)))

    with session_settings(spark, _ROCKSDB_STATE_CONF):
        stream = hashed_docs.unionByName(state, allowMissingColumns=True)
        return publish_stream("exact_dedup", stream, target, write_batch, interval)


def read_dedup_decisions(target: TableFolder) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, digest, place)`` for each ingested row.

    Each duplicate group keeps the text with the most code points, breaking ties by smallest id
    (nulls last). Null, empty and whitespace-only texts are duplicates of each other. Duplicate rows
    each count toward ``group_size``, but only one row per group is kept.
    """
    ledger = target.read(LEDGER, or_empty=_LEDGER_SCHEMA)
    sort_key = struct(-col("characters"), isnull("doc_id"), "doc_id", "place")
    groups = ledger.groupBy("digest", "variant").agg(
        F.min(sort_key).alias("keeper"), count("*").alias("group_size")
    )
    return skew_join(ledger, groups, ["digest", "variant"]).select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("place") == col("keeper.place")).alias("kept"),
        "digest",
        "place",
    )


def find_exact_duplicates(source: str, target: TableFolder) -> DataFrame:
    """Ingest all available documents from ``source`` and return ``read_dedup_decisions``."""
    start_dedup_stream(source, target).awaitTermination()
    return read_dedup_decisions(target)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``read_dedup_decisions`` marks as kept, with all columns.

    The stream requires immutable source files, so ``docs`` is first staged in shared storage.
    """
    spark = docs.sparkSession
    source = new_scratch_path(spark, "documents")
    other_columns = [name for name in docs.columns if name != "text"]
    payload = struct(*[docs[f"`{name}`"] for name in other_columns]).alias("rest")
    docs.select(col("doc_id").cast("long"), "text", payload).write.parquet(source)
    duplicates = (
        find_exact_duplicates(source, trial_folder(spark))
        .where("NOT kept")
        .select("place")
    )
    staged_docs = spark.read.parquet(source).withColumn("place", _source_location())
    columns = {
        "text": col("text"),
        **{name: col("rest")[name] for name in other_columns},
    }
    deduplicated = join_keys(staged_docs, duplicates, "place", "left_anti")
    return deduplicated.select([columns[name].alias(name) for name in docs.columns])


def _source_location() -> Column:
    return expr("struct(_metadata.file_path AS file, _metadata.row_index AS row)")


def _with_variants(entries: DataFrame) -> DataFrame:
    """Return ledger rows with a ``variant`` column that distinguishes hash collisions.

    ``variant`` is empty if the normalized text equals the first one seen for its digest. Otherwise
    it holds the normalized text, prefixed with ``=``.
    """
    spark = entries.sparkSession
    candidates = entries.where("place != first_place").select("place", "first_place")
    locations = candidates.select(
        explode(array("place", "first_place")).alias("place")
    ).distinct()
    # Escape plus signs: they are literal in a URI, but url_decode converts them to spaces.
    path = url_decode(replace("place.file", lit("+"), lit("%2B")))
    files = [
        glob_escape(file) for (file,) in locations.select(path).distinct().collect()
    ]
    if not files:
        return entries.drop("first_place").withColumn("variant", lit(""))

    source_docs = (
        spark.read.schema(_DOCUMENT_SCHEMA)
        .parquet(*files)
        .select(_source_location().alias("place"), "text")
    )
    matched_docs = join_keys(source_docs, locations, "place", "left_semi")
    texts = materialize(
        matched_docs.select("place", remove_whitespace(text_or_empty()).alias("text"))
    )
    first_texts = texts.toDF("first_place", "first_text")
    text_pairs = skew_join(candidates.join(texts, "place"), first_texts, "first_place")
    collisions = text_pairs.where("text != first_text").selectExpr(
        "place", "'=' || text AS variant"
    )
    ledger_rows = entries.drop("first_place").join(collisions, "place", "left")
    return ledger_rows.withColumn("variant", coalesce("variant", lit("")))
