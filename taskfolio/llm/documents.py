"""Shared helpers for document selection and session configuration."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from taskfolio.llm.batches import map_slices
from taskfolio.operators.joins import skew_join
from taskfolio.sources.scratch import materialize_measured

MAX_BROADCAST_KEYS = 1_000_000
"""Maximum number of join keys to broadcast, which avoids shuffling the document text."""


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD so Python can decode it."""
    return make_valid_utf8(text_or_empty()).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, converted to the types that the operators expect."""
    return docs.select(col("doc_id").cast("long"), valid_utf8_text())


def join_keys(
    df: DataFrame, keys_df: DataFrame, on: str | list[str], how: str
) -> DataFrame:
    """Join a wide ``df`` to a narrow ``keys_df``, which is counted and broadcast if small."""
    keys_df, metrics = materialize_measured(keys_df, keys=count("*"))
    return skew_join(
        df,
        broadcast(keys_df) if metrics["keys"] <= MAX_BROADCAST_KEYS else keys_df,
        on,
        how,
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``(doc_id, text, label)`` for up to ``max_examples`` documents, sampled by id hash.

    ``labels`` has ``doc_id`` and ``label`` columns. Null ids and labels other than 0 or 1 are
    ignored. Conflicting labels resolve to 1.
    """
    valid_labels = labels.where(col("label").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.max("label").cast("int").alias("label"))
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    matched_labels, metrics = materialize_measured(matched_labels, labels=count("*"))
    # Pre-filter each partition so that no task sorts more than about twice the sample size.
    sample_key = pmod(xxhash64("doc_id"), 2**53) / 2**53
    candidates = matched_labels.where(
        sample_key * metrics["labels"] <= 2 * max_examples + 100
    )
    sampled_labels = candidates.orderBy(sample_key, "doc_id").limit(max_examples)
    return join_keys(select_id_and_text(docs), sampled_labels, "doc_id", "inner")


def collect_features(
    sample: DataFrame, extract_features: Callable[[pa.Array], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Collect a sample's feature matrix and labels to the driver, with one row per ``doc_id``."""
    features = map_slices(
        lambda texts: pa.array(list(extract_features(texts))), "text", "array<double>"
    )
    grouped = sample.withColumn("numbers", features).groupBy("doc_id", "label")
    examples = (
        grouped.agg(F.max("numbers").alias("numbers")).toArrow().sort_by("doc_id")
    )
    return (
        np.array(examples["numbers"].to_numpy().tolist()),
        examples["label"].to_numpy(),
    )


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
