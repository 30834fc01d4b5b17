"""Preprocess raw documents into packed training sequences.

    python corpus_pipeline.py CORPUS OUTPUT

Each stage takes the Spark session, the output of the previous stage, and the corpus directory.
All stages accept null text and IDs, duplicate rows, extra columns and empty input; see the
underlying operator for how each case is handled.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from taskfolio.llm import exact_dedup, near_dedup, packing, pii, quality
from taskfolio.llm.queries import (
    read_corpus_table,
    build_token_pieces,
    read_training_labels,
)
from taskfolio.session import start_session
from taskfolio.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a model on the corpus quality labels and use it to drop low-quality documents."""
    model = quality.train_quality_model(
        docs, read_training_labels(spark, sf_dir, "quality")
    )
    return quality.drop_low_quality(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the longest in each group."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return near_dedup.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute ``n_chars`` if present."""
    masked_df = pii.mask_pii(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    return masked_df.withColumn("n_chars", coalesce(text_length, "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 2,048-token sequence."""
    return packing.pack(build_token_pieces(docs).drop("ids"))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Callable]] = STAGES
) -> DataFrame:
    """Run the stages on the corpus documents, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the packed token IDs rather than just the chunk positions."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="new Parquet folder for the sequences of token ids"
    )
    args = parser.parse_args(argv)
    cleaned_df = run(
        SparkSession.getActiveSession() or start_session(), args.corpus, STAGES[:-1]
    )
    packing.assemble_sequences(
        packing.pack(build_token_pieces(cleaned_df))
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
