"""Queries that run each operator on a corpus, with results small enough to compare between runs.

A corpus folder has ``documents.parquet``, ``labels.parquet`` (``doc_id``, ``quality``, ``toxic``)
and ``embeddings.parquet`` (``vec_id``, ``embedding``). Tokenizers are read from ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from taskfolio.llm import (
    bpe,
    exact_dedup,
    licenses,
    near_dedup,
    packing,
    pii,
    quality,
    sharding,
    top_k,
    toxicity,
)
from taskfolio.llm.documents import text_or_empty
from taskfolio.sources.portfolio import export_path
from taskfolio.sources.table_folder import trial_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0
TOXICITY_THRESHOLD = 0.3
NUM_SHARDS = 40
RECORD_HEADER_BYTES = 16


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(export_path(folder, name))


def read_training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Read one label column as ``(doc_id, label)``, excluding the 25% holdout set."""
    labels = read_corpus_table(spark, folder, "labels").where(~_is_held_out())
    return labels.select("doc_id", col(label_col).alias("label"))


def build_token_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit the sequence length, and checksum each piece."""
    vocabulary = bpe.Vocabulary.from_file(BYTE_TOKENIZER)
    pieces = packing.tokenize_and_split(docs, vocabulary, END_OF_DOCUMENT_ID)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by fixed-point inner product."""
    vectors = read_corpus_table(spark, folder, "embeddings").select(
        "vec_id", top_k.quantize("embedding", 1_024).alias("vector")
    )
    return top_k.top_inner_products(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the ``distinctive`` spans."""
    kinds = list(dict.fromkeys(recognizer.kind for recognizer in pii.RECOGNIZERS))

    def count_spans(kind: str) -> Column:
        return size(F.filter("distinctive", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        def to_sortable_struct(span: Column) -> Column:
            formatted = concat_ws(":", span["kind"], span["start"], span["end"]).alias(
                "written"
            )
            return struct(
                array_position(lit(kinds), span["kind"]), span["start"], formatted
            )

        return array_join(
            sort_array(transform(spans, to_sortable_struct))["written"], ","
        )

    return pii.detect_pii(read_corpus_table(spark, folder)).select(
        "doc_id",
        *[
            count_spans(recognizer.kind).alias(f"n_{recognizer.kind}")
            for recognizer in pii.DISTINCTIVE_RECOGNIZERS
        ],
        sha2(format_spans(col("distinctive")), 256).alias("base_sha256"),
        format_spans(concat("distinctive", "supplementary")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.from_file(WORD_TOKENIZER)
    return bpe.encode(
        read_corpus_table(spark, folder), vocabulary, round_trip=True
    ).select(
        "doc_id",
        (octet_length("ids") / bpe.TOKEN_ID.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licenses, best coverage and ``license:start:end:coverage`` spans."""

    def format_match(match: Column) -> Column:
        coverage = match["coverage"].cast("decimal(4,3)")
        return concat_ws(":", match["license"], match["start"], match["end"], coverage)

    return licenses.scan_licenses(read_corpus_table(spark, folder)).select(
        "doc_id",
        size("matches").cast("long").alias("n_matches"),
        array_join(sort_array(array_distinct("matches.license")), ",").alias(
            "licenses"
        ),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("best_coverage"),
        array_join(transform("matches", format_match), ",").alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a quality model on the training split and score every document."""
    docs = read_corpus_table(spark, folder)
    model = quality.train_quality_model(
        docs, read_training_labels(spark, folder, "quality")
    )
    return _with_predictions(quality.score_documents(docs, model), quality.MIN_SCORE)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a toxicity model on the training split and score every document."""
    docs = read_corpus_table(spark, folder)
    model = toxicity.train_toxicity_model(
        docs, read_training_labels(spark, folder, "toxic")
    )
    return _with_predictions(toxicity.score_documents(docs, model), TOXICITY_THRESHOLD)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens, returning one row per piece."""
    return packing.pack(
        build_token_pieces(read_corpus_table(spark, folder)).drop("ids")
    )


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot with 40 shards, and its shard after scaling to 41."""
    records = read_corpus_table(spark, folder).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = sharding.jump_hash(col("doc_id"), NUM_SHARDS + 1)
    return sharding.assign_shards(records, NUM_SHARDS).withColumn(
        "grown_shard", shard_after_resize
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    clusters = near_dedup.cluster_near_duplicates(read_corpus_table(spark, folder))
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, ignoring whitespace."""
    decisions = exact_dedup.find_exact_duplicates(
        export_path(folder, "documents"), trial_folder(spark)
    )
    digest = lower(F.hex("digest")).alias("text_sha256")
    return decisions.select("doc_id", "keep_id", "group_size", "kept", digest)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def _with_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)
