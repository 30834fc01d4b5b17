"""Tests that every stage of the corpus pipeline is applied. All text is synthetic."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from taskfolio.llm.bpe import Vocabulary
from taskfolio.llm.queries import BYTE_TOKENIZER
from taskfolio.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
)
from tests.support import to_multiset, make_df

CLEAN_DOCS = {n: generate_text(100 + n, n) for n in range(60)}
LOW_QUALITY_DOCS = {
    n: "### ".join(generate_text(100, n).split()) for n in range(60, 100)
}
DUPLICATE_AND_PII_DOCS = {
    100: CLEAN_DOCS[1] + "  ",
    101: replace_random_words(CLEAN_DOCS[50], 1, seed=1),
    102: generate_text(150, 102) + " jo@example.com",
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = documents(
        spark, (CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_AND_PII_DOCS).items()
    )
    docs_df.withColumn("n_chars", length("text")).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels_df = make_df(
        spark,
        "doc_id long, quality int",
        [(n, int(n in CLEAN_DOCS)) for n in range(100)],
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def kept_ids():
    """Return the token IDs of each document expected in the pipeline output."""
    expected_docs = CLEAN_DOCS | {
        100: DUPLICATE_AND_PII_DOCS[100],
        102: generate_text(150, 102) + " [EMAIL]",
    }
    vocabulary = Vocabulary.from_file(BYTE_TOKENIZER)
    return {
        doc_id: [*vocabulary.encode(text), 0]
        for doc_id, text in expected_docs.items()
        if doc_id != 1
    }


def test_pipeline_filters_deduplicates_masks_and_packs(spark, corpus, kept_ids):
    token_counts_df = corpus_pipeline.run(spark, corpus).groupBy("doc_id").sum("length")
    assert dict(token_counts_df.collect()) == {
        doc_id: len(ids) for doc_id, ids in kept_ids.items()
    }


def test_cli_writes_token_ids(spark, corpus, kept_ids, tmp_path):
    corpus_pipeline.main([corpus, str(tmp_path / "sequences")])
    output_bytes = b"".join(pq.read_table(tmp_path / "sequences")["ids"].to_pylist())
    assert sorted(np.frombuffer(output_bytes, "<u4")) == sorted(
        np.concatenate(list(kept_ids.values()))
    )


def test_masking_updates_character_count(spark, corpus):
    docs_df = make_df(
        spark, "text string, n_chars long", [("é jo@example.com", 16), (None, None)]
    )
    masked_df = corpus_pipeline.mask_personal_data(spark, docs_df, corpus)
    assert masked_df.dtypes == docs_df.dtypes
    assert to_multiset(masked_df) == {("é [EMAIL]", 9): 1, (None, None): 1}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
@pytest.mark.parametrize("rows", [0, 99])
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus, name, stage, rows
):
    docs_df = materialize(make_edge_case_documents(spark).limit(rows))
    result_df = materialize(stage(spark, docs_df, corpus))
    assert result_df.isEmpty() == (not rows)
    assert result_df.dtypes == docs_df.dtypes or name == "packing"
