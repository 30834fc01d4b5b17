"""Tests that sequence packing includes every token exactly once and uses few sequences."""

import random
import zlib
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from taskfolio.llm import packing, queries
from taskfolio.llm.bpe import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    read_texts,
)
from tests.support import to_multiset, make_df


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(queries.BYTE_TOKENIZER)


def count_sequences(rows, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def pack_lengths(spark, lengths, **options):
    pieces_df = make_df(
        spark, "length int, item string, offset int", [(n, "x", -1) for n in lengths]
    )
    rows = packing.pack(pieces_df, **options).collect()
    assert Counter((row.length, row.item) for row in rows) == Counter(
        (n, "x") for n in lengths
    )
    return rows


def test_best_fit_assigns_each_item_to_fullest_bin_that_fits():
    bins, offsets = packing.best_fit_decreasing(
        np.array([2, 7, 4, 4, 3, 10]), capacity=10
    )
    assert (bins.tolist(), offsets.tolist()) == ([2, 1, 2, 2, 1, 5], [8, 0, 0, 4, 7, 0])


def test_hierarchical_packing_is_near_optimal(spark):
    rng = random.Random(1)
    lengths = [min(200, ceil(rng.lognormvariate(3.3, 0.9))) for _ in range(20_000)]
    rows = pack_lengths(spark, lengths, capacity=200, group_pieces=500)
    assert count_sequences(rows, 200) <= 1.005 * sum(lengths) / 200


def test_merges_underfilled_sequences_across_groups(spark):
    rows = pack_lengths(spark, [100] * 2000 + [10] * 20, capacity=100, group_pieces=200)
    assert count_sequences(rows, 100) <= 2003


def test_packs_pieces_over_half_capacity_into_separate_sequences(spark):
    rows = pack_lengths(spark, [51] * 1000, capacity=100, group_pieces=40)
    assert count_sequences(rows, 100) == 1000


@pytest.mark.parametrize("length", [0, 101, None])
def test_rejects_invalid_length(spark, length):
    with pytest.raises(SparkRuntimeException, match="length"):
        pack_lengths(spark, [length], capacity=100)


def test_splits_only_documents_exceeding_capacity(spark, vocabulary):
    docs_df = documents(
        spark, [(num_words, " a" * num_words) for num_words in (3, 4, 7)]
    )
    pieces_df = packing.tokenize_and_split(docs_df, vocabulary, end_id=0, capacity=4)
    assert sorted(to_multiset(pieces_df.drop("ids"))) == [
        (3, 0, 0, 4),
        (4, 0, 0, 1),
        (4, 1, 1, 4),
        (7, 0, 0, 4),
        (7, 1, 4, 4),
    ]


def test_sequences_contain_all_tokens_of_edge_case_rows(spark, vocabulary):
    packed_df = packing.pack(
        packing.tokenize_and_split(
            make_edge_case_documents(spark), vocabulary, end_id=0
        )
    )
    sequences = dict(
        packing.assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    for row in packed_df.collect():
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
    expected = [
        token_id
        for _, text in EDGE_CASE_ROWS
        for token_id in [*vocabulary.encode(text or ""), 0]
    ]
    assert sorted(np.frombuffer(b"".join(sequences.values()), "<u4")) == sorted(
        expected
    )
    assert packing.pack(
        queries.build_token_pieces(make_edge_case_documents(spark).limit(0))
    ).isEmpty()


def test_query_covers_every_document(spark, data_dir, vocabulary):
    corpus_dir = data_dir / "sf0.001"
    tokens_by_doc = {
        doc_id: [*vocabulary.encode(text), 0]
        for doc_id, text in read_texts(corpus_dir).items()
    }
    rows = queries.packed_pieces(spark, str(corpus_dir)).orderBy("piece").collect()
    token_counts = Counter()
    for row in rows:
        assert row.start == token_counts[row.doc_id]
        token_counts[row.doc_id] += row.length
        piece = np.array(
            tokens_by_doc[row.doc_id][row.start : row.start + row.length], "<u4"
        )
        assert row.ids_crc32 == zlib.crc32(piece.tobytes())
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert count_sequences(rows, 2048) <= ceil(token_counts.total() / 2048) + 1
