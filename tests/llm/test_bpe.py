"""Tests that divide-and-conquer BPE encoding exactly matches tokenizing the whole text."""

import os
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from taskfolio.llm import bpe, queries
from tests.llm.corpus import EDGE_CASE_ROWS, make_edge_case_documents, read_texts
from tests.support import to_multiset

EDGE_CASE_FRAGMENTS = [
    *"  \n\t\r\u00a0\u0085\u2003\u3000'.,-=aAsΣİé1٣日🙂\u0301\u0323\u1100\u1161\u11a8",
    *["'s", "'ll", "the", " of", "<|endoftext|>", "<|startoftext|>", "<|"],
]
RUNS = st.tuples(
    st.sampled_from(EDGE_CASE_FRAGMENTS), st.sampled_from([1, 1, 1, 1, 2, 7, 40, 300])
)
TEXTS = st.lists(RUNS, max_size=60).map(
    lambda runs: "".join(fragment * n for fragment, n in runs)
)


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def vocabulary(request):
    return bpe.Vocabulary.from_file(request.param)


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@settings(max_examples=150, deadline=None, database=None)
@given(texts=st.lists(TEXTS | st.text(), max_size=3))
def test_per_word_encoding_matches_full_text_encoding(vocabulary, texts):
    ids = vocabulary.encode_all(pa.array(texts, pa.string()))
    assert [ids.row(i).tolist() for i in range(len(texts))] == list(
        map(vocabulary.encode, texts)
    )


@settings(max_examples=150, deadline=None, database=None)
@given(text=TEXTS, leaf_characters=st.sampled_from([9, 200, 700]))
def test_merged_leaves_match_full_text_encoding_for_any_split(
    vocabulary, text, leaf_characters
):
    tree = bpe.TextSplitTree(vocabulary, leaf_characters)
    batch = pa.record_batch({"doc_id": [1], "digest": [""], "text": [text]})
    leaves = pa.Table.from_batches(tree.split([batch]))
    ids = [
        pack_token_ids(vocabulary.encode(leaf)) for leaf in leaves["text"].to_pylist()
    ]
    merged = tree.join(leaves.append_column("ids", pa.array(ids)))
    assert merged["ids"].to_pylist() == [pack_token_ids(vocabulary.encode(text))]


@pytest.mark.parametrize("leaf_characters", [300, bpe.LEAF_CHARACTERS])
def test_edge_case_rows_round_trip(spark, vocabulary, leaf_characters):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encoded_df = bpe.encode(
        make_edge_case_documents(spark), vocabulary, leaf_characters
    )
    expected = [
        {
            "doc_id": doc_id,
            "ids": pack_token_ids(ids),
            "text": tokenizer.decode(ids, False),
        }
        for doc_id, text in EDGE_CASE_ROWS
        for ids in [tokenizer.encode(text or "").ids]
    ]
    decoded_df = encoded_df.withColumn("text", bpe.decode("ids", vocabulary))
    assert to_multiset(decoded_df) == to_multiset(pa.Table.from_pylist(expected))


def test_replaces_invalid_utf8_bytes(spark, vocabulary):
    # The text intentionally contains invalid UTF-8.
    docs_df = spark.sql("SELECT 1 AS doc_id, string(x'61ff62') AS text")
    assert bpe.encode(docs_df, vocabulary).first().ids == pack_token_ids(
        vocabulary.encode("a\ufffdb")
    )


def test_handles_empty_input(spark, vocabulary):
    assert bpe.encode(make_edge_case_documents(spark).limit(0), vocabulary).isEmpty()


def test_rejects_tokenizer_with_prefix_space(tmp_path):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.BYTE_TOKENIZER}"
    )
    tokenizer.pre_tokenizer.add_prefix_space = True
    tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="white space"):
        bpe.Vocabulary.from_file("prefixed.json", str(tmp_path))


def test_query_matches_reference_tokenizer(spark, data_dir):
    corpus_dir = data_dir / "sf0.001"
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.WORD_TOKENIZER}"
    )
    expected = []
    for doc_id, text in read_texts(corpus_dir).items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        digests = [sha256(data).hexdigest() for data in (pack_token_ids(ids), decoded)]
        expected.append((doc_id, len(ids), *digests))
    assert sorted(queries.token_round_trip(spark, str(corpus_dir)).collect()) == sorted(
        expected
    )
