"""Tests comparing word hashing on Arrow buffers with per-text tokenization in Python."""

import sys

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from taskfolio.llm.words import hash_lowercase_words

WHITESPACE_CHARS = [
    chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
]
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"aAbéÉ日🙂\x00«“、",
    "abcdefgh",
    "12345678",
    "abcdefg",
]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
    )
)
@example([])
@example(["x".join(WHITESPACE_CHARS), "a", "a\x00", "", None, "a"])
@example(
    [
        "abcdefgh12345678 12345678abcdefgh",
        "--------abcdefgh12345678 --------12345678abcdefgh",
    ]
)
@example(["a" * 100_000, "a" * 100_001, "a" * 99_999 + "b", "A" * 100_000])
def test_hashes_match_if_and_only_if_words_match(texts):
    hashes = hash_lowercase_words(pa.array(["sliced off", *texts], pa.string())[1:])
    words = [(text or "").lower().split() for text in texts]
    assert hashes.lengths.tolist() == [len(row) for row in words]
    pairs = set(zip([word for row in words for word in row], hashes.values.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.values.tolist()))


def test_final_sigma_hashes_same_as_uppercase_sigma():
    upper_hash, lower_hash = hash_lowercase_words(pa.array(["ΟΔΟΣ οδος"])).values
    assert upper_hash == lower_hash
