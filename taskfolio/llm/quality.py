"""Document quality scoring with an additive model over document-level text statistics.

The features measure structure and repetition rather than vocabulary, so one model works for all
whitespace-delimited languages.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from xxhash import xxh3_64_intdigest

from taskfolio.llm.additive_model import AdditiveModel, fit_additive_model
from taskfolio.llm.batches import (
    RaggedArray,
    map_slices,
    prepare_session,
    find_run_starts,
)
from taskfolio.llm.documents import (
    collect_features,
    sample_labelled_documents,
    valid_utf8_text,
)
from taskfolio.llm.words import encode_words
from taskfolio.sources.scratch import scratch_scope

MAX_EXAMPLES = 30_000
MIN_SCORE = 0.7

FEATURES = (
    "log_words",
    "mean_word_length",
    "letter_share",
    "capital_share",
    "digit_share",
    "symbol_share",
    "short_word_share",
    "letterless_word_share",
    "sentence_end_share",
    "line_break_share",
    "stutter_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
    "top_trigram_share",
)

_COUNT_FIELDS = ("length", "letters", "capitals", "digits", "symbols")
_WORD_STATS_DTYPE = np.dtype(
    [
        ("hash", "<u8"),
        *[(name, "<u4") for name in _COUNT_FIELDS],
        ("ends", "?"),
        ("breaks", "?"),
    ]
)
_pack_word_stats = struct.Struct("<Q5I2?").pack
_SYMBOL_PATTERN = re.compile(r"""[^\w.,;:'"()’“”«»-]""")


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> AdditiveModel:
    """Train a model on ``labels(doc_id, label)``, where 1 is high quality and 0 is low quality.

    Executors compute ``FEATURES`` for a sample of at most ``max_examples`` labelled documents, so
    no text is collected to the driver. Null labels are ignored and duplicate documents count once.
    """
    prepare_session(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        examples = collect_features(
            sample_labelled_documents(docs, labels, max_examples), text_features
        )
    return fit_additive_model(*examples)


def score_documents(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``(doc_id, score)`` for every row of ``docs``, including duplicates and null ids.

    The score is the probability that the text is high quality. Null text is scored as empty text.
    """
    prepare_session(docs.sparkSession)
    return docs.select("doc_id", _quality_score(model).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter ``docs`` to rows that score at least ``min_score``, preserving all columns.

    A model that was not trained on both classes cannot separate them, so it drops no rows.
    """
    prepare_session(docs.sparkSession)
    return docs.where(_quality_score(model) >= min_score) if model.terms else docs


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text. Texts with no words get all zeros."""
    words = encode_words(texts, _compute_word_stats, _WORD_STATS_DTYPE)
    stats = words.values
    hashes = RaggedArray(np.ascontiguousarray(stats["hash"]), words.offsets)
    num_words = np.maximum(words.lengths, 1)
    num_chars = words.sums(stats["length"])
    is_repeat = np.ones(len(stats), bool)
    is_repeat[find_run_starts(hashes.values, words.owners)] = False
    flags = [
        stats["length"] <= 3,
        stats["letters"] == 0,
        stats["ends"],
        stats["breaks"],
        is_repeat,
    ]
    return np.column_stack(
        [
            np.log1p(words.lengths),
            num_chars / num_words,
            *[
                words.sums(stats[field]) / np.maximum(num_chars, 1)
                for field in _COUNT_FIELDS[1:]
            ],
            *[words.sums(flag) / num_words for flag in flags],
            *_compute_diversity_features(hashes),
            *(_compute_diversity_features(hashes.grams(3)) * (words.lengths > 0)),
        ]
    )


def _quality_score(model: AdditiveModel) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.chances(text_features(texts)))

    return map_slices(score_batch, valid_utf8_text(), "double")


def _compute_word_stats(pieces: list[str]) -> Iterator[bytes]:
    for piece in pieces:
        yield b"".join(
            _pack_word_stats(
                xxh3_64_intdigest(word.lower().encode()),
                len(word),
                sum(map(str.isalpha, word)),
                sum(map(str.isupper, word)),
                sum(map(str.isdigit, word)),
                len(_SYMBOL_PATTERN.findall(word)),
                word[-1] in ".!?",
                not index and "\n" in piece,
            )
            for index, word in enumerate(piece.split())
        )


def _compute_diversity_features(hashes: RaggedArray) -> np.ndarray:
    """Return each row's distinct count and top value frequency, as fractions of its length."""
    keys = np.sort((hashes.owners.view(np.uint64) << 40) | (hashes.values >> 24))
    run_starts = find_run_starts(keys)
    row_indices = (keys[run_starts] >> 40).view(np.int64)
    num_rows = len(hashes.lengths)
    max_counts = np.zeros(num_rows, np.int64)
    np.maximum.at(max_counts, row_indices, np.diff(run_starts, append=len(keys)))
    distinct_counts = np.bincount(row_indices, minlength=num_rows)
    return np.array([distinct_counts, max_counts]) / np.maximum(hashes.lengths, 1)
