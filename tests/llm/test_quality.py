"""Tests for the additive model and quality scoring. The low-quality text is synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from taskfolio.llm import quality, queries
from taskfolio.llm.additive_model import fit_additive_model
from taskfolio.llm.documents import sample_labelled_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    held_out_positive_rates,
    make_edge_case_documents,
    generate_text,
)
from tests.support import to_multiset, make_df

LABEL_SCHEMA = "doc_id long, label int"


def make_low_quality_text(seed):
    words = generate_text(80, seed).split()
    return ["$$$ ".join(words), "!! ".join(words).upper(), " ".join(words[:4] * 20)][
        seed % 3
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark,
        [
            (n, generate_text(20 + n, n) if n % 2 else make_low_quality_text(n))
            for n in range(200)
        ],
    )
    return quality.train_quality_model(
        docs_df, make_df(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(200)])
    )


def test_pairwise_term_learns_feature_interaction():
    features = np.random.default_rng(1).normal(size=(6000, 6))
    labels = ((features[:, 1] > 0) != (features[:, 4] > 0)).astype(int)
    fitted_model = fit_additive_model(features[:4000], labels[:4000])
    assert next(
        term.features for term in fitted_model.terms if len(term.features) == 2
    ) == (1, 4)
    assert (
        np.mean((fitted_model.chances(features[4000:]) > 0.5) == labels[4000:]) > 0.97
    )


def test_univariate_term_learns_nonlinear_function():
    rng = np.random.default_rng(2)
    features = rng.uniform(-3, 3, (20_000, 2))
    true_probs = 1 / (1 + np.exp(-2 * np.cos(features[:, 0])))
    fitted_model = fit_additive_model(
        features, (rng.random(len(features)) < true_probs).astype(int)
    )
    assert np.abs(fitted_model.chances(features) - true_probs).mean() < 0.03


def test_text_features_match_hand_computed_values():
    features, empty_features, null_features = quality.text_features(
        pa.array(["Go go go.\n42 $$$$", "", None])
    )
    assert not empty_features.any() and not null_features.any()
    assert dict(zip(quality.FEATURES, features, strict=True)) == pytest.approx(
        {
            "log_words": np.log(6),
            "mean_word_length": 13 / 5,
            "letter_share": 6 / 13,
            "capital_share": 1 / 13,
            "digit_share": 2 / 13,
            "symbol_share": 4 / 13,
            "short_word_share": 4 / 5,
            "letterless_word_share": 2 / 5,
            "sentence_end_share": 1 / 5,
            "line_break_share": 1 / 5,
            "stutter_share": 1 / 5,
            "distinct_word_share": 4 / 5,
            "top_word_share": 2 / 5,
            "distinct_trigram_share": 1,
            "top_trigram_share": 1 / 3,
        }
    )


def test_drops_low_quality_documents_even_with_clean_prefix(spark, model):
    texts = [
        generate_text(90, 501),
        make_low_quality_text(600),
        make_low_quality_text(601),
        make_low_quality_text(602),
        f"{generate_text(200, 1)} " + make_low_quality_text(603) * 40,
    ]
    filtered_df = quality.drop_low_quality(documents(spark, enumerate(texts)), model)
    assert [row.doc_id for row in filtered_df.collect()] == [0]


def test_scores_edge_case_rows(spark, model):
    docs_df = make_edge_case_documents(spark)
    scores = quality.score_documents(docs_df, model).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert dict(scores)[1] == dict(scores)[2] == dict(scores)[3]
    assert to_multiset(
        quality.drop_low_quality(docs_df, model, min_score=0)
    ) == to_multiset(docs_df)
    assert quality.score_documents(docs_df.limit(0), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(5, 1), (4, None), (None, 0), (99, 0)]])
def test_keeps_all_rows_when_training_data_lacks_a_class(spark, labels):
    docs_df = make_edge_case_documents(spark)
    untrained_model = quality.train_quality_model(
        docs_df, make_df(spark, LABEL_SCHEMA, labels)
    )
    assert to_multiset(
        quality.drop_low_quality(docs_df, untrained_model)
    ) == to_multiset(docs_df)


def test_sample_is_bounded_and_independent_of_row_order(spark):
    docs_df = documents(spark, [(n, "text") for n in range(50)])
    labels_df = make_df(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(500)])
    sample = to_multiset(sample_labelled_documents(docs_df, labels_df, 20))
    assert len(sample) == 20
    assert sample == to_multiset(
        sample_labelled_documents(docs_df.repartition(3), labels_df.repartition(5), 20)
    )


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    positive_rates = held_out_positive_rates(
        queries.quality_scores(spark, str(corpus_dir)), corpus_dir, "quality"
    )
    assert positive_rates[1] >= 0.97 and positive_rates[0] <= 0.1
