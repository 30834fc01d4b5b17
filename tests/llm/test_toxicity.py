"""Tests for toxicity scoring. All insults and threats are synthetic test data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from taskfolio.llm import queries, toxicity
from taskfolio.llm.transducers import Symbol, Transducer, clause_grammar
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    held_out_positive_rates,
    make_edge_case_documents,
    generate_text,
)
from tests.support import make_df

LABEL_SCHEMA = "doc_id long, label int"

CLAUSE_WEIGHTS = {
    "What a fine day.": 0,
    "Idiot!": 1,
    "You are an idiot.": 2,
    "An idiot is what you are": 2,
    "You absolute moron": 3,
    "You aren’t an idiot.": 0.2,
    "You are not smart, but stupid.": 1,
    "No. Loser.": 1,
    "She said the man was a moron.": 0.15,
    'The word "idiot" is Greek.': 0.15,
    "I will kill you.": 4,
    "I am going to hurt you": 4,
    "I will never hurt you.": 0.4,
    "He said I will kill you.": 0.6,
    "This will kill the process you started.": 0,
    "Idiot.\nYou loser.": 3,
}


def make_toxic_text(seed):
    """Generate text containing three synthetic insults that share a stem."""
    rng = random.Random(seed)
    words = generate_text(60, seed).split()
    for _ in range(3):
        words.insert(rng.randrange(60), "zwirk" + "".join(rng.choices("abcdefgh", k=3)))
    return " ".join(words)


def test_clause_weights_depend_on_target_negation_and_speaker():
    evidence = toxicity.ToxicityModel().evidence(pa.array(list(CLAUSE_WEIGHTS)))
    assert dict(zip(CLAUSE_WEIGHTS, np.expm1(evidence[:, 1]))) == pytest.approx(
        CLAUSE_WEIGHTS
    )


def test_default_model_flags_only_direct_attacks(spark):
    scores = dict(
        toxicity.score_documents(documents(spark, enumerate(CLAUSE_WEIGHTS))).collect()
    )
    assert [scores[n] >= 0.3 for n in sorted(scores)] == [
        w >= 1 for w in CLAUSE_WEIGHTS.values()
    ]


def test_transducer_composition_matches_sequential_execution():
    delay = Transducer(
        Symbol.END, lambda previous, symbol: (symbol, previous, 1.0 + symbol)
    )
    parity = Transducer(
        0, lambda state, symbol: ((state + symbol) % 2, Symbol(state), 0.5 + symbol)
    )
    symbols = np.random.default_rng(1).integers(len(Symbol), size=200)
    intermediate, delay_weights = delay.tabulate().run(symbols)
    output, parity_weights = parity.tabulate().run(intermediate)
    assert np.array_equal(
        delay.then(parity).tabulate().run(symbols),
        (output, delay_weights * parity_weights),
    )


def test_grammar_state_resets_at_clause_end():
    assert {transitions[Symbol.END] for transitions in clause_grammar().successors} == {
        0
    }


def test_training_learns_stems_without_overfitting_to_duplicates(spark):
    duplicate_text = f"{make_toxic_text(0)} marmalade"
    texts = [duplicate_text] * 60 + [
        make_toxic_text(n) if n % 5 == 0 else generate_text(60, n)
        for n in range(60, 400)
    ]
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(n, int("zwirk" in text)) for n, text in enumerate(texts)]
    )
    model = toxicity.train_toxicity_model(documents(spark, enumerate(texts)), labels_df)
    unseen_texts = [
        make_toxic_text(900).replace("zwirk", "Zwirkz"),
        "marmalade, marmalade",
        generate_text(60, 901),
    ]
    scores = dict(
        toxicity.score_documents(
            documents(spark, enumerate(unseen_texts)), model
        ).collect()
    )
    assert scores[0] > 0.8 and scores[1] < 0.1 and scores[2] < 0.1


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 0), (4, None), (5, 0), (None, 1)]])
def test_handles_edge_case_documents_and_labels(spark, labels):
    docs_df = make_edge_case_documents(spark)
    model = toxicity.train_toxicity_model(docs_df, make_df(spark, LABEL_SCHEMA, labels))
    scores = toxicity.score_documents(docs_df, model).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.3 for row in scores
    )
    assert toxicity.score_documents(docs_df.limit(0), model).isEmpty()


def test_detects_threat_at_end_of_long_document(spark):
    docs_df = documents(spark, [(1, generate_text(100_000, 1) + ". I will kill you")])
    assert toxicity.score_documents(docs_df).first().score > 0.8


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    export_dir = data_dir / "sf0.01"
    training_labels = queries.read_training_labels(
        spark, str(export_dir), "toxic"
    ).collect()
    assert {zlib.crc32(str(row.doc_id).encode()) % 4 for row in training_labels} == {
        0,
        1,
        3,
    }
    positive_rates = held_out_positive_rates(
        queries.toxicity_scores(spark, str(export_dir)), export_dir, "toxic"
    )
    assert positive_rates[1] >= 0.75 and positive_rates[0] <= 0.02
