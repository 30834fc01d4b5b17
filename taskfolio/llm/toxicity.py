"""Document toxicity scoring by matching clauses against a weighted pattern grammar.

A lexicon maps words to symbols, the transducers composed in ``clause_grammar`` weight each clause,
and logistic regression converts a document's total to a score. Training extends the lexicon with
insults in any language and fits the regression coefficients.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    left,
    lit,
    ln,
    lower,
    regexp_extract_all,
    try_divide,
    zeroifnull,
)

from taskfolio.llm.additive_model import logistic
from taskfolio.llm.batches import (
    RaggedArray,
    map_slices,
    prepare_session,
    concat_ranges,
)
from taskfolio.llm.documents import (
    collect_features,
    sample_labelled_documents,
    valid_utf8_text,
)
from taskfolio.llm.transducers import Symbol, clause_grammar
from taskfolio.llm.words import encode_words
from taskfolio.operators.joins import skew_join
from taskfolio.sources.scratch import materialize, materialize_measured, scratch_scope

MAX_EXAMPLES = 30_000

STEM_LENGTHS = range(8, 2, -1)
"""Prefix lengths used to match related words, longest first."""

MIN_WORD_PRECISION = 0.95
MIN_STEM_PRECISION = 0.5

# Seed lexicon for English, German, French and Spanish.
_WORD_LISTS = {
    Symbol.INSULT: """
        idiot idiots moron morons imbecile cretin stupid dumb dumbass loser losers scum scumbag
        pathetic worthless disgusting jerk bastard bitch asshole
        dummkopf trottel vollidiot arschloch abschaum versager
        imbécile crétin connard abruti salaud ordure
        idiota imbécil estúpido estúpida gilipollas cabrón escoria
    """,
    Symbol.INTENSIFIER: """
        absolute complete total utter fucking damn bloody
        verdammter blöder espèce putain maldito puto
    """,
    Symbol.VIOLENCE: """
        kill murder hurt stab shoot strangle punch destroy
        töten umbringen erschießen tuer frapper étrangler matar golpear apuñalar
    """,
    Symbol.INTENT: """
        will i'll we'll shall gonna going should must
        werde werden vais allons voy vamos
    """,
    Symbol.TARGET: """
        you you're your yourself him her them
        dich dir euch bist tu toi vous tú eres usted
    """,
    Symbol.NEGATION: """
        not no never nobody hardly isn't aren't wasn't weren't don't doesn't didn't won't wouldn't
        nicht kein keine nie niemals pas jamais nunca jamás
    """,
    Symbol.REPORT: """
        said says wrote writes called calls claimed shouted yelled reported quoted according
        sagte schrieb nannte dit écrit traité dijo escribió llamó
    """,
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.END: ". ! ? ; but however aber sondern mais pero sino",
}
_WORD_TO_SYMBOL = {
    word: symbol for symbol, words in _WORD_LISTS.items() for word in words.split()
}
_WORD_TO_SYMBOL["\n"] = Symbol.END

_TOKEN_PATTERN = re.compile(r"""[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;\n"“”„«»]""")
_JAVA_WORD_PATTERN = r"\p{L}++(?:'\p{L}++)?"
_WHOLE_WORD_SUFFIX = "$"
_TOKEN_DTYPE = np.dtype([("symbol", "u1"), ("percent", "u1")])


@dataclass(frozen=True)
class ToxicityModel:
    """A learned insult lexicon and regression coefficients. The defaults work without training.

    ``insults`` holds weights from 0 to 1 for whole words (suffixed with ``$``) and for stems, which
    match any other word with that prefix. ``curve`` holds the intercept (the log-odds of a text
    with no attacks) and the coefficients of the log clause weight, in total and per 100 words.
    """

    insults: frozenset[tuple[str, float]] = frozenset()
    curve: tuple[float, float, float] = (-4.0, 4.0, 0.2)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Compute three features per text, one for each coefficient in ``curve``."""
        tokens = encode_words(texts, self, _TOKEN_DTYPE)
        token_stream = np.insert(tokens.values, tokens.offsets[1:], (Symbol.END, 100))
        symbols = token_stream["symbol"]
        clauses = RaggedArray(
            symbols, np.append(0, np.flatnonzero(symbols == Symbol.END) + 1)
        )
        # Only INSULT and VIOLENCE can lead to an attack, so all other clauses have zero weight.
        indices = np.flatnonzero(
            (symbols == Symbol.INSULT) | (symbols == Symbol.VIOLENCE)
        )
        indices = np.unique(np.searchsorted(clauses.offsets, indices, side="right") - 1)
        starts = clauses.offsets[indices]
        lengths = clauses.lengths[indices]

        candidates = RaggedArray.of_lengths(
            token_stream[concat_ranges(starts, lengths)], lengths
        )
        outputs, weights = clause_grammar().run(candidates.values["symbol"])
        attacks = candidates.sums(
            weights * (outputs == Symbol.ATTACK) * candidates.values["percent"] / 100
        )
        doc_indices = np.searchsorted(
            np.cumsum(tokens.lengths + 1), starts, side="right"
        )
        totals = np.bincount(
            doc_indices, attacks * weights[outputs == Symbol.END], len(texts)
        )
        density = 100 * totals / np.maximum(tokens.lengths, 1)
        return np.column_stack(
            [np.ones(len(texts)), np.log1p(totals), np.log1p(density)]
        )

    def __call__(self, pieces: list[str]) -> Iterator[bytes]:
        """Tokenize each piece of text and encode every token as its lexicon symbol and weight."""
        insults = {
            term: bytes([Symbol.INSULT if weight else Symbol.WORD, round(100 * weight)])
            for term, weight in self.insults
        }
        lexicon = insults | {
            word + _WHOLE_WORD_SUFFIX: bytes([symbol, 100])
            for word, symbol in _WORD_TO_SYMBOL.items()
        }
        min_stem_length = STEM_LENGTHS[-1]
        default_entry = bytes([Symbol.WORD, 100])
        prefixes = {term[:min_stem_length] for term in insults}

        def look_up_stem(token: str) -> bytes:
            if token[:min_stem_length] not in prefixes:
                return default_entry
            return next(
                filter(None, (insults.get(token[:n]) for n in STEM_LENGTHS)),
                default_entry,
            )

        for piece in pieces:
            tokens = _TOKEN_PATTERN.findall(piece.lower().replace("’", "'"))
            yield b"".join(
                [
                    lexicon.get(token + _WHOLE_WORD_SUFFIX) or look_up_stem(token)
                    for token in tokens
                ]
            )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train a model on ``labels(doc_id, label)``, where 1 is toxic and 0 is clean.

    At most ``max_examples`` labelled documents are used and null labels are ignored. The default
    model is returned unless both classes are present.
    """
    prepare_session(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        sample = sample_labelled_documents(docs, labels, max_examples)
        model = ToxicityModel(_learn_insult_lexicon(sample))
        features, is_toxic = collect_features(sample, model.evidence)
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel()
    return replace(
        model, curve=_fit_logistic_regression(features, is_toxic, model.curve)
    )


def score_documents(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return ``(doc_id, score)`` for every row of ``docs``, including duplicates and null ids.

    The score is the probability that the text is toxic. Null and empty texts have no attacks.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(logistic((model.evidence(texts) * model.curve).sum(axis=1)))

    prepare_session(docs.sparkSession)
    return docs.select(
        "doc_id", map_slices(score_batch, valid_utf8_text(), "double").alias("score")
    )


def _count_word_occurrences(sample: DataFrame) -> DataFrame:
    """Return ``(word, uses, toxic)``: each word's count in all texts and in toxic texts.

    Toxic occurrences are deduplicated by their previous and next word, so that the words of one
    heavily duplicated text are not all learned as insults.
    """
    text = F.replace(lower("text"), lit("’"), lit("'"))
    tokenized = sample.withColumn(
        "words", regexp_extract_all(text, lit(_JAVA_WORD_PATTERN), 0)
    )
    context_expr = (
        "(word, i) -> struct(word, xxhash64(get(words, i - 1), get(words, i + 1)))"
    )
    toxic_words = tokenized.where("label = 1").selectExpr(
        f"inline(transform(words, {context_expr}))"
    )
    clean_words = tokenized.where("label = 0").selectExpr(
        "explode(words) AS word", "0 AS toxic"
    )
    occurrences = (
        toxic_words.distinct().selectExpr("word", "1 AS toxic").union(clean_words)
    )
    return occurrences.groupBy("word").agg(
        count("*").alias("uses"), F.sum("toxic").alias("toxic")
    )


def _learn_insult_lexicon(sample: DataFrame) -> frozenset[tuple[str, float]]:
    """Learn weights for words that are significantly overrepresented in toxic texts.

    Words too rare to be significant individually are aggregated by stem. A stem then covers word
    forms seen at most once in the sample, weighted by the toxic rate of those seen exactly once.
    """
    word_counts, metrics = materialize_measured(
        _count_word_occurrences(sample),
        words=count("*"),
        rate=F.sum("toxic") / F.sum("uses"),
    )
    if (base_rate := metrics["rate"]) in (None, 0, 1):
        return frozenset()
    toxic = col("toxic")
    clean = expr("uses - toxic")
    precision = try_divide("toxic", "uses")
    log_likelihood_ratio = toxic * ln(precision / base_rate) + zeroifnull(
        clean * ln((1 - precision) / (1 - base_rate))
    )

    prefixes = array_distinct(array([left("word", lit(n)) for n in STEM_LENGTHS]))
    stemmed = word_counts.withColumn("stem", explode(prefixes))
    # Exclude each stem's most toxic word, or one insult would flag every word sharing its prefix.
    stems = stemmed.groupBy("stem").agg(
        expr("sum(uses) - max(struct(toxic, uses)).uses AS uses"),
        expr("sum(toxic) - max(toxic) AS toxic"),
        expr(
            "count_if(uses = 1 AND toxic = 1) / (count_if(uses = 1) + 1) AS rare_share"
        ),
    )
    is_predictive = (precision >= MIN_STEM_PRECISION) & (
        log_likelihood_ratio >= log(10 * metrics["words"])
    )
    stems = materialize(stems.where(is_predictive & (precision > base_rate)))

    is_insult = precision >= MIN_WORD_PRECISION
    insult_words = word_counts.where(
        is_insult & (log_likelihood_ratio >= log(metrics["words"]))
    )
    stem_matches = skew_join(
        stemmed.where("uses > 1"), stems.select("stem"), "stem"
    ).drop("stem")
    word_weights = insult_words.union(stem_matches).select(
        concat("word", lit(_WHOLE_WORD_SUFFIX)), is_insult.cast("double")
    )
    stem_weights = stems.select(
        "stem", greatest((col("rare_share") - base_rate) / (1 - base_rate), lit(0))
    )
    return frozenset(map(tuple, word_weights.union(stem_weights).collect()))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: tuple[float, ...]
) -> tuple[float, ...]:
    """Fit by damped Newton steps, L2-regularized toward ``prior`` to stabilize small samples."""
    coefficients = np.array(prior)
    for _ in range(50):
        probs = logistic(features @ coefficients)
        gradient = features.T @ (labels - probs) - (coefficients - prior)
        hessian = (features.T * probs * (1 - probs)) @ features + np.eye(
            len(coefficients)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1.0, np.abs(step).max())
    return tuple(coefficients.tolist())
