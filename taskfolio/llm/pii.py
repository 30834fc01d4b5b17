"""Detect and mask PII using only built-in functions, in a single pass with no shuffle.

For each PII type, a regular expression finds candidate spans, a validator such as a checksum
confirms them, and context words raise or lower their scores. Positions are zero-based code point
offsets, end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    flatten,
    forall,
    format_string,
    get,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from taskfolio.llm.documents import text_or_empty

CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.3
CONTEXT_PENALTY = 0.2
MIN_SCORE = 0.5

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"
_SCAN_BLOCK_SIZE = 256


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one format of a PII type.

    ``trigger`` is a cheap prefilter regex that must match any text containing ``pattern``. Context
    words in ``hints`` add ``CONTEXT_BONUS`` to ``score``, and those in ``doubts`` subtract
    ``CONTEXT_PENALTY``.
    """

    kind: str
    trigger: str
    pattern: str
    score: float
    is_valid: Callable[[Column], Column] = isnotnull
    hints: Sequence[str] = ()
    doubts: Sequence[str] = ()


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    reversed_digits = split(reverse(digits), "")
    return aggregate(transform(reversed_digits, weight_digit), lit(0), add) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Check whether an uppercase alphanumeric IBAN has valid ISO 7064 check digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = regexp_replace(replace(iban, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    def is_valid(match: Column) -> Column:
        return length(_extract_digits(match)).between(
            min_digits, max_digits
        ) & passes_luhn(_extract_digits(match))

    return is_valid


def _has_valid_octets(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _has_valid_phone_length(match: Column) -> Column:
    return length(_extract_digits(match)).between(8, 15)


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


# Context words in English, German, French and Spanish.
_CARD_WORDS = (
    "card credit debit visa mastercard amex karte kreditkarte carte tarjeta".split()
)
_PHONE_WORDS = (
    "phone tel call mobile fax telefon handy téléphone teléfono móvil".split()
)
_SERIAL_WORDS = "order invoice serial tracking isbn sku".split()

# The possessive quantifiers and lookbehinds do not change what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
DISTINCTIVE_RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        hints="email mail contact kontakt courriel correo".split(),
    ),
    Recognizer(
        "ip",
        r"\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        0.7,
        _has_valid_octets,
        hints="ip host server client login".split(),
        doubts="version release build section".split(),
    ),
    Recognizer(
        "card",
        "[0-9]",
        r"[0-9](?:[ -]?[0-9])++",
        0.7,
        _make_card_validator(16, 19),
        _CARD_WORDS,
        _SERIAL_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        _has_valid_phone_length,
        _PHONE_WORDS,
    ),
)
"""High-confidence formats that reach ``MIN_SCORE`` regardless of context."""

SUPPLEMENTARY_RECOGNIZERS = (
    Recognizer(
        "card",
        "[0-9]",
        r"[0-9](?:[ -]?[0-9])++",
        0.3,
        _make_card_validator(13, 15),
        _CARD_WORDS,
        _SERIAL_WORDS,
    ),
    Recognizer(
        "phone",
        "[0-9]",
        r"(?=[(0-9])(?<![\w+(.-])(?<![0-9)] )"
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        0.3,
        hints=_PHONE_WORDS,
        doubts=_SERIAL_WORDS,
    ),
    Recognizer(
        "iban",
        "[0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        0.7,
        passes_mod_97,
        hints="iban account bank konto compte cuenta".split(),
    ),
    Recognizer(
        "ssn",
        "-[0-9]",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.3,
        _is_valid_ssn,
        hints=["ssn", "social security"],
        doubts=_SERIAL_WORDS,
    ),
)
"""IBANs, plus ambiguous number formats that need a context word to reach ``MIN_SCORE``."""

RECOGNIZERS = DISTINCTIVE_RECOGNIZERS + SUPPLEMENTARY_RECOGNIZERS


def find_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of ``(kind, start, end, score)`` spans, ordered by recognizer, then start.

    Each recognizer finds its leftmost non-overlapping matches and drops invalid ones without
    checking their substrings. Spans from different recognizers may overlap. Null text has no spans.
    """
    spans = concat(
        *[_find_recognizer_spans(text, recognizer) for recognizer in recognizers]
    )
    return F.filter(spans, lambda span: span["score"] >= min_score)


def detect_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return ``(doc_id, distinctive, supplementary)`` with the spans from each recognizer set.

    Every input row produces one output row, including duplicate rows and null ids. Null and empty
    texts have no spans. Runtime is linear in text length, regardless of the number of spans.
    """
    return docs.select(
        "doc_id",
        find_spans(text_or_empty(), DISTINCTIVE_RECOGNIZERS, min_score).alias(
            "distinctive"
        ),
        find_spans(text_or_empty(), SUPPLEMENTARY_RECOGNIZERS, min_score).alias(
            "supplementary"
        ),
    )


def mask_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its type, such as ``[EMAIL]``.

    Overlapping spans are merged and labeled with the type of the first. All rows and other columns
    are preserved. Null texts and texts without PII are unchanged.
    """
    text = col("text")
    masked = _let(
        find_spans(text, RECOGNIZERS, min_score), lambda spans: _mask_spans(text, spans)
    )
    return docs.withColumn("text", masked)


def _find_recognizer_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return the validated, scored spans for one recognizer.

    Spark returns regex matches without positions, so offsets are computed from the cumulative
    lengths of the matches and the gaps between them.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            before = right(gaps[i], lit(CONTEXT_CHARACTERS))
            after = left(gaps[i + 1], lit(CONTEXT_CHARACTERS))
            score = _score_match(recognizer, concat_ws(" ", before, after))
            span = struct(lit(recognizer.kind), end - length(matches[i]), end, score)
            return when(recognizer.is_valid(matches[i]), span)

        lengths = transform(matches, lambda match, i: length(gaps[i]) + length(match))
        return F.filter(
            transform(_prefix_scan(lengths, add), build_span),
            lambda span: span.isNotNull(),
        )

    def matches_to_spans(matches: Column) -> Column:
        spans = _let(
            split(text, recognizer.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, spans)

    matches = regexp_extract_all(text, lit(recognizer.pattern), 0)
    spans = when(text.rlike(recognizer.trigger), _let(matches, matches_to_spans)).cast(
        _SPANS_TYPE
    )
    return coalesce(spans, array().cast(_SPANS_TYPE))


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    score = lit(recognizer.score)
    for words, adjustment in (
        (recognizer.hints, CONTEXT_BONUS),
        (recognizer.doubts, -CONTEXT_PENALTY),
    ):
        if words:
            has_context_word = context.rlike(
                rf"(?iU)\b(?:{'|'.join(map(re.escape, words))})\b"
            )
            score += when(has_context_word, adjustment).otherwise(0.0)
    return F.round(least(score, lit(1.0)), 2)


def _mask_spans(text: Column, spans: Column) -> Column:
    def build_masked_text(
        sorted_spans: Column, max_ends: Column, characters: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            label = format_string("[%s]", upper(span["kind"]))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), label),
            )

        suffix = slice_text(element_at(max_ends, -1), size(characters))
        return concat_ws("", transform(sorted_spans, build_segment), suffix)

    def mask_sorted_spans(sorted_spans: Column) -> Column:
        max_ends = _prefix_scan(sorted_spans["end"], greatest).alias("reached")
        bindings = struct(max_ends, split(text, "").alias("characters"))
        return _let(
            bindings,
            lambda bound: build_masked_text(
                sorted_spans, bound["reached"], bound["characters"]
            ),
        )

    spans_by_start = array_sort(spans, lambda a, b: a["start"] - b["start"])
    return when(size(spans) > 0, _let(spans_by_start, mask_sorted_spans)).otherwise(
        text
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` uses it."""
    return transform(array(value), body)[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan (running sum or maximum) of non-negative integers.

    Appending to an array copies it, so the scan runs in blocks, each seeded with the aggregate of
    the preceding blocks.
    """

    def scan(numbers: Column, initial: Column) -> Column:
        def accumulate(acc: Column, number: Column) -> Column:
            return concat(acc, array(combine(element_at(acc, -1), number)))

        return aggregate(numbers, array(initial), accumulate)

    def split_into_blocks(numbers: Column) -> Column:
        block_starts = sequence(lit(1), size(numbers), lit(_SCAN_BLOCK_SIZE))
        return transform(
            block_starts, lambda start: F.slice(numbers, start, _SCAN_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(blocks, lambda block: element_at(scan(block, lit(0)), -1))
        scans = zip_with(
            blocks,
            F.slice(scan(totals, lit(0)), 1, size(blocks)),
            lambda block, initial: F.slice(scan(block, initial), 2, _SCAN_BLOCK_SIZE),
        )
        return flatten(scans)

    return _let(_let(values, split_into_blocks), scan_blocks)
