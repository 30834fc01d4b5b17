"""Tests for license scanning. The notices here are synthetic test data and grant no license."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from taskfolio.llm import queries
from taskfolio.llm.licenses import (
    Template,
    align,
    load_common_templates,
    scan_licenses,
    winnow,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    read_texts,
)

WORDS = st.lists(st.integers(0, 3), min_size=1, max_size=12)


def strip_template_braces(template):
    return re.sub("[{}]", "", template.text)


def find_license_matches(spark, texts, **options):
    matches_by_id = dict(
        scan_licenses(documents(spark, enumerate(texts)), **options).collect()
    )
    return [matches_by_id[doc_id] for doc_id in range(len(texts))]


@settings(database=None, deadline=None)
@given(template=WORDS, words=WORDS)
def test_wide_band_matches_full_local_alignment(template, words):
    score_matrix = np.zeros((len(template) + 1, len(words) + 1), int)
    for i, j in np.ndindex(len(template), len(words)):
        diagonal_score = score_matrix[i, j] + (2 if template[i] == words[j] else -1)
        score_matrix[i + 1, j + 1] = max(
            0, diagonal_score, score_matrix[i, j + 1] - 1, score_matrix[i + 1, j] - 1
        )
    score, pairs = align(template, np.array(words), -len(template), len(words))
    assert score == score_matrix.max() <= 2 * len(pairs)
    assert all(template[i] == words[j] for i, j in pairs)


def test_winnowing_selects_fingerprint_in_every_window():
    positions = winnow(np.random.default_rng(1).integers(50, size=1000), 4)
    assert np.diff([-1, *positions, 1000]).max() <= 4 and len(positions) < 500


def test_detects_every_template_with_correct_license_and_span(spark):
    templates = load_common_templates()
    texts = [
        f"🙂 {generate_text(30, 1)}\n{strip_template_braces(template)}\n{generate_text(30, 2)}"
        for template in templates
    ]
    for template, text, (match,) in zip(
        templates, texts, find_license_matches(spark, texts)
    ):
        assert (match.license, match.coverage) == (template.license, 1.0)
        assert text[match.start : match.end] == strip_template_braces(template).rstrip(
            "./"
        )


def test_reports_coverage_for_modified_and_partial_licenses(spark):
    words = strip_template_braces(load_common_templates()[0]).split()
    commented, with_replacements, with_insertion, long_prefix, short_prefix = (
        find_license_matches(
            spark,
            [
                "\n * ".join(words).upper(),
                replace_random_words(" ".join(words), 16, seed=1),
                " ".join([*words[:80], generate_text(25, 1), *words[80:]]),
                " ".join(words[:120]),
                " ".join(words[:40]),
            ],
        )
    )
    assert [match.coverage for match in commented + with_insertion] == [1.0, 1.0]
    assert [
        match.coverage for match in with_replacements + long_prefix
    ] == pytest.approx([0.9, 0.74], abs=0.02)
    assert short_prefix == []


def test_notice_requires_keywords_and_can_match_repeatedly(spark):
    notice = "Released under the MIT License. "
    texts = ["Released under the Foo License.", notice * 3 + "All rights reserved."]
    unknown_license_matches, repeated_matches = find_license_matches(spark, texts)
    assert unknown_license_matches == []
    assert [match.start for match in repeated_matches] == [
        n * len(notice) for n in range(4)
    ]


def test_supports_custom_templates(spark):
    templates = [Template("House", "For use within the {club} only, never for sale.")]
    texts = [
        "x for use within the club only - not for sale",
        "Released under the MIT License.",
    ]
    assert find_license_matches(spark, texts, templates=templates) == [
        [("House", 2, 45, 8 / 9)],
        [],
    ]


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    assert [row.matches for row in scan_licenses(docs_df).collect()] == [[]] * len(
        EDGE_CASE_ROWS
    )
    assert scan_licenses(docs_df.limit(0)).isEmpty()
    long_text = generate_text(100_000, 1) + " All rights reserved"
    assert find_license_matches(spark, [long_text])[0][0].end == len(long_text)


def test_query_counts_license_notices_per_document(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    expected = {
        doc_id: len(re.findall(r"(?:icensed|Released) under|rights reserved", text))
        for doc_id, text in read_texts(corpus_dir).items()
    }
    match_counts_df = queries.license_matches(spark, str(corpus_dir)).select(
        "doc_id", "n_matches"
    )
    assert any(expected.values()) and dict(match_counts_df.collect()) == expected
