"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256

import pytest

from taskfolio.llm import queries
from taskfolio.llm.pii import detect_pii, mask_pii
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    read_texts,
)
from tests.support import to_multiset, get_physical_plan


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_luhn_valid(digits):
    return (
        sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda s: 16 <= len(extract_digits(s)) <= 19
        and is_luhn_valid(extract_digits(s)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}

MASKING_CASES = {
    "Write to jo.81@mail.example.com.": "Write to [EMAIL].",
    "🙂 é 192.0.2.1, 192.0.2.256": "🙂 é [IP], 192.0.2.256",
    "4111 1111 1111 1111 or 4111 1111 1111 1112": "[CARD] or 4111 1111 1111 1112",
    "Call +1 (424) 555-0169": "Call [PHONE]",
    "Phone: (424) 555-0169": "Phone: [PHONE]",
    "Item 424-555-0169": "Item 424-555-0169",
    "Amex 378282246310005": "Amex [CARD]",
    "Card order 378282246310005": "Card order 378282246310005",
    "DE89 3704 0044 0532 0130 00, GB82WEST12345698765432": "[IBAN], [IBAN]",
    "GB83WEST12345698765432": "GB83WEST12345698765432",
    "SSN 123-45-6789, not 666-45-6789": "SSN [SSN], not 666-45-6789",
    "root@192.0.2.1 twice": "[EMAIL] twice",
    "a@b.c+d@e.f": "[EMAIL][EMAIL]",
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_distinctive_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        *"..@@++-- ()_%a0é🙂\n",
        *"1 25 255 256 0007 b.c 1.2.3 4111 111111111111".split(),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(4000)]
    detections = detect_pii(documents(spark, enumerate(texts))).collect()
    assert {span.kind for row in detections for span in row.distinctive} == set(
        REFERENCE_PII_RULES
    )
    for row in detections:
        assert [span[:3] for span in row.distinctive] == find_reference_spans(
            texts[row.doc_id]
        )


def test_masking_uses_checksums_and_context(spark):
    masked_df = mask_pii(documents(spark, enumerate(MASKING_CASES)))
    assert dict(masked_df.collect()) == dict(enumerate(MASKING_CASES.values()))


def test_context_words_adjust_confidence_score(spark):
    texts = [
        f"{prefix} 192.0.2.1"
        for prefix in ("at", "server", "version", "server" + " " * 50)
    ]
    detections = (
        detect_pii(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.distinctive[0].score for row in detections] == [0.7, 1.0, 0.5, 0.7]


@pytest.mark.parametrize(
    "text, masked",
    [
        ("é a@b.c " * 20_000, "é [EMAIL] " * 20_000),
        ("1 " * 200_000, None),
        ("a" * 400_000 + " @", None),
        ("1" * 400_000 + ".1", None),
        ("a@b" + ".c" * 200_000, "[EMAIL]"),
    ],
    ids=["many spans", "many digits", "long word", "long number", "long domain"],
)
def test_handles_very_long_texts(spark, text, masked):
    assert mask_pii(documents(spark, [(1, text)])).first().text == (masked or text)


def test_edge_case_rows_without_pii_are_unchanged(spark):
    docs_df = make_edge_case_documents(spark)
    assert to_multiset(mask_pii(docs_df)) == to_multiset(docs_df)
    assert [row[1:] for row in detect_pii(docs_df).collect()] == [([], [])] * len(
        EDGE_CASE_ROWS
    )
    assert detect_pii(docs_df.limit(0)).isEmpty()


def test_query_returns_all_spans_without_python_udfs_or_shuffle(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    texts = read_texts(corpus_dir)
    pii_df = queries.personal_data(spark, str(corpus_dir))
    rows = pii_df.collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        ]
        assert list(row[1:]) == [
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ]
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(pii_df))
