"""Detect license texts and notices in documents, in a single pass with no shuffle.

The templates' word trigrams are winnowed (Schleimer et al., 2003) into an inverted index. When a
document's trigrams match a template at similar offsets (document position minus template position),
a banded local alignment is run around those offsets. Matching ignores case, punctuation and line
breaks, and tolerates inserted, substituted and deleted words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from importlib.resources import files
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from taskfolio.llm.batches import RaggedArray, map_slices, prepare_session
from taskfolio.llm.documents import valid_utf8_text
from taskfolio.llm.words import encode_words, hash_words

NGRAM_SIZE = 3
WINNOW_WINDOW = 4
"""Winnowing window size, in trigrams. Short templates use a smaller window."""

MIN_COVERAGE = 0.6
ALIGNMENT_BAND = 8
"""Maximum number of words an alignment may deviate from the offsets of its fingerprint hits."""

MAX_SHIFT = 40
"""Hits on a template whose offsets differ by more than this many words are separate occurrences."""

_MATCH, _MISMATCH, _GAP = 2, -1, -1
_WORD_PATTERN = re.compile(r"[^\W_]+")
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "coverage": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class Template:
    """One variant of a license text. A match must include every word in braces in ``text``."""

    license: str
    text: str


def parse_templates(content: str) -> list[Template]:
    """Parse templates from text with ``[license]`` headings and one paragraph per variant."""
    _, *sections = re.split(r"^\[(.+)\]$", content, flags=re.MULTILINE)
    return [
        Template(name, paragraph)
        for name, body in zip(sections[::2], sections[1::2])
        for paragraph in body.strip().split("\n\n")
    ]


def load_common_templates() -> list[Template]:
    """Load the bundled templates for widely used software and content licenses."""
    return parse_templates(
        (files(__package__) / "license_templates.txt").read_text("utf-8")
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``(doc_id, matches)`` with the licenses found in each document.

    ``matches`` is an array of ``(license, start, end, coverage)`` sorted by start. Positions are
    zero-based code point offsets, end exclusive. ``coverage`` is the fraction of the template's
    words matched in order. Overlaps resolve to the best alignment, with ties going to the earlier
    template. Every input row produces one output row, including duplicate rows and null ids. A
    null or empty text has no matches.
    """
    prepare_session(docs.sparkSession)
    index = _FingerprintIndex(
        load_common_templates() if templates is None else templates, min_coverage
    )
    return_type = (
        "array<struct<license: string, start: long, end: long, coverage: double>>"
    )
    return docs.select(
        "doc_id",
        map_slices(index.search, valid_utf8_text(), return_type).alias("matches"),
    )


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct indices of each window's minimum hash, taking the rightmost on ties."""
    windows = np.lib.stride_tricks.sliding_window_view(hashes, window_size)
    return np.unique(
        np.arange(len(windows)) + window_size - 1 - windows[:, ::-1].argmin(axis=1)
    )


def align(
    template: Sequence[int], words: np.ndarray, min_offset: int, max_offset: int
) -> tuple[int, list[tuple[int, int]]]:
    """Find the best local alignment using banded Smith-Waterman.

    ``template[i]`` may align with ``words[j]`` only if ``min_offset <= j - i <= max_offset``.
    Returns the score and the ``(i, j)`` index pairs of the matching words.
    """
    band_width = max_offset - min_offset + 1
    start = max(min_offset, 0)
    band_words = dict(
        enumerate(words[start : len(template) + max_offset].tolist(), start)
    )
    # scores[i + 1][k] is the best score ending at template[i] and words[i + min_offset + k].
    scores = [[0] * (band_width + 1)]
    for i, word in enumerate(template):
        prev_row, row = scores[-1], [0] * (band_width + 1)
        for k in range(band_width):
            pair_score = (
                _MATCH if band_words.get(i + min_offset + k) == word else _MISMATCH
            )
            row[k] = max(
                0, prev_row[k] + pair_score, prev_row[k + 1] + _GAP, row[k - 1] + _GAP
            )
        scores.append(row)

    best_score = max(map(max, scores))
    i = next(i for i, row in enumerate(scores) if best_score in row)
    k, pairs = scores[i].index(best_score), []
    while scores[i][k]:
        if band_words.get(i - 1 + min_offset + k) == template[i - 1]:
            i -= 1
            pairs.append((i, i + min_offset + k))
        elif scores[i][k] == scores[i - 1][k] + _MISMATCH:
            i -= 1
        elif scores[i][k] == scores[i][k - 1] + _GAP:
            k -= 1
        else:
            i, k = i - 1, k + 1
    return best_score, pairs[::-1]


def _tokenize_and_hash(pieces: list[str]) -> list[bytes]:
    return [
        hash_words(map(str.lower, _WORD_PATTERN.findall(piece))) for piece in pieces
    ]


class _Match(NamedTuple):
    score: int
    template: int
    first_word: int
    last_word: int
    coverage: float


class _FingerprintIndex:
    """Inverted index from each fingerprint to the templates and positions where it occurs."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        self._min_coverage = min_coverage
        self._licenses = [template.license for template in templates]
        self._words, self._required = [], []
        self._postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for template_id, template in enumerate(templates):
            words = np.frombuffer(*_tokenize_and_hash([template.text]), np.uint64)
            self._words.append(words.tolist())
            self._required.append(self._places_in_braces(template.text))
            ngrams = (
                RaggedArray.of_lengths(words, [len(words)]).grams(NGRAM_SIZE).values
            )
            for position in winnow(
                ngrams, min(WINNOW_WINDOW, 1 + len(ngrams) // 16)
            ).tolist():
                self._postings[int(ngrams[position])].append((template_id, position))
        self._fingerprints = pa.array(list(self._postings), pa.uint64())

    @staticmethod
    def _places_in_braces(text: str) -> set[int]:
        starts = [word.start() for word in _WORD_PATTERN.finditer(text)]
        return {
            i
            for i, start in enumerate(starts)
            if text.rfind("{", 0, start) > text.rfind("}", 0, start)
        }

    def search(self, texts: pa.Array) -> pa.Array:
        words = encode_words(texts, _tokenize_and_hash, np.uint64)
        ngrams = words.grams(NGRAM_SIZE)
        hits = np.flatnonzero(pc.is_in(ngrams.values, self._fingerprints))
        hit_rows = np.searchsorted(ngrams.offsets, hits, side="right") - 1
        offsets_by_row: dict[int, dict[int, set[int]]] = defaultdict(
            lambda: defaultdict(set)
        )
        positions = hits - ngrams.offsets[hit_rows]
        for row, position, ngram in zip(
            hit_rows.tolist(), positions.tolist(), ngrams.values[hits].tolist()
        ):
            for template_id, template_position in self._postings[ngram]:
                offsets_by_row[row][template_id].add(position - template_position)

        results: list[list[dict]] = [[] for _ in range(len(texts))]
        for row, candidates in offsets_by_row.items():
            if matches := self._best_matches(words.row(row), candidates):
                results[row] = self._spans(texts[row].as_py(), matches)
        return pa.array(results, _MATCHES_TYPE)

    def _best_matches(
        self, words: np.ndarray, candidates: dict[int, set[int]]
    ) -> list[_Match]:
        matches = [
            match
            for template_id, offsets in candidates.items()
            for min_offset, max_offset in self._occurrences(
                template_id, sorted(offsets)
            )
            if (match := self._match(template_id, words, min_offset, max_offset))
        ]
        covered_mask = np.zeros(len(words), bool)
        selected = []
        for match in sorted(
            matches, key=lambda match: (-match.score, -match.coverage, match)
        ):
            span_mask = covered_mask[match.first_word : match.last_word + 1]
            if not span_mask.any():
                span_mask[:] = True
                selected.append(match)
        return sorted(selected, key=lambda match: match.first_word)

    def _occurrences(
        self, template_id: int, offsets: list[int]
    ) -> Iterator[tuple[int, int]]:
        """Group sorted offsets into alignment bands too narrow to span two template occurrences."""
        third_of_length = len(self._words[template_id]) // 3
        max_spread = min(MAX_SHIFT, third_of_length)
        margin = min(ALIGNMENT_BAND, third_of_length)
        min_offset = offsets[0]
        for offset, next_offset in zip(offsets, [*offsets[1:], None]):
            if next_offset is None or next_offset - min_offset > max_spread:
                yield min_offset - margin, offset + margin
                min_offset = next_offset

    def _match(
        self, template_id: int, words: np.ndarray, min_offset: int, max_offset: int
    ) -> _Match | None:
        template_words = self._words[template_id]
        required = self._required[template_id]
        band_words = set(
            words[max(min_offset, 0) : len(template_words) + max_offset].tolist()
        )
        candidate_positions = {
            i for i, word in enumerate(template_words) if word in band_words
        }
        if not self._suffices(candidate_positions, required, len(template_words)):
            return None
        score, pairs = align(template_words, words, min_offset, max_offset)
        if not self._suffices({i for i, _ in pairs}, required, len(template_words)):
            return None
        return _Match(
            score,
            template_id,
            pairs[0][1],
            pairs[-1][1],
            len(pairs) / len(template_words),
        )

    def _suffices(self, positions: set[int], required: set[int], length: int) -> bool:
        return required <= positions and len(positions) >= max(
            1, self._min_coverage * length
        )

    def _spans(self, text: str, matches: list[_Match]) -> list[dict]:
        words = list(islice(_WORD_PATTERN.finditer(text), matches[-1].last_word + 1))
        return [
            {
                "license": self._licenses[match.template],
                "start": words[match.first_word].start(),
                "end": words[match.last_word].end(),
                "coverage": match.coverage,
            }
            for match in matches
        ]
