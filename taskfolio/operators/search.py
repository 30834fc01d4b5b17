"""Batch search by id or name using equi-joins.

Comparing every search with every name would require a cross join. Instead, each search is indexed
by one n-gram that any match must contain, each subject name is exploded into its n-grams, and the
n-gram is used as the join key. There are no false negatives, and either side may be of any size.

N-grams have width 3, 1 or 0. The shorter ones handle patterns without three consecutive literal
characters. Subject n-grams are generated only for the widths that the searches use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    when,
)

from taskfolio.functions.text import build_like_pattern
from taskfolio.operators.joins import skew_join

_LITERAL_RUN_PATTERN = r"(?s)(?:\\.|[^%_\\])++"
_TERM_KEY = ["_text", "_width"]


def match_ids(subjects: DataFrame, searches: DataFrame) -> DataFrame:
    """Join subjects to searches on ``wanted_id``; the id-only variant of ``match_searches``."""
    return subjects.join(searches, col("subject_id") == col("wanted_id"))


def match_searches(subjects: DataFrame, searches: DataFrame) -> DataFrame:
    """Return one row per matching (subject, search) pair, with the columns of both.

    ``subjects`` has ``subject_id`` and ``subject_name``. ``searches`` has ``wanted_id``, matched
    exactly, and ``wanted_name``, matched with ``name_matches`` semantics; either may be null.
    """
    search_terms = _extract_pattern_terms(searches.where("wanted_name IS NOT NULL"))
    widths = search_terms.agg(collect_set("_width")).scalar()
    # Avoid duplicates: skip pairs that match by id, and keep only the n-gram's first occurrence.
    # LIKE compiles its pattern for every row, so use it only for patterns with inner wildcards.
    name_hits = skew_join(
        _extract_name_ngrams(subjects, widths), search_terms, _TERM_KEY
    ).where(
        """(subject_id = wanted_id) IS NOT TRUE
        AND contains(_name, _literal)
        AND (_pattern = '%' || _literal || '%' OR _name LIKE _pattern)
        AND (_literal = '' OR instr(_name, _text) = _start)"""
    )
    id_hits = match_ids(subjects, searches)
    return id_hits.union(name_hits.select(id_hits.columns))


def _extract_pattern_terms(searches: DataFrame) -> DataFrame:
    patterns = searches.withColumn("_pattern", build_like_pattern(col("wanted_name")))
    width = "if(length(_literal) >= 3, 3, least(length(_literal), 1))"
    return patterns.withColumn(
        "_literal", _longest_literal(col("_pattern"))
    ).selectExpr("*", f"stack(1, {width}, left(_literal, {width})) AS (_width, _text)")


def _longest_literal(pattern: Column) -> Column:
    """Return the pattern's longest wildcard-free substring, unescaped; empty if there is none."""
    return aggregate(
        regexp_extract_all(pattern, lit(_LITERAL_RUN_PATTERN), 0),
        lit(""),
        lambda acc, x: when(length(x) > length(acc), x).otherwise(acc),
        lambda longest: regexp_replace(longest, r"(?s)\\(.)", "$1"),
    )


def _extract_name_ngrams(subjects: DataFrame, widths: Column) -> DataFrame:
    """Explode each name into n-grams of the given widths, emitting the empty n-gram only once."""
    ngram_count = "if(_width = 0, 1, greatest(length(_name) - _width + 1, 1))"
    # Exploding a single-element array stops the optimizer from re-evaluating lower() per n-gram.
    return (
        subjects.withColumn("_widths", widths)
        .selectExpr("*", "explode(array(lower(subject_name))) AS _name")
        .selectExpr("*", "explode(_widths) AS _width")
        .selectExpr("*", f"explode(sequence(1, {ngram_count})) AS _start")
        .selectExpr("*", "substr(_name, _start, _width) AS _text")
    )
