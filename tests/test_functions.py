"""Tests comparing column expressions with plain Python reference results."""

import re
from collections import Counter
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

from pyspark.sql.functions import col

from taskfolio.functions import dates
from taskfolio.functions.amounts import percentage
from taskfolio.functions.text import name_matches, columns_to_string_array
from taskfolio.operators.search import match_searches
from taskfolio.plans.derived import with_age
from tests.support import to_multiset, make_df, get_physical_plan


def test_completed_years_increments_on_anniversary(spark):
    cases = [
        (date(2000, 2, 28), date(2025, 2, 28), 25),
        (date(2000, 2, 29), date(2025, 2, 28), 24),
        (date(2000, 2, 29), date(2025, 3, 1), 25),
        (date(2000, 2, 29), date(2024, 2, 29), 24),
        (date(1, 1, 1), date(2025, 2, 28), 2024),
        (date(2025, 12, 1), date(2025, 2, 28), 0),
        (date(2026, 2, 28), date(2025, 2, 28), -1),
        (date(2027, 1, 1), date(2025, 2, 28), -1),
    ]
    df = make_df(spark, "born date, day date", cases)
    result_df = df.select("*", dates.completed_years(col("born"), col("day")))
    assert to_multiset(result_df) == Counter(cases)


def test_with_age_defaults_to_current_date_and_overwrites_existing_age(spark):
    people_df = spark.sql(
        "SELECT 99 AS age, add_months(current_date(), -126) AS birthday, 'x' AS job"
    )
    result_df = with_age(people_df)
    assert result_df.columns == ["birthday", "age", "job"]
    assert result_df.first().age == 10


def test_percentage_rounds_half_up_exactly(spark):
    pairs = [
        (part, total) for total in (1, 3, 32, 160, 4000) for part in range(total + 1)
    ]
    df = make_df(spark, "part long, whole long", [*pairs, (0, 0)])
    expected = [
        (
            part,
            total,
            (Decimal(100 * part) / total).quantize(Decimal("0.01"), ROUND_HALF_UP),
        )
        for part, total in pairs
    ]
    result_df = df.select("*", percentage(col("part"), col("whole")))
    assert to_multiset(result_df) == Counter([*expected, (0, 0, None)])


def test_timestamp_in_session_time_zone_dst_gap_is_not_shifted(spark):
    timestamps = (
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 3, 30, 0, 900_000),
    )
    df = make_df(spark, "a timestamp_ntz, b timestamp_ntz", [timestamps])
    seconds, formatted = df.select(
        dates.whole_seconds(col("a"), col("b")), columns_to_string_array(df.schema)
    ).first()
    assert seconds == 3600
    assert formatted == ["2024-03-10 02:30:00.000000", "2024-03-10 03:30:00.900000"]


def _matches(name, term):
    wildcards = {"%": ".*", "_": "."}
    tokens = re.findall(r"\\.|.", f"%{term}%".lower(), re.DOTALL)
    pattern = "".join(wildcards.get(token) or re.escape(token[-1]) for token in tokens)
    return bool(re.fullmatch(pattern, name.lower(), re.DOTALL))


NAMES = ["", "a", "aÉ", "é%a", "a_\\é𠮷", "𠮷a\nÉa", "aaaa", "%%", "a\\"]
ARGUMENTS = [
    "".join(chars) for n in range(5) for chars in product("aÉ𠮷%_\\", repeat=n)
]


def test_name_search_follows_ilike_semantics(spark):
    pairs = list(product(NAMES, ARGUMENTS))
    df = make_df(spark, "name string, argument string", pairs)
    matches_df = df.where(name_matches(col("name"), col("argument")))
    assert to_multiset(matches_df) == Counter(pair for pair in pairs if _matches(*pair))


def test_batch_search_returns_each_match_once_without_cross_join(spark):
    ids = ["a", "%", "É", *(f"X{n}" for n in range(len(NAMES) - 3))]
    subjects_df = make_df(
        spark, "subject_id string, subject_name string", zip(ids, NAMES)
    )
    terms = [*ARGUMENTS, None]
    searches_df = make_df(
        spark, "wanted_id string, wanted_name string", zip(terms, terms)
    )
    matches_df = match_searches(subjects_df, searches_df)
    assert to_multiset(matches_df, "subject_id", "wanted_id") == Counter(
        (key, term)
        for (key, name), term in product(zip(ids, NAMES), ARGUMENTS)
        if key == term or _matches(name, term)
    )
    assert "NestedLoop" not in get_physical_plan(matches_df)
