"""Tests comparing sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from taskfolio.model import TABLES, TEXT
from taskfolio.plans import estimates, queries
from tests.support import to_multiset, connect_duckdb, write_export

TASK_COMPANY_JOIN_SQL = """tasks JOIN employees USING (employee_id) JOIN departments USING (department_id)
    JOIN companies USING (company_id)"""


@pytest.fixture(params=["generated", "awkward"])
def export(request, data_dir, awkward_export):
    return str(data_dir / "sf0.1") if request.param == "generated" else awkward_export


def _index_by_key(rows, key_length):
    return {row[:key_length]: row[key_length:] for row in rows}


def _is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, min(exact, 1))


def _assert_counts_exact_and_estimates_close(estimated, exact):
    assert estimated.keys() == exact.keys()
    for key, (count, *values) in estimated.items():
        assert count == exact[key][0]
        assert all(map(_is_close, values, exact[key][1:])), key


def test_company_reach(spark, export):
    exact = connect_duckdb(export).sql(
        f"""SELECT company_id, count(*), count(DISTINCT project_id), count(DISTINCT customer_id)
        FROM {TASK_COMPANY_JOIN_SQL} JOIN projects USING (project_id)
        LEFT JOIN requirements USING (requirement_id) GROUP BY ALL"""
    )
    estimated = to_multiset(queries.company_reach_approx(spark, export))
    _assert_counts_exact_and_estimates_close(
        _index_by_key(estimated, 1), _index_by_key(exact.fetchall(), 1)
    )


def test_active_staff(spark, export):
    exact = connect_duckdb(export).sql(
        """SELECT DISTINCT project_id, month, count(*) OVER same,
            count(DISTINCT employee_id) OVER same,
            count(DISTINCT employee_id) OVER (
                PARTITION BY project_id ORDER BY month RANGE INTERVAL 11 MONTH PRECEDING)
        FROM (SELECT *, date_trunc('month', accept_time)::DATE AS month FROM tasks)
        JOIN projects USING (project_id)
        WINDOW same AS (PARTITION BY project_id, month)"""
    )
    estimated = to_multiset(queries.active_staff_approx(spark, export))
    _assert_counts_exact_and_estimates_close(
        _index_by_key(estimated, 2), _index_by_key(exact.fetchall(), 2)
    )


def test_duration_quantiles_are_observed_values_within_rank_tolerance(spark, export):
    exact = connect_duckdb(export).sql(f"""SELECT company_id,
            list_sort(list((epoch_us(finish_time) - epoch_us(accept_time)) // 1000000))
        FROM {TASK_COMPANY_JOIN_SQL} WHERE finish_time >= accept_time GROUP BY ALL""")
    durations = dict(exact.fetchall())
    rows = queries.task_duration_quantiles_approx(spark, export).collect()
    assert {row[0]: row[1] for row in rows} == {
        key: len(values) for key, values in durations.items()
    }
    for company_id, count, *quantiles in rows:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(durations[company_id], value) + 1
            max_rank = bisect_right(durations[company_id], value)
            tolerance = 0.005 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def _assert_heavy_keys(estimated, exact, total):
    assert {
        key for key, count in exact.items() if count >= total / 1000
    } <= estimated.keys()
    for key, (estimate,) in estimated.items():
        assert exact[key] >= total / 2000
        assert abs(estimate - exact[key]) <= total / 2000


def _count_keys(tasks):
    return Counter(
        (name, value)
        for name in tasks.column_names
        for value in tasks[name].to_pylist()
    )


def test_heavy_hitters(spark, export):
    tasks = (
        connect_duckdb(export)
        .sql("SELECT project_id, employee_id FROM tasks")
        .to_arrow_table()
    )
    estimated = _index_by_key(to_multiset(queries.heavy_keys_approx(spark, export)), 2)
    _assert_heavy_keys(estimated, _count_keys(tasks), tasks.num_rows)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    tasks_df = spark.range(0, 300_000, numPartitions=3).selectExpr(
        "string(CASE WHEN id % 3 = 0 THEN -1 WHEN id % 600 = 1 THEN -2 ELSE id END) AS project_id",
        "string(CASE WHEN id < 300 THEN -1 WHEN id % 2100 = 0 THEN -2 ELSE id END) AS employee_id",
    )
    estimated = _index_by_key(to_multiset(estimates.find_heavy_hitters(tasks_df)), 2)
    assert len(estimated) == 3
    _assert_heavy_keys(estimated, _count_keys(tasks_df.toArrow()), 300_000)


def test_column_profile(spark, export):
    profile = _index_by_key(
        to_multiset(queries.column_profile_approx(spark, export)), 2
    )
    connection = connect_duckdb(export)
    assert len(profile) == 47
    for (table, column), (*exact_stats, estimate) in profile.items():
        is_text = TABLES[table].export_schema[column].dataType == TEXT
        max_length_sql = f"max(length({column}))" if is_text else "NULL"
        [(*expected, distinct_count)] = connection.sql(
            f"""SELECT count(*), count(*) - count({column}), {max_length_sql}, count(DISTINCT {column})
            FROM {table}"""
        ).fetchall()
        assert exact_stats == expected
        assert _is_close(estimate, distinct_count), column


def test_empty_tables_are_profiled_and_have_no_heavy_hitters(spark, tmp_path):
    export = write_export(tmp_path, {})
    profile = _index_by_key(
        to_multiset(queries.column_profile_approx(spark, export)), 2
    )
    assert list(profile.values()) == [(0, 0, None, 0)] * 47
    assert queries.heavy_keys_approx(spark, export).isEmpty()
