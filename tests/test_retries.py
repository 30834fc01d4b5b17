"""Tests that Spark task retries neither lose nor duplicate written rows or metrics."""

from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, udf

from taskfolio.quality.offered import stage_batch
from taskfolio.sources.scratch import materialize_measured
from tests.failures import fail_first_attempt


def test_fail_first_attempt_forces_task_retry(spark):
    attempt_udf = udf(lambda _: TaskContext.get().attemptNumber(), "int")
    attempts_df = fail_first_attempt(spark.range(4, numPartitions=2)).select(
        attempt_udf("id")
    )
    assert [attempt for (attempt,) in attempts_df.collect()] == [1, 1, 1, 1]


def test_metrics_count_retried_task_once(spark):
    df = fail_first_attempt(spark.range(50_000, numPartitions=2))
    materialized_df, metrics = materialize_measured(
        df, rows=count("*"), total=F.sum("id")
    )
    assert metrics == {"rows": 50_000, "total": sum(range(50_000))}
    assert materialized_df.count() == 50_000


def test_version_contains_each_staged_row_exactly_once(spark, folder):
    staged_df = stage_batch(
        fail_first_attempt(spark.range(30_000, numPartitions=2)), "tasks", 1, 0
    )
    with folder.new_version() as version:
        version.append("offered", fail_first_attempt(staged_df))
    counts_df = folder.read("offered").agg(
        count("*"), count_distinct("row_id"), count_distinct("literals")
    )
    assert tuple(counts_df.first()) == (30_000, 30_000, 30_000)
