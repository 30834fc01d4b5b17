"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table outlives any executor, so it is how long plans are cut and how a result that is
needed twice is computed once. Unlike a cached or checkpointed DataFrame it also has a true size,
which lets Spark decide safely whether to broadcast it.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from taskfolio.operators.parallel import run_concurrently
from taskfolio.sources.files import HadoopFileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_init_lock = threading.Lock()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under the scratch root."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def _get_scratch_root(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
        )
    with _init_lock:
        return f"file://{_get_local_temp_dir().name}"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="taskfolio-", ignore_cleanup_errors=True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to a dedicated folder and delete it on exit.

    Use this when the block writes its results before exiting. Tables materialized outside a
    scope are retained, because DataFrames that depend on them may be evaluated at any later time.
    """
    folder = new_scratch_path(spark, "scratch")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        HadoopFileSystem(spark, folder).remove_tree(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and return a DataFrame that reads them back."""
    spark = rows.sparkSession
    path = f"{_scope.get() or _get_scratch_root(spark)}/step-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, materialize, dfs)


def materialize_measured(
    rows: DataFrame, /, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and collect aggregate metrics during the write, without an extra job."""
    observation = Observation()
    metric_exprs = [measure.alias(name) for name, measure in measures.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get
