"""Registry of built-in queries. Each takes a session and an export path and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from taskfolio.jobs import queries as jobs
from taskfolio.learning import queries as learning
from taskfolio.plans import queries as plans
from taskfolio.quality import queries as quality
from taskfolio.reports import queries as reports
from taskfolio.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (reports, jobs, quality, plans, streaming, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
