"""Streaming ingestion of insert requests and person updates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_date, isnotnull, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from taskfolio.plans.derived import age_on, union_people
from taskfolio.plans.people import PERSON_KEY
from taskfolio.quality.offered import bind_to_schema
from taskfolio.quality.rows import ROUTES, route_rows
from taskfolio.sources.portfolio import Portfolio
from taskfolio.sources.scratch import materialize
from taskfolio.sources.table_folder import PendingVersion, TableFolder
from taskfolio.streaming.sink import publish_stream

AGES = "ages"


def route_offered_rows(
    offered: DataFrame,
    portfolio: Portfolio,
    target: TableFolder,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each incoming row, with its literals and validation errors, to its route's table.

    The routes are ``ready``, ``waiting``, ``duplicate`` and ``rejected``; see ``route_rows``.
    """

    def apply_batch(batch: DataFrame, version: PendingVersion) -> None:
        routed = route_rows(
            materialize(bind_to_schema(batch).drop("values")), portfolio
        )
        for route in ROUTES:
            version.append(route, routed.where(col("route") == route))

    return publish_stream("routes", offered, target, apply_batch, interval)


def maintain_ages(
    changes: DataFrame,
    portfolio: Portfolio,
    target: TableFolder,
    interval: str | None = None,
    loaded_on: date | None = None,
) -> StreamingQuery:
    """Maintain each person's birthday and age as of ``age_date`` in ``AGES``.

    ``age_date`` is the date of the latest birthday update, or else ``loaded_on`` (default: today).
    """
    age = age_on(col("age_date"))
    if AGES not in target:
        with target.new_version() as version:
            load_date = lit(loaded_on) if loaded_on else current_date()
            people = union_people(portfolio, "birthday").withColumn(
                "age_date", load_date
            )
            version.replace(AGES, people.withColumn("age", age))

    latest_birthdays = (
        changes.where(isnotnull("birthday"))
        .groupBy(PERSON_KEY)
        .agg(
            max_by("birthday", "seq").alias("birthday"),
            max_by("changed_at", "seq").cast("date").alias("age_date"),
        )
    )

    def apply_batch(batch: DataFrame, version: PendingVersion) -> None:
        matched = union_people(portfolio).join(materialize(batch), PERSON_KEY)
        version.upsert(AGES, matched.withColumn("age", age), PERSON_KEY)

    return publish_stream(AGES, latest_birthdays, target, apply_batch, interval)
