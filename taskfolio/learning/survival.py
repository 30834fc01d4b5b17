"""Kaplan-Meier curves on a fixed grid, usable as column expressions."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, from_json, greatest, least, lit

GRID_START = -8.0
GRID_STEP = 0.05
GRID_POINTS = 401
GRID = GRID_START + GRID_STEP * np.arange(GRID_POINTS)
"""Grid points in log days, covering durations from seconds to centuries."""


def _grid_position(x: Column) -> Column:
    return least(
        greatest((x - GRID_START) / GRID_STEP, lit(0.0)), lit(GRID_POINTS - 1.001)
    )


@dataclass(frozen=True)
class Curve:
    """A function sampled on ``GRID``, linearly interpolated between points and clamped outside it."""

    values: np.ndarray

    def at(self, x: Column) -> Column:
        lookup = from_json(lit(json.dumps(self.values.tolist())), "array<double>")
        position = _grid_position(x)
        index = position.cast("int")
        return lookup[index] + (position - index) * (lookup[index + 1] - lookup[index])


def fit_survival_curves(
    df: DataFrame, ended: Column, **durations: Column
) -> dict[str, Curve]:
    """Fit a Kaplan-Meier survival curve on ``GRID`` for each named duration column.

    Rows that have not ``ended`` are right-censored at their current duration. Spark aggregates the
    rows to two counts per grid cell, and only those counts are collected to the driver.
    """
    binned = df.select(
        ended.alias("ended"),
        *[
            _grid_position(col).cast("int").alias(name)
            for name, col in durations.items()
        ],
    )
    counts = (
        binned.unpivot("ended", list(durations), "measure", "cell")
        .groupBy("measure", "cell")
        .agg(count("*"), count_if("ended"))
    )
    exit_counts = {name: np.zeros(GRID_POINTS - 1) for name in durations}
    event_counts = {name: np.zeros(GRID_POINTS - 1) for name in durations}
    for name, cell, num_exits, num_events in counts.collect():
        exit_counts[name][cell], event_counts[name][cell] = num_exits, num_events
    return {
        name: _kaplan_meier(exit_counts[name], event_counts[name]) for name in durations
    }


def _kaplan_meier(exit_counts: np.ndarray, event_counts: np.ndarray) -> Curve:
    at_risk = np.cumsum(exit_counts[::-1])[::-1]
    return Curve(
        np.concatenate([[1.0], np.cumprod(1 - event_counts / np.maximum(at_risk, 1))])
    )
