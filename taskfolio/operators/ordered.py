"""Window functions over ordered groups that may be too large for a single task.

A standard window sorts each group in one task. This module range-partitions large groups into
slices at sampled boundaries. Windows are evaluated per slice, then combined with the other slices'
totals or first or last rows from a small summary table. Sampling only determines the boundaries:
every row is processed and the results are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    named_struct,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

ROWS_PER_SAMPLE = 16_384
SAMPLES_TO_CUT = 4
"""Minimum number of samples needed to split a group, equivalent to about 65,000 rows."""
MAX_CUTS = 65_535
"""Caps the slice boundaries and summaries, so both can be broadcast regardless of input size."""

_ORDER = "_order"
_IS_CUT = "_is_cut"
_SLICE = "_slice"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into per-slice and cross-slice steps."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Callable[[], Column]
    from_other_slices: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: Column | str) -> WindowMeasure:
    """Compute the sum of a non-null ``value`` up to and including the current row."""
    return WindowMeasure(
        lambda window: F.sum(value).over(_running_frame(window)),
        lambda: F.sum(value),
        lambda summary_col, window: F.sum(summary_col).over(_preceding_frame(window)),
        lambda local, cross_slice: local + zeroifnull(cross_slice),
    )


def running_min(value: Column | str) -> WindowMeasure:
    """Compute the minimum non-null ``value`` up to and including the current row."""
    return WindowMeasure(
        lambda window: F.min(value).over(_running_frame(window)),
        lambda: F.min(value),
        lambda summary_col, window: F.min(summary_col).over(_preceding_frame(window)),
        least,
    )


def group_sum(value: Column | str) -> WindowMeasure:
    """Compute the sum of ``value`` over the entire group."""
    return WindowMeasure(
        lambda window: F.sum(value).over(_unbounded_frame(window)),
        lambda: F.sum(value),
        lambda summary_col, window: F.sum(summary_col).over(_unbounded_frame(window)),
        lambda local, cross_slice: coalesce(cross_slice, local),
    )


def row_number() -> WindowMeasure:
    """Compute the 1-based row number within the group."""
    return running_sum(lit(1))


def group_size() -> WindowMeasure:
    """Count the rows in the group."""
    return group_sum(lit(1))


def lag(value: Column | str) -> WindowMeasure:
    """Get ``value`` from the previous row, or null for the first row of a group."""
    return _offset_measure(value, F.lag, max_by)


def lead(value: Column | str) -> WindowMeasure:
    """Get ``value`` from the next row, or null for the last row of a group."""
    return _offset_measure(value, F.lead, min_by)


def _offset_measure(
    value: Column | str, offset_fn: Callable, boundary_agg: Callable
) -> WindowMeasure:
    # Wrap in a struct to distinguish an adjacent null value from no adjacent row in the slice.
    wrapped = named_struct(lit("value"), value)
    return WindowMeasure(
        lambda window: offset_fn(wrapped).over(window),
        lambda: boundary_agg(wrapped, _ORDER),
        lambda summary_col, window: offset_fn(summary_col).over(window),
        lambda local, cross_slice: coalesce(local, cross_slice)["value"],
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows prepared by ``ordered_groups``. Chained operations share one shuffle."""

    _rows: DataFrame
    _keys: Sequence[str]
    _has_cuts: bool

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_ORDER, _IS_CUT, _SLICE)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows. Subsequent measures are computed over the remaining rows only."""
        return replace(self, _rows=self._rows.where(condition))

    def add(self, **measures: WindowMeasure) -> OrderedGroups:
        """Add a column for each measure."""
        if not self._has_cuts:
            group_window = Window.partitionBy(*self._keys).orderBy(_ORDER)
            result_cols = {
                n: m.combine(m.within_slice(group_window), lit(None))
                for n, m in measures.items()
            }
            return replace(self, _rows=self._rows.withColumns(result_cols))

        slice_window = Window.partitionBy(*self._keys, _IS_CUT, _SLICE).orderBy(_ORDER)
        rows = self._rows.withColumns(
            {n: m.within_slice(slice_window) for n, m in measures.items()}
        )
        rows = rows.join(
            broadcast(self._carried(measures)), [*self._keys, _SLICE], "left"
        )
        result_cols = {
            n: m.combine(col(n), col("_carried")[n]) for n, m in measures.items()
        }
        return replace(self, _rows=rows.withColumns(result_cols).drop("_carried"))

    def _carried(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        """Return cross-slice values per slice of the split groups, at most ``2 * MAX_CUTS`` rows."""
        summaries = (
            self._rows.where(_IS_CUT)
            .groupBy(*self._keys, _SLICE)
            .agg(
                *[
                    measure.slice_summary().alias(name)
                    for name, measure in measures.items()
                ]
            )
        )
        summary_window = Window.partitionBy(*self._keys).orderBy(_SLICE)
        cross_slice_cols = [
            m.from_other_slices(name, summary_window).alias(name)
            for name, m in measures.items()
        ]
        return summaries.select(
            *self._keys, _SLICE, struct(*cross_slice_cols).alias("_carried")
        )


def ordered_groups(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> OrderedGroups:
    """Group ``rows`` by non-null ``keys`` and sort each group by ``order_cols``.

    The sort key must be non-null and unique within each group. ``rows`` is evaluated eagerly to
    choose slice boundaries, so materialize it first if it is expensive to compute.
    """
    rows = rows.withColumn(
        _ORDER, struct(*order_cols) if len(order_cols) > 1 else col(order_cols[0])
    )
    sampled = rows.where(pmod(xxhash64(*keys, *order_cols), ROWS_PER_SAMPLE) == 0)
    num_samples = sampled.count()
    if num_samples < SAMPLES_TO_CUT:
        return OrderedGroups(rows, keys, False)
    # Downsample in parallel to about ``MAX_CUTS`` rows before they are gathered in a single task.
    boundaries = _choose_slice_boundaries(
        sampled.where(F.hash(*keys, _ORDER) % ceil(num_samples / MAX_CUTS) == 0), keys
    )
    arrow_boundaries = boundaries.toArrow()
    if not arrow_boundaries.num_rows:
        return OrderedGroups(rows, keys, False)

    broadcast_boundaries = broadcast(
        rows.sparkSession.createDataFrame(arrow_boundaries, boundaries.schema)
    )
    rows = rows.join(broadcast_boundaries, list(keys), "left").withColumn(
        _IS_CUT, isnotnull("_cuts")
    )
    max_boundaries = max(
        len(group_boundaries) for group_boundaries in arrow_boundaries["_cuts"]
    )
    return OrderedGroups(_with_slice_id(rows, max_boundaries).drop("_cuts"), keys, True)


def _with_slice_id(rows: DataFrame, max_boundaries: int) -> DataFrame:
    """Count the boundaries at or before each row, using a binary search unrolled for codegen."""
    rows = rows.withColumn(_SLICE, lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_id = col(_SLICE) + 2**bit
        reached_boundary = get("_cuts", candidate_id - 1) <= col(_ORDER)
        rows = rows.withColumn(
            _SLICE, when(reached_boundary, candidate_id).otherwise(col(_SLICE))
        )
    # The generator acts as an optimization barrier. Without it, Catalyst would inline the steps
    # wherever the slice ID is a join key, and the plan would triple in size with every step.
    return rows.withColumn(_SLICE, explode(array(_SLICE)))


def _choose_slice_boundaries(sampled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the sorted slice boundaries of each large group, at most ``MAX_CUTS`` in total."""
    downsampled = (
        sampled.select(*keys, _ORDER)
        .distinct()
        .orderBy(F.hash(*keys, _ORDER))
        .limit(MAX_CUTS)
    )
    return (
        downsampled.groupBy(*keys)
        .agg(sort_array(collect_list(_ORDER)).alias("_cuts"))
        .where(size("_cuts") >= SAMPLES_TO_CUT)
    )
