"""Conversion between Arrow batches and NumPy arrays in tasks, without per-value Python objects."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 << 20
"""Approximate bytes of text that a task processes at a time, to bound memory usage."""

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_session(spark: SparkSession) -> None:
    """Configure a session to run this package's Python UDFs on full documents.

    Limits Arrow batches to ``SLICE_BYTES`` unless a limit is already set. In local mode, also
    extends the workers' ``PYTHONPATH`` so they can import the package without installing it.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, SLICE_BYTES)
    if spark.sparkContext.master.startswith("local"):
        environment = spark.sparkContext.environment
        root = str(Path(__file__).parents[2])
        paths = [*environment.get("PYTHONPATH", "").split(os.pathsep), root]
        environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


class RaggedArray(NamedTuple):
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: np.dtype | str
    ) -> RaggedArray:
        """View each binary or string value as an array of ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary())
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        column = column.fill_null(b"") if column.null_count else column
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``weights``, which has one entry per value."""
        totals = np.zeros(len(self.offsets) - 1)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=np.float64
        )
        return totals

    def grams(self, n: int) -> RaggedArray:
        """Hash the n-grams in each row of 64-bit hashes. Short rows are padded to one n-gram."""
        padding = np.maximum(n - self.lengths, 0)
        values = np.insert(self.values, np.repeat(self.offsets[1:], padding), 0)
        hashes = values.copy()
        for shift in range(1, n):
            hashes *= GOLDEN_RATIO
            hashes[:-shift] += values[shift:]
        lengths = self.lengths + padding
        cross_row_indices = np.cumsum(lengths)[:, None] - np.arange(1, n)
        return RaggedArray.of_lengths(
            splitmix64(np.delete(hashes, cross_row_indices)), lengths - n + 1
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one value per row."""
        offsets = pa.py_buffer(self.offsets * self.values.itemsize)
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        rows = pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)
        return rows.cast(pa.binary())


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to well-mixed 64-bit values with the SplitMix64 finaliser."""
    hashes = values.view(np.uint64) + GOLDEN_RATIO
    hashes ^= hashes >> np.uint64(30)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(27)
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that match in all ``columns``."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def iter_slices(column: pa.Array) -> Iterator[slice]:
    """Yield contiguous slices of a string or binary column, each about ``SLICE_BYTES`` in size."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    slice_ids = np.cumsum(sizes) * round(sizes.sum() / SLICE_BYTES) // (sizes.sum() + 1)
    for start, stop in pairwise([*find_run_starts(slice_ids).tolist(), len(column)]):
        yield slice(start, stop)


def map_slices(
    func: Callable[[pa.Array], pa.Array], column: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to slices of a string or binary column, producing one result per row."""

    @arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch):
                yield func(batch[row_slice])

    return apply_to_slices(column)


def pack_by_partition(
    partition_ids: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per partition id (``address``), with each column's values packed as binary.

    Shuffling packed rows is much cheaper than shuffling one row per value.
    """
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    starts = find_run_starts(partition_ids[order])
    offsets = np.append(starts, len(order))
    packed = {
        name: RaggedArray(values[order], offsets).to_binary()
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"address": partition_ids[order[starts]].astype(np.int32), **packed}
    )


def unpack_columns(packed_table: pa.Table, **dtypes: str) -> list[np.ndarray]:
    """Unpack the named ``pack_by_partition`` columns into flat arrays of the given dtypes."""
    return [
        RaggedArray.of_binary(packed_table[name], dtype).values
        for name, dtype in dtypes.items()
    ]
