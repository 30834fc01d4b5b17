"""A folder of Parquet tables with atomic multi-table commits.

    <folder>/<table>/<version>-<id>/   a part: immutable Parquet files from one write
    <folder>/_versions/<version>.json  the manifest listing each table's parts

A job writes new parts alongside the existing ones, then commits by adding a small manifest file.
Readers use the latest manifest, so they never see uncommitted data from a failed job, or tasks that
are inconsistent with progress. Nothing is overwritten or deleted. Concurrent writers are not
supported.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from copy import copy
from dataclasses import asdict, dataclass, replace
from os import PathLike
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit
from pyspark.sql.types import BooleanType, StructField, StructType

from taskfolio.operators.frames import empty_frame, latest_per_key, union_all
from taskfolio.operators.parallel import JobPool
from taskfolio.operators.sieve import without_keys
from taskfolio.sources.files import HadoopFileSystem, glob_escape
from taskfolio.sources.scratch import new_scratch_path, scratch_scope

MAX_PARTS = 16
"""Once a table has this many parts, the next write compacts the most recent ones into one."""

SIFTED_BYTES = 16 * 2**20
"""Base part size at or above which reads avoid shuffling rows that no later part modifies."""

_PART_NAME_PATTERN = re.compile(r"(\d{10})-[0-9a-f]{12}")
_TOMBSTONE_COLUMN = "_removed"


@dataclass(frozen=True)
class _TableManifest:
    """A table's schema and parts. With a ``key``, later rows update or delete earlier ones."""

    schema: dict
    parts: Sequence[str] = ()
    key: Sequence[str] = ()


class TableFolder:
    """The latest version of the tables in ``path``, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self.spark = spark
        self._files = HadoopFileSystem(spark, str(path))
        self.path = self._files.absolute(str(path))
        self.version = self._newest_version()
        self.notes: dict[str, Any] = {}
        self._listings: dict[str, _TableManifest] = {}
        self._is_private = False
        if self.version:
            metadata = json.loads(
                self._files.read_text(self._version_file(self.version))
            )
            self.notes = metadata["notes"]
            self._listings = {
                name: _TableManifest(**table)
                for name, table in metadata["tables"].items()
            }

    def __contains__(self, name: str) -> bool:
        return name in self._listings

    @property
    def names(self) -> list[str]:
        return sorted(self._listings)

    def read(self, name: str, or_empty: StructType | str | None = None) -> DataFrame:
        """Read a table. If missing, return an empty DataFrame of schema ``or_empty``, or raise."""
        if name in self:
            return self._scan(self._listings[name])
        if or_empty is None:
            raise KeyError(f"{self.path} has no table {name!r}; it has {self.names}")
        return empty_frame(self.spark, or_empty)

    @contextmanager
    def new_version(self, **notes: Any) -> Iterator[PendingVersion]:
        """Stage writes and commit them atomically on success, with ``notes`` as metadata."""
        with scratch_scope(self.spark), JobPool(self.spark) as pool:
            pending = PendingVersion(self, pool, {**self.notes, **notes})
            yield pending
            manifests = pending.finish()
        self._publish(pending.notes, manifests)

    @contextmanager
    def as_one_version(self) -> Iterator[TableFolder]:
        """Yield a view for sequential jobs, and commit their writes atomically if all succeed."""
        view = copy(self)
        view._is_private = True
        yield view
        self._publish(view.notes, view._listings)

    def superseded(self) -> list[str]:
        """List unreferenced data directories from earlier runs, for use by a retention policy."""
        active_parts = {
            part for manifest in self._listings.values() for part in manifest.parts
        }
        return [
            f"{self.path}/{name}/{part}"
            for name in self._files.names_in(self.path)
            if not name.startswith("_")
            for part in self._files.names_in(f"{self.path}/{name}")
            if (part_match := _PART_NAME_PATTERN.fullmatch(part))
            and int(part_match[1]) <= self.version
            and f"{name}/{part}" not in active_parts
        ]

    def _publish(
        self, notes: dict[str, Any], manifests: dict[str, _TableManifest]
    ) -> None:
        if not self._is_private:
            tables = {name: asdict(manifest) for name, manifest in manifests.items()}
            content = json.dumps({"notes": notes, "tables": tables}, indent=1)
            self._files.create_text(self._version_file(self.version + 1), content)
            self.version += 1
        self.notes, self._listings = notes, manifests

    def _version_file(self, version: int) -> str:
        return f"{self.path}/_versions/{version:010d}.json"

    def _newest_version(self) -> int:
        name = self._files.last_name(f"{glob_escape(self.path)}/_versions/*.json")
        return int(name.removesuffix(".json")) if name else 0

    def _location(self, part: str) -> str:
        return part if ":/" in part else f"{self.path}/{part}"

    def _scan(self, manifest: _TableManifest) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        reader = self.spark.read.schema(schema)
        if not manifest.key or len(manifest.parts) == 1:
            return reader.parquet(*map(self._location, manifest.parts)).select(
                schema.names
            )
        base = reader.parquet(self._location(manifest.parts[0]))
        changes = _merge_parts_by_key(self._additions(manifest, since=1), manifest.key)
        if self._files.size(self._location(manifest.parts[0])) < SIFTED_BYTES:
            unchanged = base.join(changes, list(manifest.key), "left_anti")
        else:
            unchanged = without_keys(base, changes, *manifest.key)
        upserts = changes.where(isnull(_TOMBSTONE_COLUMN))
        return unchanged.select(schema.names).union(upserts.select(schema.names))

    def _additions(self, manifest: _TableManifest, since: int) -> list[DataFrame]:
        """Read the parts from index ``since`` onward, including the tombstone column."""
        fields = [
            *StructType.fromJson(manifest.schema),
            StructField(_TOMBSTONE_COLUMN, BooleanType()),
        ]
        reader = self.spark.read.schema(StructType(fields))
        return [reader.parquet(self._location(part)) for part in manifest.parts[since:]]

    def _first_to_fold(self, manifest: _TableManifest) -> int:
        """Return the start index for compaction, size-tiered to limit write amplification."""
        sizes = [self._files.size(self._location(part)) for part in manifest.parts[1:]]
        start = len(sizes) - 1
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return start + 1


class PendingVersion:
    """The staged writes of an uncommitted version. They start immediately and run concurrently."""

    def __init__(self, folder: TableFolder, pool: JobPool, notes: dict[str, Any]):
        self.notes = notes
        self._folder = folder
        self._pool = pool
        self._listings = dict(folder._listings)
        self._writes: dict[str, Future] = {}

    def clear(self) -> None:
        """Drop all tables inherited from the previous version."""
        self._listings = {}

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Replace the table's contents with ``rows``."""
        self._write(name, rows, _TableManifest(rows.schema.jsonValue()), partition_by)

    def append(self, name: str, rows: DataFrame) -> None:
        """Append ``rows`` to the table without rewriting it."""
        self._add(name, rows, key=())

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows``, which must be unique by ``key``.

        Keys in ``removed`` are deleted and must not also appear in ``rows``.
        """
        self._add(name, rows, key, removed)

    def link(self, name: str, path: str, schema: StructType) -> None:
        """Register the Parquet files at ``path`` as an external table. They must stay in place."""
        location = HadoopFileSystem(self._folder.spark, path).absolute(path)
        self._listings[name] = _TableManifest(schema.jsonValue(), [location])

    def read(self, name: str) -> DataFrame:
        """Read the table as of this version, waiting for any pending write to it."""
        if name in self._writes:
            self._writes[name].result()
        return self._folder._scan(self._listings[name])

    def finish(self) -> dict[str, _TableManifest]:
        """Wait for all writes and return the table manifests, or raise the first failure."""
        for future in self._writes.values():
            future.result()
        return self._listings

    def _add(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        removed: DataFrame | None = None,
    ) -> None:
        manifest = self._listings.get(name) or _TableManifest(rows.schema.jsonValue())
        manifest = replace(manifest, key=key or manifest.key)
        rows = rows.to(StructType.fromJson(manifest.schema).toNullable())
        if removed is not None and manifest.parts:
            rows = union_all(
                [rows, removed.select(*key, lit(True).alias(_TOMBSTONE_COLUMN))]
            )
        if len(manifest.parts) >= MAX_PARTS:
            start = self._folder._first_to_fold(manifest)
            to_compact = [*self._folder._additions(manifest, since=start), rows]
            rows = (
                _merge_parts_by_key(to_compact, manifest.key)
                if manifest.key
                else union_all(to_compact)
            )
            manifest = replace(manifest, parts=manifest.parts[:start])
        self._write(name, rows, manifest)

    def _write(
        self,
        name: str,
        rows: DataFrame,
        manifest: _TableManifest,
        partition_by: Sequence[str] = (),
    ) -> None:
        if name in self._writes:
            raise ValueError(f"Table {name!r} is written twice in one version.")
        part = f"{name}/{self._folder.version + 1:010d}-{uuid.uuid4().hex[:12]}"
        writer = rows.write.partitionBy(*partition_by)
        self._writes[name] = self._pool.submit(
            writer.parquet, f"{self._folder.path}/{part}"
        )
        self._listings[name] = replace(manifest, parts=[*manifest.parts, part])


def trial_folder(spark: SparkSession) -> TableFolder:
    """Return a new, empty table folder in the cluster's shared scratch directory."""
    return TableFolder(spark, new_scratch_path(spark, "tables"))


def _merge_parts_by_key(parts: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    if len(parts) == 1:
        return parts[0]
    indexed = union_all(
        part.withColumn("_part", lit(i)) for i, part in enumerate(parts)
    )
    return latest_per_key(indexed, key, "_part").drop("_part")
