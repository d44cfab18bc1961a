"""Versioned Parquet tables that are committed together.

    <folder>/<table>/<id>/       one immutable segment of a table
    <folder>/versions/<n>.json   the manifest of version n: its segments and metadata (`notes`)

Creating the manifest is the only commit point, so changes are atomic and an interrupted writer leaves nothing
visible to readers. An upsert writes only the changed rows as a new segment, and segments are merged by key on
read. Old versions remain readable until the writer calls `expire`.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.sources.files import HadoopFileSystem, ManagedFolder
from wordcast.sources.scratch import low_footprint_writes

# Tiered compaction: this many segments merge into one in the next tier, so a row is rewritten O(log changes) times.
SEGMENTS_PER_TIER = 8

_MERGES = {
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "latest": lambda column: F.max_by(column, "_age"),
}

# Segments written by this application, keyed by folder and path. Only these are ever deleted.
_own_segments: dict[str, dict[str, ManagedFolder]] = {}


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and its merge strategies for rows with equal `keys`: 'sum', 'min', 'max' or 'latest'.

    A table without `keys` is append-only. A merged row that fails the SQL predicate `alive` is treated as deleted.
    `divided_by` lists partition columns, which are supported only for tables that are always fully overwritten.
    """

    name: str
    schema: str
    keys: Sequence[str] = ()
    merge: Mapping[str, str] = field(default_factory=dict)
    alive: str = "true"
    divided_by: Sequence[str] = ()


class Segment(NamedTuple):
    path: str
    tier: int


@dataclass(frozen=True)
class Snapshot:
    """One version of the tables in a directory. Changes return a new snapshot, invisible to readers until `publish`."""

    spark: SparkSession
    folder: str
    version: int = 0
    segments: Mapping[str, Sequence[Segment]] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, folder: str) -> Snapshot:
        """Load the latest published version, or version 0 with empty tables if there is none."""
        versions = HadoopFileSystem(spark, folder).names(f"{folder}/versions")
        return (
            cls.published(spark, folder, int(versions[-1].removesuffix(".json")))
            if versions
            else cls(spark, folder)
        )

    @classmethod
    def published(cls, spark: SparkSession, folder: str, version: int) -> Snapshot:
        manifest = json.loads(
            HadoopFileSystem(spark, folder).read_note(
                _version_file_path(folder, version)
            )
        )
        segments = {
            name: [Segment(*entry) for entry in entries]
            for name, entries in manifest["segments"].items()
        }
        return cls(spark, folder, manifest["version"], segments, manifest["notes"])

    def read(self, table: TableSpec) -> DataFrame:
        return self._merged(table, self.segments.get(table.name, [])).where(table.alive)

    def upsert(self, table: TableSpec, rows: DataFrame) -> Snapshot:
        """Merge `rows` into the table. The input must have at most one row per key."""
        segments = [
            *self.segments.get(table.name, []),
            self._write(table, rows, tier=0),
        ]
        while (
            len(newest := segments[-SEGMENTS_PER_TIER:]) == SEGMENTS_PER_TIER
            and newest[0].tier == newest[-1].tier
        ):
            segments[-SEGMENTS_PER_TIER:] = [
                self._write(table, self._merged(table, newest), newest[0].tier + 1)
            ]
        return replace(self, segments={**self.segments, table.name: segments})

    def rewrite(self, table: TableSpec, rows: DataFrame) -> Snapshot:
        """Overwrite the table with `rows`. The input must have at most one row per key."""
        tier = max(
            (segment.tier for segment in self.segments.get(table.name, [])), default=0
        )
        return replace(
            self,
            segments={**self.segments, table.name: [self._write(table, rows, tier)]},
        )

    def compact(self, table: TableSpec) -> Snapshot:
        """Merge all of a table's segments into one, dropping deleted rows."""
        return self.rewrite(table, self.read(table))

    def note(self, **notes: Any) -> Snapshot:
        return replace(self, notes={**self.notes, **notes})

    def publish(self) -> Snapshot:
        """Commit this snapshot as the next version. Raises FileExistsError if another writer committed first."""
        version = self.version + 1
        manifest_json = json.dumps(
            {"version": version, "segments": self.segments, "notes": self.notes},
            indent=2,
        )
        HadoopFileSystem(self.spark, self.folder).create_note(
            _version_file_path(self.folder, version), manifest_json
        )
        return replace(self, version=version)

    def expire(self, keep_versions: int) -> None:
        """Delete segments written by this application that none of the latest `keep_versions` versions references."""
        if keep_versions < 1:
            raise ValueError("the newest version must be kept")
        latest_version = Snapshot.latest(self.spark, self.folder).version
        retained_snapshots = (
            Snapshot.published(self.spark, self.folder, n)
            for n in range(latest_version, 0, -1)[:keep_versions]
        )
        referenced_paths = {
            path
            for snapshot in retained_snapshots
            for segments in snapshot.segments.values()
            for path, _ in segments
        }
        owned_segments = _own_segments.get(self.folder, {})
        for path in owned_segments.keys() - referenced_paths:
            owned_segments.pop(path).remove()

    def _write(self, table: TableSpec, rows: DataFrame, tier: int) -> Segment:
        segment_dir = ManagedFolder(
            self.spark, f"{self.folder}/{table.name}", "segment"
        )
        segment_dir.keep()
        segment = Segment(segment_dir.path.removeprefix(f"{self.folder}/"), tier)
        _own_segments.setdefault(self.folder, {})[segment.path] = segment_dir
        with low_footprint_writes(rows.sparkSession):
            rows.to(self._scan(table).schema).write.partitionBy(
                *table.divided_by
            ).parquet(segment_dir.path, mode="append")
        return segment

    def _scan(self, table: TableSpec, *segments: Segment) -> DataFrame:
        if not segments:
            return self.spark.range(0).select(
                F.inline(F.array().cast(f"array<struct<{table.schema}>>"))
            )
        return self.spark.read.schema(table.schema).parquet(
            *(f"{self.folder}/{path}" for path, _ in segments)
        )

    def _merged(self, table: TableSpec, segments: Sequence[Segment]) -> DataFrame:
        if len(segments) <= 1 or not table.keys:
            return self._scan(table, *segments)
        segment_dfs = (
            self._scan(table, segment).withColumn("_age", F.lit(index))
            for index, segment in enumerate(segments)
        )
        aggregates = (
            _MERGES[strategy](column).alias(column)
            for column, strategy in table.merge.items()
        )
        return (
            reduce(DataFrame.union, segment_dfs).groupBy(*table.keys).agg(*aggregates)
        )


def _version_file_path(folder: str, version: int) -> str:
    return f"{folder}/versions/{version:012d}.json"
