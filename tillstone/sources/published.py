"""Versioned output folders with atomic commits across multiple Parquet tables.

A job writes its tables to new subfolders and then commits a small manifest, `_versions/N.json`,
that lists the subfolders making up each table. Readers use the highest N. As a result, a failed
job's writes are never visible, a rerun replaces its tables atomically, and an append never
rewrites existing data. Nothing is ever deleted; `unused_folders` lists the subfolders eligible
for cleanup.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from types import MappingProxyType
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import StructType

from tillstone.errors import ConcurrentPublishError
from tillstone.execution import run_in_parallel
from tillstone.operators.keys import latest_per_key
from tillstone.session import set_default
from tillstone.sources import filesystem
from tillstone.sources.keyed import SMALL_PAGE_OPTIONS
from tillstone.sources.tables import Tables, empty_table

MAX_PARTS = 32

# The subfolder where resumable jobs keep their intermediate output folders until they finish.
PROGRESS_FOLDERS = "loads"

_WRITTEN_IN = "written_in_version"
_SORT_ORDERS = "orders"
_MAX_OPEN_FILES = 4
_EMPTY_TABLES: Tables = MappingProxyType({})


@dataclass
class Snapshot:
    """A point-in-time view of an output folder's tables and job metadata (`notes`).

    Each table has a schema and a list of parts. A part is a Parquet folder with its row count;
    its path is relative to the output folder unless it is external. A table that supports upserts
    also has a key, and reads return only the latest row per key.
    """

    spark: SparkSession
    folder: str
    number: int = 0
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def table(
        self,
        name: str,
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Return a table's current rows. `key_filter` can select keys before deduplication."""
        parts = self._parts(name)
        rows = key_filter(self._read(name, parts))
        return (self._newest(name, rows) if len(parts) > 1 else rows).drop(_WRITTEN_IN)

    def table_or_empty(self, name: str, schema: StructType | str) -> DataFrame:
        return self.table(name) if name in self else empty_table(self.spark, schema)

    def row_count(self, name: str) -> int:
        """Return the stored row count from the manifest, without scanning the data."""
        return sum(part["rows"] for part in self._parts(name))

    def paths(self, name: str) -> list[str]:
        """Return a table's Parquet folders, for external readers."""
        return [self._resolve(part) for part in self._parts(name)]

    def _parts(self, name: str) -> list[dict]:
        if name not in self:
            raise FileNotFoundError(f"no table '{name}' is published in {self.folder}")
        return self.tables[name]["parts"]

    def _newest(self, name: str, rows: DataFrame) -> DataFrame:
        key = self.tables[name].get("key")
        return latest_per_key(rows, [key], [_WRITTEN_IN]) if key else rows

    def _resolve(self, part: dict) -> str:
        return part["path"] if ":/" in part["path"] else f"{self.folder}/{part['path']}"

    def _read(self, name: str, parts: list[dict]) -> DataFrame:
        schema = StructType.fromJson(self.tables[name]["schema"])
        if not parts:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*map(self._resolve, parts))


class Transaction(Snapshot):
    """A folder's uncommitted version. It reads its own writes; others see them after `publish`."""

    def __init__(self, spark: SparkSession, folder: str):
        base = load_current_snapshot(spark, folder)
        super().__init__(spark, base.folder, base.number + 1, base.tables, base.notes)
        self._written: set[str] = set()

    def new_subfolder(self, name: str) -> str:
        """Return a unique path to write to, relative to the output folder."""
        filesystem.make_folder(self.spark, _versions_folder(self.folder))
        return f"{name}/{uuid.uuid4().hex}"

    def drop(self, *names: str) -> None:
        """Drop tables from this version."""
        for name in names:
            self.tables.pop(name, None)

    def keep_in_order(self, name: str, *columns: str) -> None:
        """Set a table's sort order for future writes, so `filter_by_keys` can skip most rows."""
        self.notes.setdefault(_SORT_ORDERS, {})[name] = columns

    def replace(self, tables: Tables = _EMPTY_TABLES, /, **named: DataFrame) -> None:
        """Overwrite tables, passed as a mapping or as keyword arguments."""
        self.drop(*tables, *named)
        self.append(tables, **named)

    def append(self, tables: Tables = _EMPTY_TABLES, /, **named: DataFrame) -> None:
        """Append rows to tables in parallel, creating any tables that do not exist."""
        writes = [
            partial(self._write, name, rows)
            for name, rows in {**tables, **named}.items()
        ]
        run_in_parallel(self.spark, *writes)

    def upsert(self, name: str, rows: DataFrame, key: str) -> None:
        """Upsert `rows`, one per key. Only these rows are written, tagged with this version."""
        self._write(name, rows.withColumn(_WRITTEN_IN, lit(self.number)))
        self.tables[name]["key"] = key

    def added(self, name: str) -> DataFrame:
        """Return the rows that this transaction has written to a table."""
        parts = [part for part in self._parts(name) if part["path"] in self._written]
        return self._read(name, parts).drop(_WRITTEN_IN)

    def append_routed(
        self, rows: DataFrame, destination: Column, columns: Mapping[str, Sequence[str]]
    ) -> None:
        """Append each row to the table named by `destination`, in a single pass.

        `columns` maps each target table to its columns.
        """
        path = self.new_subfolder(next(iter(columns)))
        observation = Observation()
        # Without concurrent file writers, each task would first sort its rows by destination.
        set_default(
            self.spark, "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES
        )
        projection = [
            (
                when(destination.isin(target_tables), col(column)).alias(column)
                if len(target_tables) < len(columns)
                else column
            )
            for column in rows.columns
            if (target_tables := [name for name in columns if column in columns[name]])
        ]
        counts = [count_if(col("destination") == name).alias(name) for name in columns]
        routed_df = rows.select(*projection, destination.alias("destination"))
        routed_df.observe(observation, *counts).write.partitionBy(
            "destination"
        ).parquet(f"{self.folder}/{path}")
        for name, count in observation.get.items():
            self._add(
                name,
                rows.select(*columns[name]).schema,
                f"{path}/destination={name}",
                count,
            )

    def adopt(self, name: str, path: str) -> None:
        """Register existing Parquet data as a table's contents, without copying it."""
        rows = self.spark.read.parquet(filesystem.require_path(self.spark, path))
        self.drop(name)
        self._add(
            name, rows.schema, filesystem.qualify_path(self.spark, path), rows.count()
        )

    def take_over(self, other: Snapshot) -> None:
        """Replace tables with shallow clones of those in another snapshot. No data is copied."""
        for name, table in copy.deepcopy(other.tables).items():
            for part in table["parts"]:
                part["path"] = other._resolve(part).removeprefix(f"{self.folder}/")
            self.tables[name] = table

    def compact(self, name: str) -> None:
        """Merge the smaller half of a table's parts if it has more than `MAX_PARTS`."""
        parts = sorted(self._parts(name), key=lambda part: part["rows"])
        if len(parts) > MAX_PARTS:
            small, self.tables[name]["parts"] = (
                parts[: len(parts) // 2],
                parts[len(parts) // 2 :],
            )
            self._write(name, self._newest(name, self._read(name, small)))

    def publish(self) -> Snapshot:
        manifest = json.dumps({"tables": self.tables, "notes": self.notes}, indent=1)
        try:
            filesystem.create_text(
                self.spark, _version_file(self.folder, self.number), manifest
            )
        except FileExistsError as error:
            raise ConcurrentPublishError(
                f"{self.folder} changed while the job ran"
            ) from error
        return Snapshot(self.spark, self.folder, self.number, **json.loads(manifest))

    def _write(self, name: str, rows: DataFrame) -> None:
        path = self.new_subfolder(name)
        observation = Observation()
        sort_keys = self.notes.get(_SORT_ORDERS, {}).get(name)
        rows, options = (
            (rows.orderBy(*sort_keys), SMALL_PAGE_OPTIONS) if sort_keys else (rows, {})
        )
        observed_df = rows.observe(observation, F.count("*").alias("rows"))
        observed_df.write.options(**options).parquet(f"{self.folder}/{path}")
        self._add(name, rows.schema, path, observation.get["rows"])

    def _add(self, name: str, schema: StructType, path: str, rows: int) -> None:
        """Register a part and merge its schema. New columns are null in earlier parts."""
        table = self.tables.setdefault(
            name, {"schema": schema.jsonValue(), "parts": []}
        )
        merged = StructType.fromJson(table["schema"])
        for column in schema:
            if column.name not in merged.names:
                merged.add(column)
            elif merged[column.name].simpleString() != column.simpleString():
                raise TypeError(
                    f"{name} holds {merged[column.name].simpleString()}, not {column}"
                )
        table["schema"] = merged.toNullable().jsonValue()
        if rows:
            table["parts"].append({"path": path, "rows": rows})
            self._written.add(path)


def _versions_folder(folder: str) -> str:
    return f"{folder}/_versions"


def _version_file(folder: str, version: int) -> str:
    return f"{_versions_folder(folder)}/{version:08d}.json"


def load_current_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    """Load a folder's latest snapshot, or an empty version 0 if nothing has been published."""
    folder = filesystem.qualify_path(spark, folder)
    # Versions are contiguous, so exponential search finds the latest without listing them all.
    version, stride = 0, 1
    while stride:
        if filesystem.exists(spark, _version_file(folder, version + stride)):
            version, stride = version + stride, stride * 2
        else:
            stride //= 2
    if not version:
        return Snapshot(spark, folder)
    manifest = json.loads(filesystem.read_text(spark, _version_file(folder, version)))
    return Snapshot(spark, folder, version, **manifest)


def publish(
    spark: SparkSession,
    folder: str,
    tables: Tables = _EMPTY_TABLES,
    /,
    **named: DataFrame,
) -> Snapshot:
    """Atomically overwrite the given tables in a folder."""
    txn = Transaction(spark, folder)
    txn.replace(tables, **named)
    return txn.publish()


def adopt(spark: SparkSession, parquet_path: str, folder: str, table: str) -> Snapshot:
    """Publish existing Parquet data as a table of a folder, without copying or changing it."""
    txn = Transaction(spark, folder)
    txn.adopt(table, parquet_path)
    return txn.publish()


def unused_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the subfolders that the current snapshot of an output folder does not reference.

    They are left by earlier versions and failed runs, and can be expired once no job is writing
    to the folder, no load is paused in it, and no reader still uses an earlier snapshot.
    """
    snapshot = load_current_snapshot(spark, filesystem.require_path(spark, folder))
    if not snapshot.number:
        raise FileNotFoundError(f"nothing is published in {folder}")
    manifest_json = json.dumps([snapshot.tables, snapshot.notes])
    return [
        path
        for parent in ("*", f"{PROGRESS_FOLDERS}/*/*")
        for path in filesystem.glob_paths(
            spark, f"{snapshot.folder}/{parent}/{'[0-9a-f]' * 32}"
        )
        if path.rpartition("/")[2] not in manifest_json
    ]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` of an output folder, or the folder itself if it is plain Parquet."""
    if filesystem.is_folder(spark, folder) and filesystem.exists(
        spark, _versions_folder(folder)
    ):
        return load_current_snapshot(spark, folder).table(name)
    return spark.read.parquet(folder)
