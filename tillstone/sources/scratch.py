"""Materialize intermediate tables in the cluster's shared checkpoint folder.

A materialized table truncates lineage, survives executor loss, and gives the planner accurate size
statistics. Each run creates its own subfolder of `spark.checkpoint.dir` and deletes it when the
process exits. The setting is optional only in local mode, which falls back to the system's
temporary folder.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillstone.sources import filesystem

DataFrameWithMetrics = tuple[DataFrame, dict[str, Any]]

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{Path(tempfile.gettempdir()).as_posix()}"


@functools.cache
def _get_run_folder(spark_context: SparkContext, shared: str) -> str:
    folder = f"{shared}/tillstone-{uuid.uuid4().hex}"
    fs, hadoop_path = filesystem.resolve_path(spark_context, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def new_scratch_folder(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique scratch folder path."""
    scratch_root = _get_scratch_root(spark)
    folder = f"{_get_run_folder(spark.sparkContext, scratch_root)}/{prefix}-{uuid.uuid4().hex}"
    tracked_folders = _scoped_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits.

    DataFrames that read them must not outlive the block; published tables are not affected.
    """
    tracked_folders: list[str] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            _delete_scratch_folder(spark, folder)


def _delete_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete `folder`, which must come from `new_scratch_folder` in this run."""
    fs, hadoop_path = filesystem.resolve_path(spark, folder)
    fs.delete(hadoop_path, True)


def _write(
    rows: DataFrame, folder: str, metrics: dict[str, Column], **options: str
) -> DataFrameWithMetrics:
    observation = Observation()
    exprs = [metric.alias(name) for name, metric in metrics.items()]
    (rows.observe(observation, *exprs) if exprs else rows).write.options(
        **options
    ).parquet(folder)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    return materialized_df, observation.get if exprs else {}


def materialize(rows: DataFrame, **parquet_options: str) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads it back."""
    return _write(rows, new_scratch_folder(rows.sparkSession), {}, **parquet_options)[0]


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> DataFrameWithMetrics:
    """Materialize `rows` and also return aggregate metrics collected in the same pass."""
    return _write(rows, new_scratch_folder(rows.sparkSession), metrics)


class IterationCheckpoint:
    """Checkpointed state of an iterative job. Each checkpoint replaces the previous one on disk."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def advance(self, rows: DataFrame, /, **metrics: Column) -> DataFrameWithMetrics:
        """Checkpoint the next state, which may depend on the current one, and collect metrics."""
        spark = rows.sparkSession
        previous_folder = self._folder
        self._folder = new_scratch_folder(spark)
        state = _write(rows, self._folder, metrics)
        if previous_folder:
            _delete_scratch_folder(spark, previous_folder)
        return state
