"""Helpers for controlling Spark query planning, partitioning and job submission."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, when

from tillstone.session import shuffle_partitions

Result = TypeVar("Result")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, based on the underlying files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def with_fixed_splits(df: DataFrame) -> DataFrame:
    """Pin a scan's input splits so each row keeps its partition and position across actions.

    Spark would otherwise recompute the splits for each job based on the cores available then.
    """
    spark = df.sparkSession
    internal_rdd = df._jdf.queryExecution().toRdd()
    jdf = spark._jsparkSession.internalCreateDataFrame(
        internal_rdd, df._jdf.schema(), False
    )
    return DataFrame(jdf, spark)


def coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Cap the partition count before an aggregation that builds one sketch per task.

    A single task merges all sketches for a group, so their number must not grow with the input.
    """
    spark = df.sparkSession
    return df.coalesce(
        max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns while preventing predicate pushdown.

    Spark would push a regular filter below the projection and recompute the columns for each
    reference. A generator that emits zero or one row is not pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, lit([True])))).drop("_kept")


def deduplicate_locally(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle.

    Streaming `dropDuplicates` has no partial aggregation, so it would shuffle every duplicate of
    a row to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.schema.names).aggregate(
                []
            ).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so small ones don't leave the cluster idle.

    Results are returned in input order. Errors are raised only after all actions have finished.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
    return [future.result() for future in futures]
