"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from tillstone.sources.scratch import new_scratch_folder, scratch_scope

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step operator to run eagerly and materialize its result as a scratch table.

    Each step's shuffle files are deleted once its table is written, so only one large shuffle is
    on disk at a time. Intermediate tables are deleted when the operator finishes.
    """

    @functools.wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        output_path = new_scratch_folder(spark)
        previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP)
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            with scratch_scope(spark):
                result = operator(df, *args, **kwargs)
                result.write.parquet(output_path)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP, previous_cleanup)
        return spark.read.schema(result.schema).parquet(output_path)

    return wrapper


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Return a null-safe join key that distinguishes documents even with duplicate or null ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def packed(documents: DataFrame, key: Column) -> DataFrame:
    """Pack each row into a `row` struct alongside its `key` to avoid name collisions in joins."""
    return documents.select(key.alias("key"), struct("*").alias("row"))


def deduplicate_by_key(documents: DataFrame, key: Column) -> DataFrame:
    """Pick one `packed` row per key deterministically, dropping duplicates map-side first."""
    tie_breaker = to_json(col("row").dropFields("text"))
    return (
        packed(documents, key)
        .groupBy("key")
        .agg(min_by("row", tie_breaker).alias("row"))
    )


def uniform(*columns: Column | str) -> Column:
    """Hash the column values to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(
    df: DataFrame, sample_key: Column, row_count: int, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` rows by lowest `sample_key`, pre-filtering to limit the shuffle."""
    return (
        df.filter(sample_key < 1.1 * max_rows / max(row_count, 1))
        .orderBy(sample_key)
        .limit(max_rows)
    )
