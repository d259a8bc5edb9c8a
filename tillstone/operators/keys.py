"""Surrogate ids, deduplication by key and content fingerprints."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnull,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from tillstone.session import shuffle_partitions
from tillstone.sources.tables import create_literal_df

_BUCKETS_PER_TASK = 16


def assign_sequential_ids(
    df: DataFrame, id_col: str, keys: Sequence[str], after: int = 0
) -> DataFrame:
    """Assign consecutive ids from `after + 1` to `after + n`.

    Rows are hashed into evenly sized buckets by `keys`, which should uniquely identify them. A
    first pass counts the rows per bucket, then each bucket is numbered from its own offset. The ids
    depend only on the keys and the number of shuffle partitions, so they are stable across task
    retries. `df` is evaluated twice.
    """
    num_buckets = lit(_BUCKETS_PER_TASK * shuffle_partitions(df.sparkSession))
    bucketed = df.withColumn("_bucket", pmod(xxhash64(*keys), num_buckets))
    return assign_ids_by_bucket(
        bucketed, bucketed.select("_bucket"), id_col, keys, after
    )


def assign_ids_by_bucket(
    df: DataFrame, buckets: DataFrame, id_col: str, keys: Sequence[str], after: int = 0
) -> DataFrame:
    """Assign ids to bucketed rows as in `assign_sequential_ids`, dropping the bucket columns.

    `df` is not shuffled if it is already partitioned by a bucket column. `buckets` holds just the
    bucket columns of the same rows, from whichever source is cheapest to read.
    """
    bucket_cols = buckets.columns
    sizes = {
        row[:-1]: row[-1]
        for row in sorted(buckets.groupBy(*bucket_cols).count().collect())
    }
    starts = accumulate(sizes.values(), initial=after)
    offsets = create_literal_df(
        df.sparkSession,
        [(*values, start) for values, start in zip(sizes, starts)],
        ", ".join(f"{column} bigint" for column in (*bucket_cols, "_offset")),
    )
    row_number = F.row_number().over(Window.partitionBy(*bucket_cols).orderBy(*keys))
    return (
        df.withColumn("_place", row_number)
        .join(broadcast(offsets), bucket_cols)
        .select(
            (col("_offset") + col("_place")).alias(id_col),
            *df.drop(*bucket_cols).columns,
        )
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to `order_by`, with nulls ranked lowest.

    Uses an aggregate rather than a window, so each task shuffles only one row per key regardless of
    how many versions the key has.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_newest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_newest.*").select(*df.columns)


def fingerprint(df: DataFrame) -> str:
    """Return a short content hash that is independent of row order and partitioning."""
    null_flags = [isnull(name) for name in df.columns]
    row_hash = xxhash64(*df.columns, *null_flags).cast("decimal(38, 0)")
    row_count, hash_sum = df.agg(count("*"), F.sum(row_hash)).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"
