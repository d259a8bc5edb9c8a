"""Joins that handle skewed keys by broadcasting or salting."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillstone.execution import estimate_size_bytes
from tillstone.session import broadcast_limit, hot_key_rows, shuffle_partitions
from tillstone.sources.tables import create_literal_df

_SALT_COUNT = "_ways"
_KEY_HASH = "_key_hash"

# Expected number of sampled rows for a key at the hot-key threshold.
_MIN_SAMPLE_HITS = 200


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the session's broadcast limit.

    Materialize an aggregate of a large table first, or it is estimated to be as large as its input.
    """
    return estimate_size_bytes(df) <= broadcast_limit(df.sparkSession)


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys that would overload a task, and the number of salt values for each.

    Keys are detected by sampling, which affects only how rows are partitioned, never the result.
    """

    keys: Sequence[str]
    ways: dict[int, int]
    salt: str = "_salt"

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect keys that exceed both `hot_key_rows` and a quarter of the average partition size.

        There can be at most four times as many hot keys as shuffle partitions.
        """
        if fits_broadcast(df):
            return cls(keys, {})
        spark = df.sparkSession
        limit = 4 * shuffle_partitions(spark)
        fraction = min(1.0, _MIN_SAMPLE_HITS / hot_key_rows(spark))
        counts = (
            df.select(*keys)
            .sample(fraction=fraction, seed=0)
            .select(xxhash64(*keys).alias(_KEY_HASH))
            .rollup(_KEY_HASH)
            .count()
        )
        min_hits = hot_key_rows(spark) * fraction
        top = dict(
            counts.filter(col("count") > min_hits)
            .orderBy(desc("count"))
            .take(limit + 1)
        )
        threshold = max(top.pop(None, 0) / limit, min_hits)
        return cls(
            keys,
            {key: math.ceil(n / threshold) for key, n in top.items() if n > threshold},
        )

    def __bool__(self) -> bool:
        return bool(self.ways)

    @property
    def join_keys(self) -> list[str]:
        """The columns on which to join the outputs of `spread` and `replicate`."""
        return [*self.keys, self.salt] if self else list(self.keys)

    def _with_ways(self, df: DataFrame) -> DataFrame:
        """Add the salt count for each row's key, which is 1 unless the key is hot."""
        schema = f"{_KEY_HASH} bigint, {_SALT_COUNT} int"
        salt_counts = broadcast(
            create_literal_df(df.sparkSession, self.ways.items(), schema)
        )
        hashed = df.withColumn(_KEY_HASH, xxhash64(*self.keys))
        return (
            hashed.join(salt_counts, _KEY_HASH, "left")
            .drop(_KEY_HASH)
            .fillna({_SALT_COUNT: 1})
        )

    def flag(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column indicating whether each row's key is hot."""
        return (
            self._with_ways(df)
            .withColumn(flag_col, col(_SALT_COUNT) > 1)
            .drop(_SALT_COUNT)
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """Salt rows with hot keys by their input partition id.

        Unlike a row hash, this separates exact duplicates. Unlike a random salt, it is stable
        across task retries.
        """
        if not self:
            return df
        salt = spark_partition_id() % col(_SALT_COUNT)
        return self._with_ways(df).withColumn(self.salt, salt).drop(_SALT_COUNT)

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate rows with hot keys once per salt value."""
        if not self:
            return df
        salts = explode(sequence(lit(0), col(_SALT_COUNT) - 1))
        return self._with_ways(df).withColumn(self.salt, salts).drop(_SALT_COUNT)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a `lookup` table with few rows per key.

    Broadcasts the lookup table if it is small enough; otherwise uses a shuffle join with the hot
    keys salted. If `df` is expensive to compute, pass a cheaper DataFrame with the same keys as
    `key_source` for hot-key detection.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup keeps no unmatched table rows, so it can't be a {how} join"
        )
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    spark = df.sparkSession
    hot_keys = HotKeys.find(df if key_source is None else key_source, keys)
    replicated = hot_keys.replicate(lookup)
    if estimate_size_bytes(lookup) <= shuffle_partitions(spark) * broadcast_limit(
        spark
    ):
        # Each lookup partition fits in memory, so use a shuffle hash join to avoid sorting.
        replicated = replicated.hint("shuffle_hash")
    return (
        hot_keys.spread(df)
        .join(replicated, hot_keys.join_keys, how)
        .drop(hot_keys.salt)
    )


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames, either of which may have hot keys.

    Each side is salted for its own hot keys and replicated for the other's, so a key that is hot on
    both sides is distributed across every pair of salt values.
    """
    hot_left = HotKeys.find(left, keys)
    hot_right = replace(HotKeys.find(right, keys), salt="_right_salt")
    salt_cols = [hot_keys.salt for hot_keys in (hot_left, hot_right) if hot_keys]
    return (
        hot_right.replicate(hot_left.spread(left))
        .join(hot_left.replicate(hot_right.spread(right)), [*keys, *salt_cols])
        .drop(*salt_cols)
    )


def with_group_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each row to its group's single summary row, dropping unmatched rows.

    If `by` is empty, the summary covers the whole table and is attached as a scalar subquery.
    """
    if by:
        return lookup_join(df, summary, by, "inner")
    with_summary = df.withColumn("_summary", summary.select(struct("*")).scalar())
    return with_summary.filter(col("_summary").isNotNull()).select(
        *df.columns, "_summary.*"
    )
