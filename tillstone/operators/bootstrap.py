"""Compute confidence intervals for means with a single-pass Poisson bootstrap.

Sampling n of n rows requires all the rows in one place. Giving each row an independent Poisson(1)
weight in each resample is equivalent for large n (Chamandy et al., 2012), and each task then only
has to emit two partial sums per group and resample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    percentile,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
)

# One 64-bit random word gives four 16-bit draws.
_DRAWS_PER_WORD = 4
_ROWS_PER_BLOCK = 512


def _poisson_lookup_table() -> np.ndarray:
    """Return the Poisson(1) weight for each of the 65,536 equally likely draws."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)


def resampled_sums(
    df: DataFrame,
    value_col: str,
    group_col: str,
    id_col: str,
    resamples: int,
    seed: int = 0,
) -> DataFrame:
    """Return `weight` and weighted `total` per group and `resample` (0 is the original data).

    Each row's weights come from a SplitMix64 sequence seeded with a hash of its id, so they are
    deterministic across partitionings and task retries.
    """
    poisson_table = _poisson_lookup_table()
    block_rows = _ROWS_PER_BLOCK
    num_words = math.ceil(resamples / _DRAWS_PER_WORD)
    strides = np.arange(1, num_words + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )

    def generate_weights(row_seeds: np.ndarray) -> np.ndarray:
        state = row_seeds[:, None] + strides
        state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
        draws = (state ^ (state >> 31)).view(np.uint16)[:, :resamples]
        return poisson_table.take(draws).astype(np.float64)

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch["group"].dictionary_encode()
            for code, key in enumerate(groups.dictionary):
                group_rows = batch.filter(pa.array(groups.indices.to_numpy() == code))
                row_seeds = group_rows["start"].to_numpy()
                values = group_rows["value"].to_numpy()
                terms = np.stack([np.ones_like(values), values])
                sums = np.zeros((2, resamples + 1))
                sums[:, 0] = terms.sum(axis=1)
                for offset in range(0, len(values), block_rows):
                    block = slice(offset, offset + block_rows)
                    sums[:, 1:] += terms[:, block] @ generate_weights(
                        row_seeds[block].view(np.uint64)
                    )
                columns = [
                    pa.repeat(key, resamples + 1),
                    np.arange(resamples + 1),
                    *sums,
                ]
                yield pa.record_batch(columns, ["group", "resample", "weight", "total"])

    seeded_df = df.select(
        col(group_col).alias("group"),
        xxhash64(id_col, lit(seed)).alias("start"),
        col(value_col).cast("double").alias("value"),
    )
    schema = f"group {dict(seeded_df.dtypes)['group']}, resample bigint, weight double, total double"
    return (
        seeded_df.mapInArrow(sum_batches, schema)
        .groupBy(col("group").alias(group_col), "resample")
        .agg(F.sum("weight").alias("weight"), F.sum("total").alias("total"))
    )


def bootstrap_mean(
    df: DataFrame,
    value_col: str,
    group_col: str,
    id_col: str,
    resamples: int = 400,
    seed: int = 0,
) -> DataFrame:
    """Return `n`, `mean`, `std_error` and the 95% CI per group. Inputs must not contain nulls."""
    is_original = col("resample") == 0
    mean = try_divide("total", "weight")
    resampled_mean = when(~is_original, mean)
    return (
        resampled_sums(df, value_col, group_col, id_col, resamples, seed)
        .groupBy(group_col)
        .agg(
            F.max(when(is_original, col("weight"))).cast("bigint").alias("n"),
            F.max(when(is_original, mean)).alias("mean"),
            stddev_samp(resampled_mean).alias("std_error"),
            percentile(resampled_mean, 0.025).alias("ci_low"),
            percentile(resampled_mean, 0.975).alias("ci_high"),
        )
        .withColumn("ci_high", greatest("ci_low", "ci_high"))
    )
