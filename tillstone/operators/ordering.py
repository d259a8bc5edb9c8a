"""Exact order statistics without sorting a whole group in one task.

The value range is split at approximate quantiles into buckets of roughly equal size. Each bucket is
sorted independently, and a small table of bucket totals provides its offset. The boundaries only
balance the load: the results are exact wherever they fall. A heavily skewed value gets its own
bucket, which needs no sorting.

Values must be numeric, and neither they nor the grouping columns may be null.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import partial, reduce
from operator import or_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    rank,
    spark_partition_id,
    when,
)

from tillstone.execution import run_in_parallel
from tillstone.operators.joins import fits_broadcast, lookup_join
from tillstone.session import shuffle_partitions
from tillstone.sources.scratch import materialize, materialize_with_metrics

_BUCKETS_PER_TASK = 8
_SAMPLES_PER_BUCKET = 100
_ROWS_PER_TASK = 500_000


def _materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a large, narrow input so that its filters and joins run only once."""
    return rows if fits_broadcast(rows) else materialize(rows)


def _quantile_boundaries(df: DataFrame) -> list[list[float]]:
    """Compute approximate quantiles for each column from a sample of bounded size."""
    num_buckets = _BUCKETS_PER_TASK * shuffle_partitions(df.sparkSession)
    if not fits_broadcast(df):
        row_count = df.count()
        num_buckets = max(num_buckets, 2 * row_count // _ROWS_PER_TASK)
        sample_size = num_buckets * _SAMPLES_PER_BUCKET
        df = df.sample(fraction=sample_size / max(row_count, sample_size), seed=0)
    probabilities = expr(
        f"array({', '.join(f'{i / num_buckets!r}d' for i in range(1, num_buckets))})"
    )
    quantiles = [
        percentile_approx(name, probabilities, 4 * num_buckets) for name in df.columns
    ]
    return [boundaries or [0.0] for boundaries in df.agg(*quantiles).first()]


def with_range_buckets(
    rows: DataFrame, bucket_cols: Mapping[str, str], among: Column | None = None
) -> DataFrame:
    """Add an ascending range bucket ID for each value column.

    `bucket_cols` maps value columns to output column names. Buckets are balanced over the rows
    matching `among`, or over all rows if it is omitted.
    """
    # Adding zero normalizes -0.0 to 0.0; the two would otherwise sort as different values.
    values = {
        name: col(value).cast("double") + 0.0 for value, name in bucket_cols.items()
    }
    values_df = (
        (rows if among is None else rows.filter(among))
        .withColumns(values)
        .select(*values)
    )
    for (name, value), boundaries in zip(
        values.items(), _quantile_boundaries(values_df)
    ):
        edges = {
            edge + 0.0 for b in boundaries for edge in (b, math.nextafter(b, math.inf))
        }
        splits = sorted(edges | {-math.inf, math.inf})
        bucketizer = Bucketizer(splits=splits, inputCol="_value", outputCol="_bucket")
        rows = bucketizer.transform(rows.withColumn("_value", value)).select(
            *rows.columns, col("_bucket").cast("int").alias(name)
        )
    return rows


def _bucket_totals(
    df: DataFrame,
    by: Sequence[str],
    bucket_col: str,
    counters: Mapping[str, Column],
    *extra_aggs,
) -> DataFrame:
    """Sum each counter per group and bucket, over preceding buckets and over the whole group."""
    window = Window.partitionBy(*by)
    totals = df.groupBy(*by, bucket_col).agg(
        *(F.sum(counter).alias(name) for name, counter in counters.items()), *extra_aggs
    )
    return totals.withColumns(
        {
            f"{name}_before": F.sum(name).over(window.orderBy(bucket_col)) - col(name)
            for name in counters
        }
        | {f"{name}_total": F.sum(name).over(window) for name in counters}
    )


def running_counts(
    rows: DataFrame,
    value: str,
    by: Sequence[str] = (),
    flags: Mapping[str, Column] | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Return one row per group and distinct value, with `rows`, `rows_before` and `rows_total`.

    These count the group's rows equal to the value, below it and in total. Each of `flags` adds the
    same three counts, under its own name, for the rows where it is true.

    `keep` is a predicate on those counts. It is first applied to whole buckets to prune rows before
    the shuffle, so it must be true for a bucket whenever it is true for any value in that bucket.

    Values are aggregated after a single shuffle, with a partition count that scales with the data,
    so per-task memory doesn't grow with the input. A single-value bucket is shuffled as one row.
    """
    flags = flags or {}
    predicate = lit(True) if keep is None else keep
    flagged = rows.select(
        *by, value, *(flag.alias(f"_{name}") for name, flag in flags.items())
    )
    counters = {"rows": lit(1)} | {
        name: when(col(f"_{name}"), 1).otherwise(0) for name in flags
    }
    bucketed = with_range_buckets(_materialize_if_large(flagged), {value: "_slice"})
    single_value = when(F.min(value) == F.max(value), F.min(value)).alias(value)
    totals, metrics = materialize_with_metrics(
        _bucket_totals(bucketed, by, "_slice", counters, single_value).filter(
            predicate
        ),
        to_sort=F.sum(when(isnull(value), col("rows")).otherwise(1)),
    )

    keys = [*by, "_slice"]
    multi_value_df = lookup_join(
        bucketed, totals.filter(isnull(value)).select(*keys), keys, "left_semi"
    )
    single_value_df = totals.filter(isnotnull(value)).select(*keys, value, *counters)
    candidates = (
        multi_value_df.withColumns(counters)
        .select(single_value_df.columns)
        .union(single_value_df)
    )
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil((metrics["to_sort"] or 0) / _ROWS_PER_TASK)
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(value)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    value_counts = (
        candidates.repartition(num_partitions, *keys)
        .groupBy(*keys, value)
        .agg(*(F.sum(name).alias(name) for name in counters))
        .withColumns(
            {f"_{name}": F.sum(name).over(window) - col(name) for name in counters}
        )
    )
    return (
        lookup_join(
            value_counts,
            totals.drop(value, *counters),
            keys,
            "inner",
            key_source=multi_value_df,
        )
        .withColumns(
            {
                f"{name}_before": col(f"{name}_before") + col(f"_{name}")
                for name in counters
            }
        )
        .drop("_slice", *(f"_{name}" for name in counters))
        .filter(predicate)
    )


def count_above(name: str) -> Column:
    """Return the named count strictly above the row's value in a `running_counts` result."""
    return col(f"{name}_total") - col(f"{name}_before") - col(name)


def exact_percentiles(
    rows: DataFrame,
    value: str,
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    flags: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the `percentile` per group and `probability`, interpolated at position p * (n - 1).

    `lower_value` is the value at or just before that position. `rows_above` counts the rows
    strictly above it, and `<flag>_above` counts those where the flag is true.

    Positions use decimal arithmetic, so a percentile that falls exactly on a row is never missed
    due to floating-point error. Only buckets that contain a requested position are sorted.
    """

    def position(probability: Column) -> Column:
        return probability * (col("rows_total") - 1)

    def covers_position(probability: Column) -> Column:
        start = col("rows_before")
        target = position(probability)
        return (start <= ceil(target)) & (floor(target) < start + col("rows"))

    decimal_probs = [
        lit(Decimal(str(p))).cast("decimal(13, 12)") for p in probabilities
    ]
    candidates = running_counts(
        rows, value, by, flags, keep=reduce(or_, map(covers_position, decimal_probs))
    )
    probability = col("probability")
    fraction = F.max(position(probability) % 1).cast("double")
    return (
        candidates.withColumn("probability", explode(array(*decimal_probs)))
        .filter(covers_position(probability))
        .groupBy(*by, probability)
        .agg(
            (F.min(value) + (F.max(value) - F.min(value)) * fraction).alias(
                "percentile"
            ),
            F.min(value).alias("lower_value"),
            *(
                F.max(count_above(name)).alias(f"{name}_above")
                for name in ["rows", *(flags or {})]
            ),
        )
        .withColumn("probability", probability.cast("double"))
    )


def percentile_columns(
    rows: DataFrame,
    value: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Pivot `exact_percentiles` to one row per group, with a column for each named probability."""
    columns = [
        F.max(when(col("probability") == p, col("percentile"))).alias(name)
        for name, p in probabilities.items()
    ]
    percentiles = exact_percentiles(rows, value, list(probabilities.values()), by)
    return percentiles.groupBy(*by).agg(*columns)


def with_average_ranks(
    rows: DataFrame, rank_cols: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add the named 1-based rank for each value column in `rank_cols`, averaging tied ranks."""
    bucket_cols = {value: f"_slice_{rank_col}" for value, rank_col in rank_cols.items()}
    bucketed = with_range_buckets(_materialize_if_large(rows), bucket_cols)

    def compute_offsets(value: str) -> DataFrame:
        is_single_value = (F.min(value) == F.max(value)).alias("_tied")
        counters = {"_rows": lit(1)}
        return materialize(
            _bucket_totals(bucketed, by, bucket_cols[value], counters, is_single_value)
        )

    actions = [partial(compute_offsets, value) for value in rank_cols]
    ranked = bucketed
    for (value, rank_col), offsets in zip(
        rank_cols.items(), run_in_parallel(rows.sparkSession, *actions)
    ):
        keys = [*by, bucket_cols[value]]
        # Salt single-value buckets to avoid skew: their rank is known without colocating the rows.
        salt = when(col("_tied"), spark_partition_id())
        window = Window.partitionBy(*keys, "_spread").orderBy(value)
        min_plus_max_rank = when(col("_tied"), 1 + col("_rows")).otherwise(
            rank().over(window) + count("*").over(window)
        )
        ranked = (
            lookup_join(ranked, offsets, keys, "inner", key_source=bucketed)
            .withColumn("_spread", salt)
            .select(
                *ranked.columns,
                (col("_rows_before") + min_plus_max_rank / 2).alias(rank_col),
            )
        )
    return ranked.drop(*bucket_cols.values())
