"""Histograms, kernel densities and normal fits, as small tables ready to plot.

Each takes the per-group output of `summary_statistics`, so they can share one aggregation pass.
The value and grouping columns must not contain nulls.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate, repeat
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    rint,
    sequence,
    skewness,
    sqrt,
    stddev_pop,
    when,
)

from tillstone.functions.probability import (
    SQRT_TWO_PI,
    normal_cdf,
    normal_density,
    polynomial,
    zero_below,
)
from tillstone.operators.joins import with_group_summary
from tillstone.operators.ordering import running_counts
from tillstone.sources.scratch import materialize

CELLS_PER_BANDWIDTH = 32
FULL_PRECISION_TERMS = 10


def summary_statistics(
    df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n`, mean `mu`, population stddev `sigma`, `lo`, `hi` and `skewness` per group."""
    has_variance = F.min(value_col) < F.max(value_col)
    summary = df.groupBy(*by).agg(
        F.count("*").alias("n"),
        avg(value_col).alias("mu"),
        when(has_variance, stddev_pop(value_col)).otherwise(0.0).alias("sigma"),
        F.min(value_col).alias("lo"),
        F.max(value_col).alias("hi"),
        when(has_variance, skewness(value_col)).alias("skewness"),
    )
    return materialize(summary.filter(col("n") > 0))


def _indices(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _with_grid(df: DataFrame, start: Column, end: Column, points: int) -> DataFrame:
    """Repeat each row for `points` evenly spaced values of `x`, including both endpoints."""
    indexed = df.withColumn("point_no", _indices(points))
    return indexed.withColumn(
        "x", start + col("point_no") * (end - start) / (points - 1)
    )


def normal_curve(
    summary: DataFrame, by: Sequence[str] = (), points: int = 400
) -> DataFrame:
    """Evaluate each group's fitted normal density from `lo` to `hi`; all zeros if `sigma` is 0."""
    sigma = col("sigma")
    density = zero_below(normal_density(col("x"), col("mu"), sigma), 1e-300)
    return _with_grid(summary, col("lo"), col("hi"), points).select(
        *by, "point_no", "x", when(sigma > 0, density).otherwise(0.0).alias("density")
    )


def normal_ks_distance(
    df: DataFrame, value_col: str, summary: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute each group's exact Kolmogorov-Smirnov distance to its fitted normal distribution.

    Groups with zero variance are omitted.
    """
    fit_params = summary.filter(col("sigma") > 0).select(*by, "mu", "sigma")
    ecdf_lower = col("rows_before") / col("rows_total")
    ecdf_upper = (col("rows_before") + col("rows")) / col("rows_total")
    cdf = col("fitted")
    return (
        with_group_summary(running_counts(df, value_col, by), fit_params, by)
        .withColumn("z", (col(value_col) - col("mu")) / col("sigma"))
        .withColumn("fitted", normal_cdf(col("z")))
        .groupBy(*by)
        .agg(F.max(greatest(ecdf_upper - cdf, cdf - ecdf_lower)).alias("ks_distance"))
    )


def histogram(
    df: DataFrame,
    value_col: str,
    summary: DataFrame,
    by: Sequence[str] = (),
    bins: int = 50,
) -> DataFrame:
    """Compute `row_count` for equal-width bins from minimum to maximum, including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. If all values are
    equal, the range is widened by 0.5 on each side.
    """
    margin = when(col("lo") == col("hi"), 0.5).otherwise(0.0)
    lower = col("lo") - margin
    upper = col("hi") + margin
    ranges = summary.select(
        *by, lower.alias("first"), ((upper - lower) / bins).alias("width")
    )
    start = col("first")
    width = col("width")
    bin_no = col("bin_no")

    bin_index = least(floor((col(value_col) - start) / width), lit(bins - 1)).cast(
        "int"
    )
    binned = with_group_summary(df.select(*by, value_col), ranges, by).select(
        *by, bin_index.alias("bin_no"), lit(1).alias("rows")
    )
    return (
        binned.unionByName(
            ranges.withColumn("bin_no", _indices(bins)), allowMissingColumns=True
        )
        .groupBy(*by, bin_no)
        .agg(
            F.max(start + bin_no * width).alias("lo"),
            F.max(start + (bin_no + 1) * width).alias("hi"),
            F.count("rows").alias("row_count"),
        )
    )


def kernel_density(
    df: DataFrame,
    value_col: str,
    summary: DataFrame,
    by: Sequence[str] = (),
    points: int = 200,
    margin: float = 3.0,
    terms: int = FULL_PRECISION_TERMS,
) -> DataFrame:
    """Estimate each group's Gaussian kernel `density` from all its rows, using Scott's bandwidth.

    The curve extends `margin` bandwidths beyond the values. Groups with zero variance are omitted.

    Uses a fast Gauss transform (Greengard and Strain, 1991) to avoid evaluating every row's kernel
    at every point. If u and z are the offsets of a row and a grid point from the centre of a narrow
    cell, in bandwidths, then exp(-(z-u)^2/2) = exp(-z^2/2) exp(-u^2/2) sum_k (zu)^k / k!, so a few
    moments per cell summarise all its rows. With the default number of `terms` the series is
    accurate to double precision; three terms are within 0.1% up to ten bandwidths from any row.
    """
    n, h = col("n"), col("h")
    bandwidth = col("sigma") * sqrt(n / (n - 1)) * F.pow(n, -0.2)
    groups = summary.filter(col("sigma") > 0).select(
        *by, "n", "lo", "hi", bandwidth.alias("h")
    )

    def offset_from_centre(position: Column) -> Column:
        return (position - col("lo")) / h - col("cell") / CELLS_PER_BANDWIDTH

    u, z = col("u"), col("z")
    powers = accumulate(repeat(u, terms - 1), mul, initial=col("damping"))
    moments = [
        (F.sum(power) / math.factorial(k)).alias(f"m{k}")
        for k, power in enumerate(powers)
    ]
    cells = (
        with_group_summary(df.select(*by, value_col), groups, by)
        .withColumn(
            "cell", rint((col(value_col) - col("lo")) / h * CELLS_PER_BANDWIDTH)
        )
        .withColumn("u", offset_from_centre(col(value_col)))
        .withColumn("damping", exp(-u * u / 2))
        .groupBy(*groups.columns, "cell")
        .agg(*moments)
    )
    kernels = exp(-z * z / 2) * polynomial(z, [col(f"m{k}") for k in range(terms)])
    return (
        _with_grid(cells, col("lo") - margin * h, col("hi") + margin * h, points)
        .withColumn("z", offset_from_centre(col("x")))
        .groupBy(*by, "point_no", "x")
        .agg(
            F.sum(greatest(kernels, lit(0.0)) / (n * h * SQRT_TWO_PI)).alias("density")
        )
    )
