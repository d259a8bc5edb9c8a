"""Correlation and least squares from mergeable moments, one result row per group.

A statistic is null when it is undefined because of too few rows or a constant variable.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    inline,
    isnotnull,
    lit,
    signum,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from tillstone.functions import matrix
from tillstone.functions.probability import correlation_p_value, zero_below
from tillstone.operators.ordering import with_average_ranks

# Predictors count as collinear when the determinant of their correlation matrix is below this.
_COLLINEARITY_TOLERANCE = 1e-12


def _varies(name: str) -> Column:
    return F.min(name) < F.max(name)


def pearson(x: str, y: str) -> Column:
    """Return the Pearson correlation aggregate of two columns whose nulls are in the same rows."""
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    # Rounding can put a perfect correlation just above or below 1, which the p-value would amplify.
    clamped = when(F.abs(r) > 1 - 1e-15, signum(r)).otherwise(r)
    return when((count(x) >= 3) & _varies(x) & _varies(y), clamped)


def fit_line(
    df: DataFrame, x: str, y: str, by: Sequence[str] = (), spearman: bool = False
) -> DataFrame:
    """Fit a simple linear regression of y on x over the rows where both are non-null.

    Returns `n`, `pearson`, `ols_slope`, `ols_intercept`, `r_squared` and `ols_pvalue`, and
    optionally `spearman`, the correlation of exact ranks, which costs a shuffle per variable.
    """
    df = df.select(*by, x, y).filter(isnotnull(x) & isnotnull(y))
    correlations = [pearson(x, y).alias("pearson")]
    if spearman:
        df = with_average_ranks(df, {x: "x_rank", y: "y_rank"}, by)
        correlations.append(pearson("x_rank", "y_rank").alias("spearman"))

    slope = when(pearson(x, y).isNotNull(), try_divide(covar_pop(x, y), var_pop(x)))
    fits = df.groupBy(*by).agg(
        count("*").alias("n"),
        *correlations,
        slope.alias("ols_slope"),
        (avg(y) - slope * avg(x)).alias("ols_intercept"),
    )
    r = col("pearson")
    p_value = zero_below(correlation_p_value(r, col("n")), 1e-300)
    return fits.withColumns({"r_squared": r * r, "ols_pvalue": p_value})


def fit_three_predictors(df: DataFrame, predictors: Sequence[str], y: str) -> DataFrame:
    """Regress y on three predictors and an intercept, over the rows that have all four values.

    Returns one row per `term` with `n`, its `coefficient`, its classical `std_error` and the fit's
    `r_squared`. The last three are null if there are fewer than five rows, y is constant, or the
    predictors are constant or collinear.
    """
    if len(predictors) != len(matrix.AXES):
        raise ValueError(f"expected three predictors, got {len(predictors)}")
    moments = df.dropna(subset=[*predictors, y]).agg(
        count("*").alias("n"),
        reduce(and_, map(_varies, [*predictors, y])).alias("all_vary"),
        array(*map(avg, predictors)).alias("means"),
        matrix.covariance_matrix([col(name) for name in predictors]).alias("xx"),
        array(*(covar_pop(name, y) for name in predictors)).alias("xy"),
        avg(y).alias("y_mean"),
        var_pop(y).alias("yy"),
    )
    n, means, xx, xy, yy = map(col, ("n", "means", "xx", "xy", "yy"))
    adjugate, scale, slopes = map(col, ("adjugate", "scale", "slopes"))

    determinant = matrix.determinant(xx)
    is_full_rank = (
        determinant > _COLLINEARITY_TOLERANCE * xx[0][0] * xx[1][1] * xx[2][2]
    )
    residual_variance = yy - matrix.dot(slopes, xy)
    solution = (
        moments.withColumn("adjugate", matrix.adjugate(xx))
        .withColumn(
            "scale", when((n >= 5) & col("all_vary") & is_full_rank, 1 / determinant)
        )
        .withColumn(
            "slopes", array(*(scale * entry for entry in matrix.matvec(adjugate, xy)))
        )
        .withColumn(
            "unexplained", when(residual_variance < 0, 0.0).otherwise(residual_variance)
        )
    )

    def build_term(name: str, coefficient: Column, variance_factor: Column) -> Column:
        return struct(
            lit(name).alias("term"),
            n,
            coefficient.alias("coefficient"),
            sqrt(try_divide(col("unexplained") * variance_factor, n - 4)).alias(
                "std_error"
            ),
            (1 - try_divide("unexplained", yy)).alias("r_squared"),
        )

    intercept = col("y_mean") - matrix.dot(slopes, means)
    terms = [
        build_term(
            "intercept", intercept, 1 + scale * matrix.quadratic_form(adjugate, means)
        ),
        *(
            build_term(name, slopes[i], scale * adjugate[i][i])
            for i, name in enumerate(predictors)
        ),
    ]
    return solution.select(inline(array(*terms)))
