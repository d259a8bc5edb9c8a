"""Fit a two-component log-normal mixture to the amounts of a transaction type.

Expectation-maximisation (EM) can need thousands of iterations. Spark therefore aggregates the log
amounts in one pass to a count, mean and variance per bin, and EM runs on those aggregates. Bins
are much narrower than the minimum standard deviation. The logarithm of a double is below 710,
which bounds the number of bins regardless of the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, floor, log1p, var_pop

from tillstone.plans.transactions.distributions import (
    FRAUD_PRONE_TYPES,
    amounts_for_types,
)
from tillstone.sources.tables import create_literal_df

MIN_SIGMA = 0.1
MIN_DISTINCT_VALUES = 100

_BIN_WIDTH = MIN_SIGMA / 20
_CONVERGENCE_TOLERANCE = 1e-10
_MAX_ITERATIONS = 20_000


def fit_gaussian_mixture(
    counts: np.ndarray, means: np.ndarray, variances: np.ndarray
) -> list[tuple[float, float, float]]:
    """Fit two components to ascending bins and return their (weight, mu, sigma), sorted by mu."""
    bin_weights = counts / counts.sum()
    weight = np.array([[0.5], [0.5]])
    mu = means[np.searchsorted(bin_weights.cumsum(), [[0.25], [0.75]])]
    if mu[0] == mu[1]:
        # Break symmetry: identically initialised components would never separate.
        mu = mu + [[-_BIN_WIDTH], [_BIN_WIDTH]]
    overall_stddev = np.sqrt(
        bin_weights @ ((means - bin_weights @ means) ** 2 + variances)
    )
    sigma = np.full((2, 1), max(overall_stddev, MIN_SIGMA))

    log_likelihood = -np.inf
    for _ in range(_MAX_ITERATIONS):
        log_joint = np.log(weight / sigma) - ((means - mu) ** 2 + variances) / (
            2 * sigma**2
        )
        log_density = np.logaddexp(*log_joint)
        prev_log_likelihood = log_likelihood
        log_likelihood = bin_weights @ log_density
        if log_likelihood - prev_log_likelihood < _CONVERGENCE_TOLERANCE:
            break
        responsibilities = np.exp(log_joint - log_density) * bin_weights
        weight = responsibilities.sum(axis=1, keepdims=True)
        mu = (responsibilities * means).sum(axis=1, keepdims=True) / weight
        scatter = (responsibilities * ((means - mu) ** 2 + variances)).sum(
            axis=1, keepdims=True
        )
        sigma = np.maximum(np.sqrt(scatter / weight), MIN_SIGMA)
    components = np.hstack([weight, mu, sigma])
    return [tuple(component) for component in components[mu.ravel().argsort()].tolist()]


def fit_amount_mixtures(
    transactions: DataFrame, types: Sequence[str] = FRAUD_PRONE_TYPES
) -> DataFrame:
    """Fit two Gaussian components to ln(1 + amount) for each type with enough distinct amounts."""
    values = (
        amounts_for_types(transactions, types)
        .where(col("amount") > 0)
        .select("transaction_type", log1p("amount").alias("value"))
    )
    bins = (
        values.groupBy(
            "transaction_type", floor(col("value") / _BIN_WIDTH).alias("cell")
        )
        .agg(
            count("*").alias("n"),
            avg("value").alias("mu"),
            var_pop("value").alias("var"),
        )
        .toArrow()
        .to_pandas()
    )

    def has_enough_distinct_values(name: str, num_nonempty_bins: int) -> bool:
        type_values = values.where(col("transaction_type") == name)
        return num_nonempty_bins >= MIN_DISTINCT_VALUES or (
            type_values.distinct().count() >= MIN_DISTINCT_VALUES
        )

    fits = []
    for name, type_bins in bins.sort_values("cell").groupby("transaction_type"):
        if has_enough_distinct_values(name, len(type_bins)):
            components = fit_gaussian_mixture(
                *(type_bins[column].to_numpy() for column in ("n", "mu", "var"))
            )
            fits += [
                (name, i, int(type_bins["n"].sum()), *fit)
                for i, fit in enumerate(components, 1)
            ]
    return create_literal_df(
        transactions.sparkSession,
        fits,
        "transaction_type string, component_no int, n bigint, "
        "weight double, mu double, sigma double",
    )
