"""Distributions of log amounts and balance drains, as tables ready to plot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, log1p, try_divide

from tillstone.functions.probability import zero_below
from tillstone.operators import density
from tillstone.operators.joins import with_group_summary
from tillstone.plans.payments import CASH_OUT, TRANSFER, all_not_null

# The transaction types used to move fraudulent funds.
FRAUD_PRONE_TYPES = (TRANSFER, CASH_OUT)

_BY_TYPE = ["transaction_type"]


def amounts_for_types(
    transactions: DataFrame, types: Sequence[str] = FRAUD_PRONE_TYPES
) -> DataFrame:
    """Return the type and amount of each transaction of the given types."""
    filtered = transactions.filter(col("transaction_type").isin(*types))
    return filtered.select("transaction_type", "amount")


def drain_values(transactions: DataFrame) -> DataFrame:
    """Return the `balance_drain` of each transaction that has both sender balances."""
    return transactions.select("balance_drain").filter(isnotnull("balance_drain"))


class AmountDistribution:
    """Distribution of ln(1 + amount) by type. Summary statistics are computed once and reused."""

    def __init__(
        self, transactions: DataFrame, types: Sequence[str] = FRAUD_PRONE_TYPES
    ):
        amounts = amounts_for_types(transactions, types).filter(col("amount") > -1)
        self._values = amounts.select(*_BY_TYPE, log1p("amount").alias("log_amount"))
        self._summary = density.summary_statistics(self._values, "log_amount", _BY_TYPE)

    def lognormal_fit(self) -> DataFrame:
        """Return the fitted parameters, with skewness and KS distance to assess goodness of fit."""
        distances = density.normal_ks_distance(
            self._values, "log_amount", self._summary, _BY_TYPE
        )
        return self._summary.join(distances, _BY_TYPE, "left")

    def normal_curve(self, points: int = 400) -> DataFrame:
        return density.normal_curve(self._summary, _BY_TYPE, points)

    def kernel_density(self, points: int = 200) -> DataFrame:
        curve = density.kernel_density(
            self._values, "log_amount", self._summary, _BY_TYPE, points
        )
        return curve.withColumn("density", zero_below(col("density"), 1e-12))


class DrainDistribution:
    """Distribution of signed balance drains. Summary statistics are computed once and reused."""

    def __init__(self, transactions: DataFrame, bins: int = 50):
        self._bins = bins
        self._values = drain_values(transactions)
        self._summary = density.summary_statistics(self._values, "balance_drain")

    def histogram(self) -> DataFrame:
        return density.histogram(
            self._values, "balance_drain", self._summary, bins=self._bins
        )

    def kernel_density(self, points: int = 200) -> DataFrame:
        """Return the kernel density estimate, scaled to the histogram's counts."""
        curve = density.kernel_density(
            self._values, "balance_drain", self._summary, points=points, margin=0
        )
        scaled = col("density") * col("n") * (col("hi") - col("lo")) / self._bins
        return with_group_summary(curve, self._summary, by=()).select(
            "point_no", "x", zero_below(scaled, 1e-9).alias("scaled_density")
        )


def density_by_type_and_label(transactions: DataFrame, points: int = 200) -> DataFrame:
    """Approximate the KDE of log amount by type and label, to within 1% of each curve's peak.

    A three-term series meets that tolerance with a third of the sums the exact version needs.
    """
    group_cols = ["transaction_type", "is_fraud"]
    values = transactions.filter(all_not_null(*group_cols) & (col("amount") >= 0))
    summary = density.summary_statistics(values, "log_amount", group_cols)
    return density.kernel_density(
        values, "log_amount", summary, group_cols, points, terms=3
    )


def drain_inconsistency(transactions: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Return the percentages of absolute drains and residuals (drain - amount) above `tolerance`.

    Any normal payment changes the balance, so only the residual indicates inconsistent records.
    """
    drain = col("balance_drain")

    def percent_above_tolerance(value: Column) -> Column:
        return try_divide(count_if(F.abs(value) > tolerance), count(drain)) * 100

    return transactions.agg(
        count(drain).alias("drain_rows"),
        percent_above_tolerance(drain).alias("drain_pct"),
        percent_above_tolerance(drain - col("amount")).alias("residual_pct"),
    )
