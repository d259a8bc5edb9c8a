"""Queries that build the transaction report and its tables from the payments in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstone.functions.probability import zero_below
from tillstone.operators.regression import fit_line
from tillstone.plans.payments import (
    all_not_null,
    read_all_transactions,
    read_loadable_transactions,
)
from tillstone.plans.transactions import daily, distributions
from tillstone.plans.transactions.distributions import (
    AmountDistribution,
    DrainDistribution,
)
from tillstone.plans.transactions.drift import weekly_drift
from tillstone.plans.transactions.report import write_transaction_report
from tillstone.sources.scratch import new_scratch_folder
from tillstone.sources.tables import input_path


def transaction_analysis(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the transaction report, and return its panel of daily volume, amount and fraud."""
    payments_path = input_path(data_folder, "payments")
    report = write_transaction_report(
        spark, payments_path, new_scratch_folder(spark, "report")
    )
    return report.table("daily_panel")


def _daily_totals(spark: SparkSession, data_folder: str) -> DataFrame:
    return daily.daily_totals(read_loadable_transactions(spark, data_folder))


def daily_volume(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count transactions per day and type."""
    return daily.daily_volume(_daily_totals(spark, data_folder))


def daily_mean_amount(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the mean amount per day and type."""
    return daily.daily_mean_amount(_daily_totals(spark, data_folder))


def daily_fraud(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count fraudulent transactions per day, omitting days without fraud."""
    return daily.daily_fraud(_daily_totals(spark, data_folder))


def amounts_for_types(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the amount of every transfer and cash-out."""
    return distributions.amounts_for_types(
        read_loadable_transactions(spark, data_folder)
    )


def drain_values(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return all non-null balance drains."""
    return distributions.drain_values(read_loadable_transactions(spark, data_folder))


def lognormal_fit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit log-normal distributions to transfer and cash-out amounts, and report goodness of fit."""
    return AmountDistribution(
        read_loadable_transactions(spark, data_folder)
    ).lognormal_fit()


def fitted_normal_curve(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the normal curves fitted to the log amounts of transfers and of cash-outs."""
    return AmountDistribution(
        read_loadable_transactions(spark, data_folder)
    ).normal_curve()


def amount_kde(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return kernel density estimates of the log amounts of transfers and of cash-outs."""
    return AmountDistribution(
        read_loadable_transactions(spark, data_folder)
    ).kernel_density()


def approx_amount_density(spark: SparkSession, data_folder: str) -> DataFrame:
    """Approximate the KDE of log amount by type and fraud label, to within 1% of each peak."""
    return distributions.density_by_type_and_label(
        read_all_transactions(spark, data_folder)
    )


def drain_histogram(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute a histogram of balance drains with 50 equal-width bins."""
    return DrainDistribution(read_loadable_transactions(spark, data_folder)).histogram()


def drain_kde(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the kernel density estimate of balance drains, scaled to the histogram's counts."""
    return DrainDistribution(
        read_loadable_transactions(spark, data_folder)
    ).kernel_density()


def drain_inconsistency_rate(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the percentage of drains outside [-1, 1], before and after subtracting the amount."""
    return distributions.drain_inconsistency(
        read_loadable_transactions(spark, data_folder)
    )


def balance_amount_relationship(spark: SparkSession, data_folder: str) -> DataFrame:
    """Regress amount on the sender's opening balance and report correlations, by type and label."""
    group_cols = ["transaction_type", "is_fraud"]
    labelled = read_all_transactions(spark, data_folder).filter(
        all_not_null(*group_cols)
    )
    fits = fit_line(labelled, "old_balance_sender", "amount", group_cols, spearman=True)
    return fits.withColumn("ols_pvalue", zero_below(col("ols_pvalue"), 1e-12))


def weekly_distribution_drift(spark: SparkSession, data_folder: str) -> DataFrame:
    """Test each type's amounts and balance drains for week-over-week distribution drift."""
    return weekly_drift(read_loadable_transactions(spark, data_folder))
