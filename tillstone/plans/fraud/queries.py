"""Fraud analysis queries over the payments in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.operators.bootstrap import bootstrap_mean
from tillstone.plans.fraud import breakdowns, outliers, summary, thresholds
from tillstone.plans.fraud.report import write_fraud_report
from tillstone.plans.payments import (
    all_not_null,
    read_all_transactions,
    read_loadable_transactions,
)
from tillstone.sources.scratch import new_scratch_folder
from tillstone.sources.tables import input_path


def fraud_analysis(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the fraud report and return its summary of rates, amounts and zero balances."""
    path = input_path(data_folder, "payments")
    return write_fraud_report(spark, path, new_scratch_folder(spark, "report")).table(
        "summary"
    )


def _label_totals(spark: SparkSession, data_folder: str) -> DataFrame:
    return summary.label_totals(read_loadable_transactions(spark, data_folder))


def overall_fraud_rate(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the percentage of labelled transactions that are fraudulent."""
    return summary.overall_fraud_rate(_label_totals(spark, data_folder))


def fraud_rate_given_type(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the percentage of labelled transactions that are fraudulent, per type."""
    return summary.fraud_rate_given_type(_label_totals(spark, data_folder))


def fraud_zero_balance_share(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the percentages of fraud cases that leave a zero sender or receiver balance."""
    return summary.zero_balance_shares(_label_totals(spark, data_folder))


def amount_stats_by_fraud(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the mean, median and 95th percentile amount for each fraud label."""
    transactions = read_loadable_transactions(spark, data_folder)
    return summary.amount_stats(transactions, summary.label_totals(transactions))


def drain_percentiles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the exact 75th, 90th, 95th and 99th percentiles of the absolute drain in one row."""
    return thresholds.drain_percentiles(read_loadable_transactions(spark, data_folder))


def fraud_tail_probability(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return four exact percentiles of the absolute drain and the fraud probability above each."""
    return thresholds.fraud_tail_probability(
        read_loadable_transactions(spark, data_folder)
    )


def approx_drain_percentiles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate absolute drain alert thresholds per type and overall, with bounded rank error."""
    return thresholds.approximate_thresholds(read_all_transactions(spark, data_folder))


def drain_threshold_curve(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the alert count, precision and recall at every drain threshold."""
    return thresholds.threshold_curve(read_all_transactions(spark, data_folder))


def fraud_rule_backtest(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return precision and recall for the source system's flag and for simple balance rules."""
    return thresholds.backtest_rules(read_all_transactions(spark, data_folder))


def fraud_by_account_types(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare customer-to-customer and customer-to-merchant fraud per transaction type."""
    return breakdowns.by_account_types(read_loadable_transactions(spark, data_folder))


def fraud_time_cube(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return volume, amount and fraud rate by week, hour of day and type, with all subtotals."""
    return breakdowns.time_cube(read_loadable_transactions(spark, data_folder))


def daily_fraud_spikes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare each day's fraud count with the count expected from the previous seven days."""
    return breakdowns.daily_spikes(read_all_transactions(spark, data_folder))


def log_amount_outliers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return transactions whose log amount is an outlier for their type."""
    outlier_rows = outliers.log_amount_outliers(
        read_all_transactions(spark, data_folder)
    )
    return outlier_rows.select(
        "source_id", "transaction_type", "amount", "z_score", "is_fraud"
    )


def joint_anomaly_scores(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute multivariate anomaly scores from amount, drain and remaining balance."""
    scored = outliers.joint_anomaly_scores(read_all_transactions(spark, data_folder))
    return scored.select("source_id", "transaction_type", "anomaly_score", "is_anomaly")


def bootstrap_mean_amount(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return bootstrap confidence intervals for the mean amount of each fraud label."""
    labelled = read_all_transactions(spark, data_folder).filter(
        all_not_null("is_fraud", "amount")
    )
    intervals = bootstrap_mean(labelled, "amount", "is_fraud", "source_id")
    return intervals.withColumnRenamed("mean", "mean_amount")
