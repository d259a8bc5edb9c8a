"""Fraud summary metrics. Rates are percentages of labelled rows.

All metrics except the percentiles are derived from `label_totals`, which needs a single scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, try_divide, when

from tillstone.operators.ordering import percentile_columns
from tillstone.plans.payments import all_not_null
from tillstone.sources.scratch import materialize

CLASSES = {"fraud": True, "non_fraud": False}
AMOUNT_PERCENTILES = {"median_amount": 0.5, "p95_amount": 0.95}


def label_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate counts and sums by transaction type and fraud label."""
    return transactions.groupBy("transaction_type", "is_fraud").agg(
        count("*").alias("rows"),
        count("amount").alias("amounts"),
        F.sum("amount").alias("total_amount"),
        count_if(col("new_balance_sender") == 0).alias("senders_at_zero"),
        count_if(col("new_balance_receiver") == 0).alias("receivers_at_zero"),
    )


def _sum_if(condition: Column, column: str) -> Column:
    return F.sum(when(condition, col(column)).otherwise(0))


def _fraud_percentage() -> Column:
    is_fraud = col("is_fraud")
    return (
        try_divide(_sum_if(is_fraud, "rows"), _sum_if(is_fraud.isNotNull(), "rows"))
        * 100
    )


def overall_fraud_rate(totals: DataFrame) -> DataFrame:
    """Return the overall fraud rate in one row. The rate is null if no rows are labelled."""
    return totals.agg(_fraud_percentage().alias("overall_fraud_rate"))


def fraud_rate_given_type(totals: DataFrame) -> DataFrame:
    """Return the fraud rate per non-null type. The rate is null for types with no labelled rows."""
    valid = totals.filter(isnotnull("transaction_type"))
    return valid.groupBy("transaction_type").agg(
        _fraud_percentage().alias("p_fraud_given_type")
    )


def zero_balance_shares(totals: DataFrame) -> DataFrame:
    """Return the percentages of fraud cases leaving a sender or receiver balance of exactly 0."""

    def to_percentage(column: str) -> Column:
        return try_divide(F.sum(column), F.sum("rows")) * 100

    return totals.filter("is_fraud").agg(
        to_percentage("senders_at_zero").alias("pct_fraud_new_balance_orig_zero"),
        to_percentage("receivers_at_zero").alias("pct_fraud_new_balance_dest_zero"),
    )


def amount_stats(transactions: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the mean, exact median and exact 95th percentile amount for each class present."""
    labelled = transactions.filter(all_not_null("is_fraud", "amount"))
    percentiles = percentile_columns(
        labelled, "amount", AMOUNT_PERCENTILES, ["is_fraud"]
    )
    mean = try_divide(F.sum("total_amount"), F.sum("amounts"))
    return (
        totals.groupBy("is_fraud")
        .agg(mean.alias("mean_amount"))
        .join(percentiles, "is_fraud")
    )


def fraud_summary(transactions: DataFrame) -> DataFrame:
    """Return all summary metrics in long format.

    A class with no rows has null metrics. Empty input produces an empty result.
    """
    totals = materialize(label_totals(transactions))
    stats = materialize(amount_stats(transactions, totals))

    def unpivot_metrics(wide_df: DataFrame, group: str | None = None) -> DataFrame:
        with_group = (
            wide_df.withColumn("metric_group", lit(group)) if group else wide_df
        )
        return with_group.unpivot("metric_group", None, "metric", "metric_value")

    by_type = fraud_rate_given_type(totals).withColumnRenamed(
        "transaction_type", "metric_group"
    )
    summary = (
        unpivot_metrics(overall_fraud_rate(totals), "overall")
        .union(unpivot_metrics(zero_balance_shares(totals), "fraud"))
        .union(unpivot_metrics(by_type))
    )
    for group, label in CLASSES.items():
        class_df = stats.filter(col("is_fraud") == label).drop("is_fraud")
        metrics = class_df.agg(
            *(F.max(name).alias(f"{name}_{group}") for name in class_df.columns)
        )
        summary = summary.union(unpivot_metrics(metrics, group))
    return summary.filter(totals.exists()).select(
        "metric", "metric_group", "metric_value"
    )
