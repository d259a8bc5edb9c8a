"""Fraud breakdowns by account type and time. Null labels are treated as non-fraud."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lead,
    lit,
    sequence,
    try_divide,
    when,
)

from tillstone.plans.warehouse.dimensions import account_type_id, account_type_name
from tillstone.plans.warehouse.views import fraud_counts


def by_account_types(transactions: DataFrame) -> DataFrame:
    """Aggregate fraud by sender account type, receiver account type and transaction type."""
    account_type_columns = [
        account_type_name(account_type_id(col(f"{role}_name"))).alias(f"{role}_type")
        for role in ("sender", "receiver")
    ]
    return transactions.groupBy(*account_type_columns, "transaction_type").agg(
        *fraud_counts(),
        F.sum(when(col("is_fraud"), col("amount")).otherwise(0.0)).alias(
            "fraud_amount"
        ),
        count_distinct("receiver_name").alias("receivers"),
    )


def time_cube(transactions: DataFrame) -> DataFrame:
    """Build a cube of volume, amount and fraud by week, hour of day and type. Nulls mark subtotals.

    Pre-aggregating to the finest grain avoids expanding every transaction into eight grouping sets.
    """
    dimensions = ["sim_week", "hour_of_day", "transaction_type"]
    measures = {
        "total_count": count("*"),
        "total_amount": F.sum("amount"),
        "fraud_count": count_if("is_fraud"),
    }
    return (
        transactions.groupBy(*dimensions)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .cube(*dimensions)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumn("fraud_rate", col("fraud_count") / col("total_count"))
    )


def daily_spikes(
    transactions: DataFrame, lookback_days: int = 7, factor: float = 2
) -> DataFrame:
    """Build a gap-filled daily series and flag fraud above `factor` times the expected count.

    `expected_frauds` is the trailing fraud rate multiplied by the day's volume. The window
    functions process only one row per day.
    """
    day_window = Window.orderBy("sim_day")
    day = col("sim_day")
    volume = col("volume")
    frauds = col("fraud_count")
    active_days = (
        transactions.filter(isnotnull("step"))
        .groupBy(day)
        .agg(count("*").alias("volume"), count_if("is_fraud").alias("fraud_count"))
        .withColumn("last_quiet_day", coalesce(lead(day).over(day_window) - 1, day))
    )
    is_active = (col("filled_day") == day).cast("int")
    days = active_days.withColumn(
        "filled_day", explode(sequence(day, "last_quiet_day"))
    ).select(
        col("filled_day").alias("sim_day"),
        (volume * is_active).alias("volume"),
        (frauds * is_active).alias("fraud_count"),
    )
    lookback = day_window.rangeBetween(-lookback_days, -1)
    expected = try_divide(
        volume.cast("double") * F.sum(frauds).over(lookback),
        F.sum(volume).over(lookback),
    )
    return days.withColumn("expected_frauds", expected).withColumn(
        "is_spike", coalesce(frauds > factor * col("expected_frauds"), lit(False))
    )
