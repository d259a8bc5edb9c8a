"""Daily volume, mean amount and fraud counts, all derived from the single-scan `daily_totals`."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, nullif

DAY_AND_TYPE = ("sim_day", "transaction_type")


def daily_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate `volume`, `total_amount` and `fraud_count` for each day and type in the input."""
    return transactions.groupBy(*DAY_AND_TYPE).agg(
        count("*").alias("volume"),
        F.sum("amount").alias("total_amount"),
        count_if("is_fraud").alias("fraud_count"),
    )


def daily_volume(totals: DataFrame) -> DataFrame:
    return totals.select(*DAY_AND_TYPE, "volume")


def daily_mean_amount(totals: DataFrame) -> DataFrame:
    return daily_panel(totals).select(*DAY_AND_TYPE, "mean_amount")


def daily_fraud(totals: DataFrame) -> DataFrame:
    """Sum fraud counts per day across all types. Days without fraud are omitted, not zero-filled."""
    with_fraud = totals.filter(col("fraud_count") > 0)
    return with_fraud.groupBy("sim_day").agg(F.sum("fraud_count").alias("fraud_count"))


def daily_panel(totals: DataFrame) -> DataFrame:
    """Combine the three daily series in one table. `day_fraud_count` is null on fraud-free days."""
    day_fraud = F.sum("fraud_count").over(Window.partitionBy("sim_day"))
    return totals.select(
        *DAY_AND_TYPE,
        "volume",
        (col("total_amount") / col("volume")).alias("mean_amount"),
        nullif(day_fraud, lit(0)).alias("day_fraud_count"),
    )
