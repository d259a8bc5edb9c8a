"""Aggregate transactions and align them with the monthly calendar of the macro series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillstone.functions.calendar import FIRST_DATE, sim_day, step_month
from tillstone.plans.payments import CASH_OUT, TRANSFER


def _with_calendar(steps: DataFrame, start_date: date, unit: str) -> DataFrame:
    step = col("step")
    return steps.withColumns(
        {"month_start": step_month(step, start_date, unit), "sim_day": sim_day(step)}
    )


def step_calendar(
    transactions: DataFrame, start_date: date = FIRST_DATE, unit: str = "month"
) -> DataFrame:
    """Map each distinct transaction step to its month and simulation day."""
    return _with_calendar(transactions.select("step").distinct(), start_date, unit)


def step_activity(
    transactions: DataFrame, start_date: date = FIRST_DATE, unit: str = "month"
) -> DataFrame:
    """Aggregate count and total amount by step and type, adding the month and simulation day.

    This is the only scan of the transactions; the macro analyses all build on its result.
    """
    totals = transactions.groupBy("step", "transaction_type").agg(
        count("*").alias("transaction_count"), F.sum("amount").alias("total_amount")
    )
    return _with_calendar(totals, start_date, unit).select(
        "step",
        "transaction_type",
        "month_start",
        "sim_day",
        "transaction_count",
        "total_amount",
    )


def monthly_totals(activity: DataFrame) -> DataFrame:
    """Roll up step activity by month and transaction type."""
    totals = [F.sum(name).alias(name) for name in ("transaction_count", "total_amount")]
    return activity.groupBy("month_start", "transaction_type").agg(*totals)


def monthly_cash_out_volume(activity: DataFrame) -> DataFrame:
    """Return the cash-out count per month, omitting months with no cash-outs."""
    cash_outs = monthly_totals(activity).filter(col("transaction_type") == CASH_OUT)
    return cash_outs.select(
        "month_start", col("transaction_count").alias("cash_out_volume")
    )


def monthly_transfer_amount(activity: DataFrame) -> DataFrame:
    """Return the total transfer amount per month, omitting months with no transfers."""
    transfers = monthly_totals(activity).filter(col("transaction_type") == TRANSFER)
    return transfers.select("month_start", col("total_amount").alias("transfer_amount"))
