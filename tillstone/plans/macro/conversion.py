"""Adjust amounts for inflation or convert them to euros using as-of joins."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, last, lit, max_by, struct, trunc, when

from tillstone.functions.calendar import FIRST_DATE, step_date
from tillstone.operators.joins import lookup_join
from tillstone.plans.macro import series
from tillstone.plans.macro.activity import monthly_totals
from tillstone.sources.scratch import materialize


def _daily_quotes(observations: DataFrame, series_id: str, day: Column) -> DataFrame:
    """Average the positive observations of a series into one `value` per `day`."""
    positive = series.filter_series(observations, series_id).filter(
        col("observed_value") > 0
    )
    return positive.groupBy(day.alias("day")).agg(series.mean_value().alias("value"))


def _join_quotes_as_of(days: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the latest `quote` on or before each distinct `day`, with no lookback limit.

    Both sides are first aggregated to one row per date, so the window size depends on the number
    of dates rather than the number of payments and observations.
    """
    timeline = (
        days.select("day", lit(True).alias("asked"))
        .unionByName(quotes, allowMissingColumns=True)
        .groupBy("day")
        .agg(F.max("asked").alias("asked"), F.max("value").alias("value"))
    )
    quote = when(isnotnull("value"), struct("day", "value"))
    latest_quote = last(quote, ignorenulls=True).over(Window.orderBy("day"))
    return (
        timeline.withColumn("quote", latest_quote)
        .filter("asked")
        .select("day", "quote")
    )


def adjust_for_inflation(
    activity: DataFrame, observations: DataFrame, base_month: date = FIRST_DATE
) -> DataFrame:
    """Convert monthly totals per type to `base_month` prices, or null if no CPI is available."""
    totals = materialize(
        monthly_totals(activity).withColumnRenamed("month_start", "day")
    )
    monthly_cpi = _daily_quotes(
        observations, series.PRICES, trunc("observation_date", "month")
    )
    base_cpi = (
        monthly_cpi.filter(col("day") <= base_month)
        .agg(max_by("value", "day"))
        .scalar()
    )
    return totals.join(_join_quotes_as_of(totals, monthly_cpi), "day").select(
        col("day").alias("month_start"),
        "transaction_type",
        col("total_amount").alias("nominal_amount"),
        col("quote.day").alias("cpi_month"),
        col("quote.value").alias("cpi"),
        (col("total_amount") * base_cpi / col("quote.value")).alias("real_amount"),
    )


def convert_to_euros(
    payments: DataFrame, observations: DataFrame, start_date: date = FIRST_DATE
) -> DataFrame:
    """Add each payment's date, as-of exchange rate and `amount_eur`. Each step is one hour."""
    rates = _daily_quotes(observations, series.EXCHANGE_RATE, col("observation_date"))
    with_dates = payments.withColumn("day", step_date(col("step"), start_date))
    return lookup_join(
        with_dates, materialize(_join_quotes_as_of(with_dates, rates)), ["day"]
    ).select(
        *payments.columns,
        col("day").alias("payment_date"),
        col("quote.day").alias("quote_date"),
        col("quote.value").alias("usd_eur"),
        (col("amount") / col("quote.value")).alias("amount_eur"),
    )
