"""Correlation and regression analyses of step activity against cleaned macro observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    isnotnull,
    lit,
    sequence,
    when,
)

from tillstone.functions.probability import zero_below
from tillstone.operators.regression import fit_line, fit_three_predictors, pearson
from tillstone.plans.macro import series
from tillstone.plans.macro.activity import (
    monthly_cash_out_volume,
    monthly_totals,
    monthly_transfer_amount,
)
from tillstone.sources.tables import create_literal_df

# The labels of the report's two cases.
UNEMPLOYMENT_CASE = "Case 1: unemployment vs cash-out volume"
EXCHANGE_RATE_CASE = "Case 2: usd/eur vs transfer amount"


def unemployment_vs_cash_out(activity: DataFrame, observations: DataFrame) -> DataFrame:
    """Join each unemployment observation to its month's cash-out count."""
    rates = series.filter_series(observations, series.UNEMPLOYMENT).select(
        series.observation_month(), col("observed_value").alias("unemployment_rate")
    )
    return monthly_cash_out_volume(activity).join(rates, "month_start")


def exchange_rate_vs_transfer(
    activity: DataFrame, observations: DataFrame
) -> DataFrame:
    """Join each daily quote to its month's transfer amount, repeating the amount for each quote."""
    quotes = series.filter_series(observations, series.EXCHANGE_RATE).select(
        series.observation_month(),
        col("observation_date").alias("quote_date"),
        col("observed_value").alias("usd_eur"),
    )
    return quotes.join(monthly_transfer_amount(activity), "month_start")


def _fit_per_case(
    pairs: DataFrame, case_col: str, cases: list[str], spearman: bool = False
) -> DataFrame:
    """Regress y on x for each case. Cases with no data are returned with `n` = 0."""
    all_cases = create_literal_df(
        pairs.sparkSession, [(case,) for case in cases], f"{case_col} string"
    )
    fits = fit_line(pairs, "x", "y", [case_col], spearman)
    return all_cases.join(fits, case_col, "left").fillna({"n": 0})


def summarize_cases(unemployment: DataFrame, exchange_rate: DataFrame) -> DataFrame:
    """Compute correlation and regression statistics for both cases, with the macro series as x.

    Inputs should be materialized: ranking reads them more than once, and a recomputed
    floating-point sum can differ in its last digit.
    """

    def label_pairs(df: DataFrame, label: str, x_col: str, y_col: str) -> DataFrame:
        return df.select(lit(label), x_col, col(y_col).cast("double")).toDF(
            "label", "x", "y"
        )

    pairs = label_pairs(
        unemployment, UNEMPLOYMENT_CASE, "unemployment_rate", "cash_out_volume"
    ).union(
        label_pairs(exchange_rate, EXCHANGE_RATE_CASE, "usd_eur", "transfer_amount")
    )
    return _fit_per_case(
        pairs, "label", [UNEMPLOYMENT_CASE, EXCHANGE_RATE_CASE], spearman=True
    ).select(
        "label",
        "n",
        "pearson",
        "spearman",
        "ols_slope",
        "ols_intercept",
        col("pearson").alias("ols_rvalue"),
        "r_squared",
        "ols_pvalue",
    )


def transfers_vs_level_and_volatility(
    activity: DataFrame, observations: DataFrame
) -> DataFrame:
    """Regress monthly transfers separately on the exchange rate's monthly mean and volatility.

    Each month is one observation, so unlike the daily join this doesn't overstate significance.
    """
    predictors = ["level", "volatility"]
    pairs = (
        series.monthly_levels(series.filter_series(observations, series.EXCHANGE_RATE))
        .unpivot("month_start", predictors, "predictor", "x")
        .join(monthly_transfer_amount(activity), "month_start")
        .withColumnRenamed("transfer_amount", "y")
    )
    return _fit_per_case(pairs, "predictor", predictors).drop("r_squared")


def lagged_correlations(
    activity: DataFrame, observations: DataFrame, max_lag: int = 12
) -> DataFrame:
    """Correlate monthly volume per type with each series' mean, lagged by 0 to `max_lag` months."""
    lagged = (
        monthly_totals(activity)
        .withColumn("series_id", explode(lit(list(series.MEASURE_NAMES))))
        .withColumn("lag_months", explode(sequence(lit(0), lit(max_lag))))
        .withColumn("month_start", add_months("month_start", -col("lag_months")))
    )
    return (
        lagged.join(
            series.monthly_levels(observations), ["series_id", "month_start"], "left"
        )
        .withColumn("volume", when(isnotnull("level"), col("transaction_count")))
        .groupBy("series_id", "transaction_type", "lag_months")
        .agg(
            count("level").alias("n"),
            zero_below(pearson("level", "volume"), 1e-9).alias("pearson"),
        )
    )


def controlled_cash_out_regression(
    activity: DataFrame, observations: DataFrame
) -> DataFrame:
    """Fit a multiple regression of monthly cash-outs on unemployment, CPI and the exchange rate."""
    predictors = (
        series.monthly_levels(observations)
        .groupBy("month_start")
        .agg(
            *(
                F.max(when(col("series_id") == series_id, col("level"))).alias(measure)
                for series_id, measure in series.MEASURE_NAMES.items()
            )
        )
    )
    model_input = monthly_cash_out_volume(activity).join(predictors, "month_start")
    return fit_three_predictors(
        model_input, list(series.MEASURE_NAMES.values()), "cash_out_volume"
    )
