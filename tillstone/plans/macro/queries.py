"""Macro analysis queries over the payments and macro series in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstone.operators.ranking import with_row_numbers
from tillstone.plans.macro import activity, conversion, relationships, series
from tillstone.plans.macro.report import publish_macro_report
from tillstone.plans.payments import read_loadable_transactions
from tillstone.sources.scratch import materialize, new_scratch_folder
from tillstone.sources.tables import read_input


def _read_observations(spark: SparkSession, data_folder: str) -> DataFrame:
    return series.clean_observations(
        read_input(spark, data_folder, "macro_observations")
    )


def _read_activity(spark: SparkSession, data_folder: str) -> DataFrame:
    return activity.step_activity(read_loadable_transactions(spark, data_folder))


def _read_inputs(spark: SparkSession, data_folder: str) -> tuple[DataFrame, DataFrame]:
    return _read_activity(spark, data_folder), _read_observations(spark, data_folder)


def macro_enrichment(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the macro report, and return correlation and regression results for its two cases."""
    report = publish_macro_report(
        read_loadable_transactions(spark, data_folder),
        _read_observations(spark, data_folder),
        new_scratch_folder(spark, "report"),
    )
    return report.table("summary")


def clean_macro_files(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return observations with a valid date and value from all successful downloads."""
    downloads = read_input(spark, data_folder, "macro_files").filter(
        col("http_status") == 200
    )
    files = downloads.select("file_id", "series_id", "content")
    series.report_unreadable_files(files, new_scratch_folder(spark, "report"))
    return series.parse_series_files(files).drop("series_id")


def step_calendar(spark: SparkSession, data_folder: str) -> DataFrame:
    """Map each distinct transaction step to its macro calendar month and simulation day."""
    return activity.step_calendar(read_loadable_transactions(spark, data_folder))


def monthly_activity(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return counts and totals per step and type, with row numbers by month and type."""
    step_totals = materialize(_read_activity(spark, data_folder))
    return with_row_numbers(step_totals, "month_start", "transaction_type", "row_no")


def monthly_cashout_volume(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the cash-out count per macro calendar month."""
    return activity.monthly_cash_out_volume(_read_activity(spark, data_folder))


def monthly_transfer_amount(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the total transfer amount per macro calendar month."""
    return activity.monthly_transfer_amount(_read_activity(spark, data_folder))


def unemployment_vs_cashout(spark: SparkSession, data_folder: str) -> DataFrame:
    """Join each month's cash-out count to its unemployment rate."""
    return relationships.unemployment_vs_cash_out(*_read_inputs(spark, data_folder))


def fx_vs_transfer(spark: SparkSession, data_folder: str) -> DataFrame:
    """Join each month's transfer amount to every USD/EUR quote in that month."""
    return relationships.exchange_rate_vs_transfer(*_read_inputs(spark, data_folder))


def fx_volatility_vs_transfer(spark: SparkSession, data_folder: str) -> DataFrame:
    """Regress monthly transfers separately on the exchange rate's monthly mean and volatility."""
    return relationships.transfers_vs_level_and_volatility(
        *_read_inputs(spark, data_folder)
    )


def lagged_macro_correlation(spark: SparkSession, data_folder: str) -> DataFrame:
    """Correlate each transaction type's volume with each macro series, lagged by 0 to 12 months."""
    return relationships.lagged_correlations(*_read_inputs(spark, data_folder))


def cashout_controlled_regression(spark: SparkSession, data_folder: str) -> DataFrame:
    """Regress cash-out volume on unemployment, controlling for CPI and the exchange rate."""
    return relationships.controlled_cash_out_regression(
        *_read_inputs(spark, data_folder)
    )


def inflation_adjusted_amounts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return monthly transaction totals in January 2019 prices."""
    return conversion.adjust_for_inflation(*_read_inputs(spark, data_folder))


def payments_in_euros(spark: SparkSession, data_folder: str) -> DataFrame:
    """Convert each payment to euros at the latest exchange rate as of its payment date."""
    payments = read_input(spark, data_folder, "payments")
    converted = conversion.convert_to_euros(
        payments, _read_observations(spark, data_folder)
    )
    return converted.select(
        "source_id", "payment_date", "quote_date", "usd_eur", "amount_eur"
    )
