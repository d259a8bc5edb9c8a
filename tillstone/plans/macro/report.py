"""Build the macro report: cash-outs vs. unemployment, and transfers vs. the exchange rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.operators.ranking import sort_report
from tillstone.plans.ingestion.macro_files import read_series_files
from tillstone.plans.macro import relationships
from tillstone.plans.macro.activity import step_activity
from tillstone.plans.macro.series import parse_series_files, unreadable_files
from tillstone.plans.warehouse.reading import read_transactions
from tillstone.sources.published import Transaction, Snapshot


def publish_macro_report(
    transactions: DataFrame,
    observations: DataFrame,
    report_folder: str,
    step_unit: str = "month",
    **extra_tables: DataFrame,
) -> Snapshot:
    """Publish the cleaned observations, step activity, each case's joined table and `summary`."""
    txn = Transaction(transactions.sparkSession, report_folder)
    activity = step_activity(transactions, unit=step_unit)
    txn.replace(extra_tables, activity=activity, observations=observations)
    inputs = txn.table("activity"), txn.table("observations")
    txn.replace(
        unemployment_vs_cash_out=sort_report(
            relationships.unemployment_vs_cash_out(*inputs), ["month_start"]
        ),
        exchange_rate_vs_transfer=sort_report(
            relationships.exchange_rate_vs_transfer(*inputs),
            ["month_start", "quote_date"],
        ),
    )
    case_tables = txn.table("unemployment_vs_cash_out"), txn.table(
        "exchange_rate_vs_transfer"
    )
    txn.replace(summary=relationships.summarize_cases(*case_tables))
    return txn.publish()


def write_macro_report(
    spark: SparkSession,
    input_folder: str,
    series_folder: str,
    report_folder: str,
    step_unit: str = "month",
) -> Snapshot:
    """Write the macro report from a warehouse or staged payments, and the raw series files.

    The `unreadable_files` table lists files that are missing a date or value column.
    """
    files = read_series_files(spark, series_folder)
    return publish_macro_report(
        read_transactions(spark, input_folder),
        parse_series_files(files),
        report_folder,
        step_unit,
        unreadable_files=unreadable_files(files),
    )
