"""Build and publish the fraud report."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillstone.execution import run_in_parallel
from tillstone.plans.fraud.summary import fraud_summary
from tillstone.plans.fraud.thresholds import fraud_tail_probability
from tillstone.plans.warehouse.reading import read_transactions
from tillstone.sources.published import Transaction, Snapshot


def write_fraud_report(
    spark: SparkSession, input_folder: str, report_folder: str
) -> Snapshot:
    """Publish the fraud summary and drain tail statistics from a warehouse or staged payments."""
    transactions = read_transactions(spark, input_folder)
    txn = Transaction(spark, report_folder)
    run_in_parallel(
        spark,
        lambda: txn.replace(summary=fraud_summary(transactions)),
        lambda: txn.replace(drain_tails=fraud_tail_probability(transactions)),
    )
    return txn.publish()
