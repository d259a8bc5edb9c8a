"""Build and publish the transaction report."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillstone.execution import run_in_parallel
from tillstone.plans.transactions import daily
from tillstone.plans.transactions.distributions import (
    AmountDistribution,
    DrainDistribution,
    drain_inconsistency,
)
from tillstone.plans.warehouse.reading import read_transactions
from tillstone.sources.published import Snapshot, publish
from tillstone.sources.scratch import materialize


def write_transaction_report(
    spark: SparkSession, input_folder: str, report_folder: str
) -> Snapshot:
    """Write the daily series and distributions computed from a warehouse or staged payments."""
    transactions = read_transactions(spark, input_folder)
    totals, amount_dist, drain_dist = run_in_parallel(
        spark,
        lambda: materialize(daily.daily_totals(transactions)),
        lambda: AmountDistribution(transactions),
        lambda: DrainDistribution(transactions),
    )
    return publish(
        spark,
        report_folder,
        daily_volume=daily.daily_volume(totals),
        daily_fraud=daily.daily_fraud(totals),
        daily_mean_amount=daily.daily_mean_amount(totals),
        daily_panel=daily.daily_panel(totals),
        amount_density=amount_dist.kernel_density(),
        fitted_normal_curve=amount_dist.normal_curve(),
        drain_histogram=drain_dist.histogram(),
        drain_density=drain_dist.kernel_density(),
        drain_inconsistency=drain_inconsistency(transactions),
    )
