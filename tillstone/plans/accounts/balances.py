"""The daily snapshot of every account's closing balance and turnover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lead,
    posexplode,
    sequence,
    struct,
    when,
)

from tillstone.operators.joins import with_group_summary
from tillstone.plans.ingestion.staging import LINEAGE_COLUMNS
from tillstone.plans.payments import loadable_transactions, read_staged_payments
from tillstone.sources.published import Snapshot, publish

SNAPSHOT = "daily_balances"


def daily_balances(transactions: DataFrame) -> DataFrame:
    """Return one row per account and day, from its first active day to the last day of the log.

    `closing_balance` is the latest balance reported by a payment, on `balance_day`, forward-filled
    over inactive days. A receiver's balance is treated as missing if its old and new balances are
    both 0. Payments within an hour follow log order, and a self-payment's receiver side comes last.

    Rows are aggregated by day before any window, so even a hot account has at most one row per day.
    """
    log_order = [
        c
        for c in ("source_id", "file_id", *LINEAGE_COLUMNS)
        if c in transactions.columns
    ]
    is_receiver = col("role") == 1
    day = col("sim_day")
    is_unreported = (col("old_balance_receiver") == 0) & (
        col("new_balance_receiver") == 0
    )
    balance = when(~is_receiver, col("new_balance_sender")).when(
        ~is_unreported.eqNullSafe(True), col("new_balance_receiver")
    )
    balance_record = struct(day, "step", *log_order, "role", balance.alias("balance"))
    roles = posexplode(array("sender_name", "receiver_name")).alias(
        "role", "account_name"
    )
    active_days = (
        transactions.select("*", roles)
        .groupBy("account_name", day)
        .agg(
            F.sum(when(is_receiver, 0.0).otherwise(col("amount"))).alias("sent_amount"),
            F.sum(when(is_receiver, col("amount")).otherwise(0.0)).alias(
                "received_amount"
            ),
            F.max(when(balance.isNotNull(), balance_record)).alias("report"),
        )
    )

    window = Window.partitionBy("account_name").orderBy(day)
    fill_end_day = coalesce(lead(day).over(window) - 1, "last_day")
    turnover = [
        when(col("day") == day, col(name)).otherwise(0.0).alias(name)
        for name in ("sent_amount", "received_amount")
    ]
    return (
        with_group_summary(
            active_days, transactions.agg(F.max(day).alias("last_day")), []
        )
        .withColumns({"report": F.max("report").over(window), "until": fill_end_day})
        .withColumn("day", explode(sequence(day, "until")))
        .select(
            "account_name",
            col("day").alias("sim_day"),
            *turnover,
            col("report.balance").alias("closing_balance"),
            col("report.sim_day").alias("balance_day"),
        )
    )


def write_daily_balances(
    spark: SparkSession, staged_folder: str, output_folder: str
) -> Snapshot:
    """Overwrite the snapshot of each account's daily closing balance and turnover."""
    transactions = loadable_transactions(read_staged_payments(spark, staged_folder))
    return publish(spark, output_folder, {SNAPSHOT: daily_balances(transactions)})
