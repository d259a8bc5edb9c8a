"""Entry points that run the account analyses on the payments in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.plans.accounts import activity, balances, cash_outs, continuity, sketches
from tillstone.plans.payments import read_all_transactions, read_loadable_transactions
from tillstone.sources.published import publish
from tillstone.sources.scratch import new_scratch_folder
from tillstone.sources.tables import input_path


def account_profiles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each account's activity, counterparties, active period and fraud across both roles."""
    return activity.account_profiles(read_loadable_transactions(spark, data_folder))


def account_daily_balances(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write and return the snapshot of each account's daily closing balance and turnover."""
    payments_path = input_path(data_folder, "payments")
    folder = new_scratch_folder(spark, "balances")
    return balances.write_daily_balances(spark, payments_path, folder).table(
        balances.SNAPSHOT
    )


def payment_velocity(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each transaction's sender and receiver activity over the previous 24 hours."""
    return activity.with_velocity(
        read_loadable_transactions(spark, data_folder)
    ).select(
        "source_id",
        "sender_count",
        "sender_amount",
        "receiver_count",
        "receiver_amount",
    )


def balance_continuity_breaks(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return entries whose opening balance doesn't match the account's previous closing balance."""
    return continuity.find_continuity_breaks(read_all_transactions(spark, data_folder))


def transfer_cashout_pairs(spark: SparkSession, data_folder: str) -> DataFrame:
    """Match each transfer to the receiver's next cash-out of 50% to 100% of its amount."""
    return cash_outs.transfer_cash_out_pairs(read_all_transactions(spark, data_folder))


def approx_active_accounts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write one small sketch per day and use them to estimate active accounts per period."""
    daily_sketches = sketches.daily_account_sketches(
        read_all_transactions(spark, data_folder)
    )
    snapshot = publish(
        spark, new_scratch_folder(spark, "sketches"), daily_sketches=daily_sketches
    )
    return sketches.active_accounts(snapshot.table("daily_sketches"))


def approx_heavy_receivers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the heavy-hitter receiver accounts with their estimated transaction counts."""
    return sketches.find_frequent_receivers(read_all_transactions(spark, data_folder))
