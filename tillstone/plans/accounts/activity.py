"""Exact activity metrics per account. Rows are pre-aggregated before the shuffle by account."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    least,
    struct,
    when,
)

from tillstone.execution import run_in_parallel
from tillstone.operators.joins import lookup_join
from tillstone.sources.scratch import materialize

ROLES = ("sender", "receiver")


def account_profiles(transactions: DataFrame) -> DataFrame:
    """Aggregate each account's counts, amounts, counterparties, active period and fraud.

    Both roles are included. A self-payment counts as both sent and received, counts once toward
    fraud, and adds no counterparty. Pre-aggregating by account pair avoids a distinct count of
    counterparties.
    """
    sender = col("sender_name")
    receiver = col("receiver_name")
    amount = col("amount")
    is_self = col("low") == col("high")
    sent_by = {"low": sender <= receiver, "high": sender >= receiver}
    pairs = transactions.groupBy(
        least(sender, receiver).alias("low"), greatest(sender, receiver).alias("high")
    ).agg(
        *(
            count_if(is_sender).alias(f"{side}_count")
            for side, is_sender in sent_by.items()
        ),
        *(
            F.sum(when(is_sender, amount).otherwise(0.0)).alias(f"{side}_amount")
            for side, is_sender in sent_by.items()
        ),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
        count_if("is_fraud").alias("fraud_count"),
    )

    def build_side_totals(side: str, other_side: str) -> Column:
        return struct(
            col(side).alias("account_name"),
            col(f"{side}_count").alias("sent_count"),
            col(f"{side}_amount").alias("sent_amount"),
            col(f"{other_side}_count").alias("received_count"),
            col(f"{other_side}_amount").alias("received_amount"),
        )

    low = build_side_totals("low", "high")
    high = build_side_totals("high", "low")
    sum_cols = ("sent_count", "sent_amount", "received_count", "received_amount")
    return (
        pairs.select("*", inline(when(is_self, array(low)).otherwise(array(low, high))))
        .groupBy("account_name")
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            count_if(~is_self).alias("counterparties"),
            F.min("first_step").alias("first_step"),
            F.max("last_step").alias("last_step"),
            F.sum("fraud_count").alias("fraud_count"),
        )
    )


def _recent_activity(transactions: DataFrame, role: str, hours: int) -> DataFrame:
    """Sum count and amount over the preceding `hours` per account and step, omitting empty windows."""
    account_col = f"{role}_name"
    window = Window.partitionBy(account_col).orderBy("step").rangeBetween(-hours, -1)
    return materialize(
        transactions.groupBy(account_col, "step")
        .agg(count("*").alias("count"), F.sum("amount").alias("amount"))
        .select(
            account_col,
            "step",
            *(
                F.sum(name).over(window).alias(f"{role}_{name}")
                for name in ("count", "amount")
            ),
        )
        .filter(isnotnull(f"{role}_count"))
    )


def with_velocity(transactions: DataFrame, hours: int = 24) -> DataFrame:
    """Add the sender's sent totals and the receiver's received totals over the preceding `hours`.

    The transaction's own hour is excluded. The window runs over hourly totals, so even a hot
    account has at most one row per hour.
    """
    histories = run_in_parallel(
        transactions.sparkSession,
        *(partial(_recent_activity, transactions, role, hours) for role in ROLES),
    )
    enriched = transactions
    for role, history in zip(ROLES, histories):
        enriched = lookup_join(
            enriched, history, [f"{role}_name", "step"], key_source=transactions
        )
        enriched = enriched.fillna(0, [f"{role}_count", f"{role}_amount"])
    return enriched
