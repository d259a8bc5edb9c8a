"""Check that each account's opening balance matches its previous closing balance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from tillstone.operators.sequences import with_preceding_extreme
from tillstone.plans.accounts.activity import ROLES
from tillstone.plans.payments import all_not_null


def ledger_entries(transactions: DataFrame) -> DataFrame:
    """Explode each transaction into sender and receiver entries, dropping incomplete entries."""
    sides = [
        struct(
            lit(side_no).alias("side_no"),
            col(f"{role}_name").alias("account_name"),
            col(f"old_balance_{role}").alias("opening_balance"),
            col(f"new_balance_{role}").alias("closing_balance"),
        )
        for side_no, role in enumerate(ROLES)
    ]
    entries = transactions.select("source_id", "step", inline(array(*sides)))
    return entries.filter(
        all_not_null("step", "account_name", "opening_balance", "closing_balance")
    )


def find_continuity_breaks(
    transactions: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Find entries whose opening balance is more than `tolerance` from the previous closing balance.

    An account's entries are ordered by step, then `source_id`, then sender before receiver.
    """
    entries = with_preceding_extreme(
        ledger_entries(transactions),
        "previous",
        F.max,
        struct("step", "source_id", "side_no", "closing_balance"),
        key=["account_name"],
        order=["step", "source_id"],
        tie_break=["side_no"],
    )
    previous_closing = col("previous.closing_balance")
    return entries.filter(
        F.abs(col("opening_balance") - previous_closing) > tolerance
    ).select(
        "source_id",
        lit(list(ROLES))[col("side_no")].alias("side"),
        "account_name",
        col("previous.source_id").alias("previous_id"),
        previous_closing.alias("previous_closing"),
        "opening_balance",
    )
