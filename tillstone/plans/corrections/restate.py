"""Keep the daily totals table in sync with corrections to the underlying payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillstone.operators.joins import lookup_join
from tillstone.plans.corrections.merge import pending_changes
from tillstone.plans.payments import loadable_transactions
from tillstone.plans.transactions.daily import DAY_AND_TYPE, daily_totals
from tillstone.sources.published import Transaction, Snapshot, publish
from tillstone.sources.scratch import materialize

TOTALS = "daily_totals"
RESTATEMENTS = "restatements"

# Maps each totals column to the suffix of its `old_` and `new_` restatement columns.
_MEASURES = {"volume": "count", "total_amount": "amount", "fraud_count": "frauds"}


def write_daily_totals(payments: DataFrame, totals_folder: str) -> Snapshot:
    """Publish daily totals of the loadable payments as the baseline for restatements."""
    totals = daily_totals(loadable_transactions(payments))
    return publish(payments.sparkSession, totals_folder, {TOTALS: totals})


def recompute_affected_groups(payments: DataFrame, changes: DataFrame) -> DataFrame:
    """Recompute totals for each day and type containing a changed payment's old or new version.

    Groups are fully re-aggregated rather than adjusted by deltas. This needs no extra scan, avoids
    floating-point drift, and is idempotent.
    """
    changed_ids = changes.select("source_id", lit(True).alias("replaced"))
    old_rows = lookup_join(loadable_transactions(payments), changed_ids, ["source_id"])
    new_rows = loadable_transactions(changes.filter(~col("voided")))

    def add_flags(df: DataFrame, is_changed: Column, is_current: Column) -> DataFrame:
        flags = is_changed.alias("changed"), is_current.alias("counts")
        return df.select(*DAY_AND_TYPE, "amount", "is_fraud", *flags)

    is_current = col("counts")
    return (
        add_flags(old_rows, isnotnull("replaced"), isnull("replaced"))
        .union(add_flags(new_rows, lit(True), lit(True)))
        .groupBy(*DAY_AND_TYPE)
        .agg(
            count_if(is_current).alias("volume"),
            F.sum(when(is_current, col("amount")).otherwise(0.0)).alias("total_amount"),
            count_if(is_current & col("is_fraud")).alias("fraud_count"),
            bool_or("changed").alias("affected"),
        )
        .filter("affected")
        .drop("affected")
    )


def restate_totals(
    payments: DataFrame,
    corrections: DataFrame,
    totals_folder: str,
    withdrawals: DataFrame | None = None,
) -> Snapshot:
    """Update the affected groups in the published totals and delete any that become empty.

    `payments` is the input the totals were last computed from, and `withdrawals` lists the payments
    deleted by earlier merges. As in a merge, superseded changes are ignored. The `restatements`
    table records the old and new values of each affected group.
    """
    txn = Transaction(payments.sparkSession, totals_folder)
    group_keys = list(DAY_AND_TYPE)
    changes = pending_changes(corrections, payments, withdrawals)
    old = txn.table(TOTALS)
    new = materialize(recompute_affected_groups(payments, changes))
    comparison_columns = [
        coalesce(f"{side}.{column}", lit(0)).alias(f"{side}_{suffix}")
        for column, suffix in _MEASURES.items()
        for side in ("old", "new")
    ]
    joined = new.alias("new").join(old.alias("old"), group_keys, "left")
    totals = old.join(new, group_keys, "left_anti").unionByName(
        new.filter(col("volume") > 0)
    )
    txn.replace(
        {TOTALS: totals, RESTATEMENTS: joined.select(*group_keys, *comparison_columns)}
    )
    return txn.publish()
