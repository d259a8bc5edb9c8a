"""Apply corrections to the staged payments.

A correction is either a full replacement record or a withdrawal (delete). Only the highest
`change_id` per payment is applied, so corrections may be duplicated or arrive out of order, within
a run or across runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from tillstone.operators.columns import require_columns
from tillstone.operators.joins import lookup_join
from tillstone.operators.keys import latest_per_key
from tillstone.plans.payments import PAYMENT_COLUMNS, STAGED_TABLE
from tillstone.sources.published import Transaction, Snapshot
from tillstone.sources.scratch import materialize

WITHDRAWALS = "withdrawals"

_VERSION = ("source_id", "last_change_id")
_MERGED_COLUMNS = ("source_id", *PAYMENT_COLUMNS, "last_change_id")


def latest_changes(corrections: DataFrame) -> DataFrame:
    """Return the latest change per payment, with `last_change_id` and a non-null `voided` flag."""
    changes = corrections.withColumnRenamed("change_id", "last_change_id").fillna(
        {"voided": False}
    )
    projected = changes.select(*_MERGED_COLUMNS, "voided")
    return latest_per_key(projected, ["source_id"], ["last_change_id"])


def apply_changes(payments: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes in a materialized `latest_changes` result to the payments."""
    unchanged = lookup_join(
        payments, changes.select("source_id"), ["source_id"], "left_anti"
    )
    upserts = changes.filter(~col("voided")).drop("voided")
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def pending_changes(
    corrections: DataFrame, payments: DataFrame, withdrawals: DataFrame | None = None
) -> DataFrame:
    """Materialize the `latest_changes` not already applied or superseded by an earlier merge."""
    changes = latest_changes(corrections)
    if _was_merged_before(require_columns(payments, "source_id")):
        applied = payments.filter(isnotnull("last_change_id")).select(*_VERSION)
        if withdrawals is not None:
            applied = applied.unionByName(withdrawals)
        is_newer = isnull("applied_id") | (col("applied_id") < col("last_change_id"))
        joined = changes.join(
            applied.toDF("source_id", "applied_id"), "source_id", "left"
        )
        changes = joined.filter(is_newer).drop("applied_id")
    return materialize(changes)


def read_withdrawals(staged: Snapshot) -> DataFrame:
    """Read the tombstones of deleted payments, each with the ID of the change that deleted it."""
    return staged.table_or_empty(WITHDRAWALS, "source_id bigint, last_change_id bigint")


def _was_merged_before(payments: DataFrame) -> bool:
    return "last_change_id" in payments.columns


def merge_corrections(corrections: DataFrame, staged_folder: str) -> Snapshot:
    """Merge corrections into the staged payments and publish the result.

    The latest change ID is stored on each payment, or in `withdrawals` for deleted payments, so
    changes superseded by an earlier run are ignored.
    """
    txn = Transaction(corrections.sparkSession, staged_folder)
    payments = txn.table(STAGED_TABLE)
    if not _was_merged_before(payments):
        # Reset the change history for newly staged payments.
        txn.drop(WITHDRAWALS)
    withdrawals = read_withdrawals(txn)
    changes = pending_changes(corrections, payments, withdrawals)
    still_withdrawn = lookup_join(
        withdrawals, changes.select("source_id"), ["source_id"], "left_anti"
    )
    txn.replace(
        {
            STAGED_TABLE: apply_changes(payments, changes),
            WITHDRAWALS: still_withdrawn.union(
                changes.filter("voided").select(*_VERSION)
            ),
        }
    )
    return txn.publish()
