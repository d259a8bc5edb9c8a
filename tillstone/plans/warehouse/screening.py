"""Validate a payment log and identify the rows that cannot be loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnull, struct, when

from tillstone.errors import DataQualityError
from tillstone.operators.joins import lookup_join
from tillstone.plans.ingestion.staging import LINEAGE_COLUMNS, QUARANTINE
from tillstone.plans.payments import (
    PAYMENT_COLUMNS,
    STAGED_TABLE,
    all_not_null,
    cast_payments,
)
from tillstone.sources.published import Transaction, Snapshot
from tillstone.sources.scratch import materialize

MISSING_KEY = "missing_key"
MISSING_VALUE = "missing_value"


def unloadable_payments(payments: DataFrame) -> DataFrame:
    """Return the full payment rows that cannot be loaded into the fact table, with a `reason`."""
    has_keys = all_not_null("type", "name_orig", "name_dest")
    invalid_df = cast_payments(payments).filter(
        ~(has_keys & all_not_null("step", "amount"))
    )
    return invalid_df.withColumn(
        "reason", when(has_keys, MISSING_VALUE).otherwise(MISSING_KEY)
    )


def with_validation_results(payments: DataFrame) -> DataFrame:
    """Add `reasons` (all failed checks) and `repeat_of` (the ID of a duplicate's first occurrence).

    A payment is a duplicate if one with a lower `source_id` matches it on all payment columns.
    Payments staged from files have no `source_id` and are identified by file and position instead.
    """
    row_id = (
        col("source_id")
        if "source_id" in payments.columns
        else struct(*LINEAGE_COLUMNS)
    )
    # Pack the columns into a struct to get a null-safe join key.
    keyed_df = payments.withColumn("_record", struct(*PAYMENT_COLUMNS))
    duplicates_df = (
        keyed_df.groupBy("_record")
        .agg(F.min(row_id).alias("_first_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )
    is_duplicate = col("_first_id") < row_id
    checks = {
        "missing_step": isnull("step"),
        "missing_type": isnull("type"),
        "missing_account": ~all_not_null("name_orig", "name_dest"),
        "missing_amount": isnull("amount"),
        "negative_amount": col("amount") < 0,
        "missing_label": isnull("is_fraud"),
        "repeat": is_duplicate,
    }
    reasons = concat_ws(
        ",", *(when(failed, reason) for reason, failed in checks.items())
    )
    return lookup_join(keyed_df, materialize(duplicates_df), ["_record"]).select(
        *payments.columns,
        reasons.alias("reasons"),
        when(is_duplicate, col("_first_id")).alias("repeat_of"),
    )


def validate_payments(payments: DataFrame, output_folder: str) -> Snapshot:
    """Split a log into valid `payments` and a `quarantine`, reconcile row counts, and publish."""
    txn = Transaction(payments.sparkSession, output_folder)
    validated_df = with_validation_results(payments)
    txn.drop(STAGED_TABLE, QUARANTINE)
    txn.append_routed(
        validated_df,
        when(col("reasons") == "", STAGED_TABLE).otherwise(QUARANTINE),
        {STAGED_TABLE: payments.columns, QUARANTINE: validated_df.columns},
    )
    read = payments.count()
    written = txn.row_count(STAGED_TABLE) + txn.row_count(QUARANTINE)
    if read != written:
        raise DataQualityError(f"screening read {read} payments but wrote {written}")
    return txn.publish()
