"""Read the payment log and convert it to the transactions used by the warehouse and analyses.

*Payments* are staged records with the source system's column names. *Transactions* are the same
rows with the warehouse's column names, boolean flags and derived measures.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, log1p

from tillstone.functions.calendar import calendar_columns
from tillstone.operators.columns import require_columns, snake_case_columns
from tillstone.operators.keys import fingerprint
from tillstone.sources.published import read_table
from tillstone.sources.tables import read_input

# Schema of the payment log, in its usual column order.
PAYMENT_COLUMNS = {
    "step": "bigint",
    "type": "string",
    "amount": "double",
    "name_orig": "string",
    "oldbalance_org": "double",
    "newbalance_orig": "double",
    "name_dest": "string",
    "oldbalance_dest": "double",
    "newbalance_dest": "double",
    "is_fraud": "bigint",
    "is_flagged_fraud": "bigint",
}

# Source-to-warehouse column mapping, for the names that differ.
WAREHOUSE_NAMES = {
    "type": "transaction_type",
    "name_orig": "sender_name",
    "oldbalance_org": "old_balance_sender",
    "newbalance_orig": "new_balance_sender",
    "name_dest": "receiver_name",
    "oldbalance_dest": "old_balance_receiver",
    "newbalance_dest": "new_balance_receiver",
}

# These columns must all be non-null for a transaction to be loaded into the fact table.
NATURAL_KEYS = ("transaction_type", "sender_name", "receiver_name")
REQUIRED_VALUES = ("step", "amount")

TRANSFER = "TRANSFER"
CASH_OUT = "CASH_OUT"

STAGED_TABLE = "payments"


def with_measures(facts: DataFrame) -> DataFrame:
    """Add `log_amount` and `balance_drain`, the decrease in the sender's balance."""
    drain = col("old_balance_sender") - col("new_balance_sender")
    return facts.withColumns({"log_amount": log1p("amount"), "balance_drain": drain})


def cast_payments(payments: DataFrame) -> DataFrame:
    """Cast the payment columns to their declared types, regardless of which tool staged them."""
    casts = {name: col(name).cast(dtype) for name, dtype in PAYMENT_COLUMNS.items()}
    return require_columns(payments, *PAYMENT_COLUMNS).withColumns(casts)


def delivery_fingerprint(payments: DataFrame) -> str:
    """Compute a delivery's content fingerprint, independent of landing path and staging method."""
    id_cols = [name for name in payments.columns if name == "source_id"]
    return fingerprint(cast_payments(payments).select(*id_cols, *PAYMENT_COLUMNS))


def as_transactions(payments: DataFrame) -> DataFrame:
    """Convert all payments, loadable or not, to transactions. Extra columns (e.g. ids) are kept."""
    flags = {
        name: col(name).cast("boolean") for name in ("is_fraud", "is_flagged_fraud")
    }
    renamed = cast_payments(payments).withColumnsRenamed(WAREHOUSE_NAMES)
    return with_measures(renamed.withColumns(flags | calendar_columns(col("step"))))


def all_not_null(*columns: str) -> Column:
    """Build a not-null predicate on all `columns`. Unlike `dropna`, it is pushed down to the scan."""
    return reduce(and_, map(isnotnull, columns))


def is_loadable() -> Column:
    return all_not_null(*NATURAL_KEYS, *REQUIRED_VALUES)


def loadable_transactions(payments: DataFrame) -> DataFrame:
    """Return the fact table rows, with natural keys in place of surrogate keys."""
    return as_transactions(payments).filter(is_loadable())


def read_staged_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Read payments from a staging folder, or from plain Parquet with the payment log's columns."""
    return snake_case_columns(read_table(spark, folder, STAGED_TABLE))


def read_all_transactions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Read a data folder's payments and convert them all to transactions."""
    return as_transactions(read_input(spark, data_folder, "payments"))


def read_loadable_transactions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Read a data folder's payments and return only the loadable transactions."""
    return loadable_transactions(read_input(spark, data_folder, "payments"))
