"""Read a warehouse and join its fact table to the dimensions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillstone.execution import run_in_parallel
from tillstone.functions.calendar import calendar_columns
from tillstone.operators.blocks import BLOCK, TASK, Blocks
from tillstone.operators.joins import fits_broadcast, lookup_join
from tillstone.plans.payments import (
    loadable_transactions,
    read_staged_payments,
    with_measures,
)
from tillstone.plans.warehouse.append import clear_append_metadata
from tillstone.plans.warehouse.dimensions import (
    account_type_dimension,
    account_type_name,
)
from tillstone.plans.warehouse.schema import (
    ACCOUNT_TYPES,
    ACCOUNTS,
    FACT,
    STORED_NAMES,
    TIME,
    TYPES,
)
from tillstone.sources import filesystem
from tillstone.sources.published import Transaction, Snapshot, load_current_snapshot
from tillstone.sources.scratch import materialize
from tillstone.sources.tables import Tables, input_path, read_input


def _backfill_legacy_tables(spark: SparkSession, tables: Tables) -> Tables:
    """Backfill the measures, calendar columns and account types that older loads may lack."""
    backfilled = {ACCOUNT_TYPES: account_type_dimension(spark), **tables}
    if FACT in tables:
        backfilled[FACT] = with_measures(tables[FACT])
    if TIME in tables:
        backfilled[TIME] = tables[TIME].withColumns(calendar_columns(col("step")))
    return backfilled


def warehouse_tables(snapshot: Snapshot) -> Tables:
    """Return all tables in a snapshot, keyed by name."""
    return _backfill_legacy_tables(
        snapshot.spark, {name: snapshot.table(name) for name in snapshot.tables}
    )


def open_warehouse(spark: SparkSession, warehouse_folder: str) -> Tables:
    """Return the current snapshot's tables, which stay consistent during concurrent loads."""
    snapshot = load_current_snapshot(spark, warehouse_folder)
    if not snapshot.number:
        raise FileNotFoundError(f"no warehouse is published in {warehouse_folder}")
    return warehouse_tables(snapshot)


def read_stored_tables(spark: SparkSession, data_folder: str, *names: str) -> Tables:
    """Read the named warehouse tables from the `stored_*` tables in a data folder."""
    read_tasks = [
        partial(read_input, spark, data_folder, STORED_NAMES[name]) for name in names
    ]
    return _backfill_legacy_tables(
        spark, dict(zip(names, run_in_parallel(spark, *read_tasks)))
    )


def adopt_stored_tables(
    spark: SparkSession, data_folder: str, warehouse_folder: str, *names: str
) -> Snapshot:
    """Create a warehouse by registering a data folder's `stored_*` tables in place."""
    draft = Transaction(spark, warehouse_folder)
    paths = {
        name: input_path(data_folder, STORED_NAMES[name])
        for name in names or STORED_NAMES
    }
    run_in_parallel(
        spark, *(partial(draft.adopt, name, path) for name, path in paths.items())
    )
    clear_append_metadata(draft)
    return draft.publish()


def with_time(facts: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Add day, week and hour of day, dropping facts whose step is not in the time dimension."""
    return lookup_join(facts, time_dim, ["step"], "inner")


def with_type_names(facts: DataFrame, types: DataFrame) -> DataFrame:
    """Add `transaction_type`, which is null for facts with an unmatched type id."""
    type_names = types.withColumnRenamed("transaction_type_name", "transaction_type")
    return lookup_join(facts, type_names, ["transaction_type_id"])


def with_account_names(facts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the sender and receiver names and types. `accounts` must have one row per id.

    The facts are shuffled at most once.
    """
    account_lookup = accounts.select(
        "account_id",
        col("account_name").alias("name"),
        account_type_name(col("account_type_id")).alias("type"),
    )
    roles = ("sender", "receiver")
    if fits_broadcast(account_lookup):
        for role in roles:
            role_lookup = account_lookup.toDF(
                *(f"{role}_{name}" for name in account_lookup.columns)
            )
            facts = lookup_join(facts, role_lookup, [f"{role}_account_id"])
        return facts
    lookup_columns = {
        f"{r}_account_id": {f"{r}_name": "name", f"{r}_type": "type"} for r in roles
    }
    blocks = Blocks.deal(facts, "sender_account_id", ["transaction_id"])
    return blocks.look_up(account_lookup, "account_id", lookup_columns).drop(
        BLOCK, TASK
    )


def deduplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Deduplicate accounts by id, taking the minimum name and the minimum type id."""
    min_exprs = [
        F.min(name).alias(name) for name in ("account_name", "account_type_id")
    ]
    return materialize(accounts.groupBy("account_id").agg(*min_exprs))


def facts_with_time_and_type(tables: Tables) -> DataFrame:
    """Return the facts with the calendar columns and type names that the reports need."""
    return with_type_names(with_time(tables[FACT], tables[TIME]), tables[TYPES])


def denormalize_facts(tables: Tables, validated: bool = False) -> DataFrame:
    """Join the fact table to every dimension without join fan-out.

    Unless `validated` is set, account ids may not be unique and are deduplicated first.
    """
    accounts = tables[ACCOUNTS] if validated else deduplicate_accounts(tables[ACCOUNTS])
    # Add measures, calendar columns and type names last to keep them out of the shuffle.
    enriched_facts = with_measures(with_account_names(tables[FACT], accounts))
    return facts_with_time_and_type({**tables, FACT: enriched_facts})


def read_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Read transactions for reporting from a warehouse, falling back to staged payments."""
    snapshot = load_current_snapshot(spark, filesystem.require_path(spark, folder))
    if FACT in snapshot:
        return facts_with_time_and_type(warehouse_tables(snapshot))
    return loadable_transactions(read_staged_payments(spark, folder))
