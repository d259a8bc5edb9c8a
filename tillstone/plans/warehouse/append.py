"""Incremental loads: append payments to a warehouse without modifying existing rows or ids."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from tillstone.execution import run_in_parallel
from tillstone.operators.joins import lookup_join
from tillstone.plans.payments import (
    as_transactions,
    delivery_fingerprint,
    loadable_transactions,
)
from tillstone.plans.warehouse import dimensions
from tillstone.plans.warehouse.dimensions import NamedDimension
from tillstone.plans.warehouse.schema import (
    ACCOUNT_TYPES,
    CONSTRAINTS,
    FACT,
    REJECTED_PAYMENTS,
    TIME,
)
from tillstone.plans.warehouse.screening import unloadable_payments
from tillstone.sources.keyed import filter_by_keys
from tillstone.sources.published import Transaction, Snapshot, load_current_snapshot
from tillstone.sources.scratch import materialize

log = logging.getLogger(__name__)

_LAST_IDS = "last_ids"
_DELIVERIES = "deliveries"


def last_id(version: Snapshot, table: str) -> int:
    """Return a table's maximum id, or 0 if the table is empty or missing.

    Uses the high-water mark recorded by previous appends, when available, to avoid a table scan.
    """
    if table in version.notes.get(_LAST_IDS, {}):
        return version.notes[_LAST_IDS][table]
    if table not in version:
        return 0
    return (
        version.table(table).agg(F.max(CONSTRAINTS[table].primary_key)).first()[0] or 0
    )


def clear_append_metadata(draft: Transaction) -> None:
    """Clear the metadata of previous appends, which is stale once the tables are replaced."""
    draft.notes.pop(_LAST_IDS, None)
    draft.notes.pop(_DELIVERIES, None)


def _append_and_track_last_id(
    draft: Transaction, table: str, rows: DataFrame, id_offset: int
) -> None:
    count_before = draft.row_count(table) if table in draft else 0
    draft.append({table: rows})
    draft.notes.setdefault(_LAST_IDS, {})[table] = (
        id_offset + draft.row_count(table) - count_before
    )


def extend_dimension(
    draft: Transaction, dimension: NamedDimension, transactions: DataFrame
) -> DataFrame:
    """Insert new names into a dimension and return the name-to-id lookup for `transactions`.

    A name stored under multiple ids resolves to the lowest id.
    """
    table = dimension.table
    id_column = dimension.id_column
    name_column = dimension.name_column
    existing_members = draft.table_or_empty(
        table, f"{id_column} bigint, {name_column} string"
    )
    names = materialize(dimension.names_in(transactions).filter(isnotnull(name_column)))
    existing_ids = materialize(
        filter_by_keys(existing_members, names)
        .groupBy(name_column)
        .agg(F.min(id_column).alias(id_column))
    )

    draft.keep_in_order(table, name_column)
    max_id = last_id(draft, table)
    new_members = dimension.members(
        lookup_join(names, existing_ids, [name_column], "left_anti"), max_id
    )
    _append_and_track_last_id(draft, table, new_members, max_id)
    return existing_ids.unionByName(draft.added(table).select(name_column, id_column))


def append_payments(draft: Transaction, payments: DataFrame) -> None:
    """Insert any missing dimension rows, then append the payments to the fact table."""
    spark = payments.sparkSession
    transactions = loadable_transactions(payments)
    existing_steps = draft.table_or_empty(TIME, "step bigint")
    auxiliary_tables = {
        TIME: dimensions.time_dimension(transactions).join(
            existing_steps, "step", "left_anti"
        ),
        REJECTED_PAYMENTS: unloadable_payments(payments),
    }
    if ACCOUNT_TYPES not in draft:
        auxiliary_tables[ACCOUNT_TYPES] = dimensions.account_type_dimension(spark)
    _, max_fact_id, *id_lookups = run_in_parallel(
        spark,
        partial(draft.append, auxiliary_tables),
        partial(last_id, draft, FACT),
        *(
            partial(extend_dimension, draft, dim, transactions)
            for dim in dimensions.NAMED_DIMENSIONS
        ),
    )
    _append_and_track_last_id(
        draft,
        FACT,
        dimensions.build_facts(payments, id_lookups, max_fact_id),
        max_fact_id,
    )


def append_delivery(
    payments: DataFrame, warehouse_folder: str, delivery_id: str | None = None
) -> Snapshot:
    """Append a delivery of payments to a warehouse and publish the changes atomically.

    The append is idempotent: a delivery that is already loaded is skipped. Deliveries are
    identified by `delivery_id`, which defaults to a fingerprint of the payments that is
    independent of their source files.
    """
    spark = payments.sparkSession
    draft = Transaction(spark, warehouse_folder)
    delivery_id = delivery_id or delivery_fingerprint(payments)
    if delivery_id in draft.notes.get(_DELIVERIES, []):
        log.info("delivery %s is already in the warehouse", delivery_id)
        return load_current_snapshot(spark, warehouse_folder)
    append_payments(draft, payments)
    draft.notes.setdefault(_DELIVERIES, []).append(delivery_id)
    return draft.publish()


def extend_accounts(payments: DataFrame, warehouse_folder: str) -> Snapshot:
    """Add new senders and receivers to the account dimension, even from unloadable payments."""
    draft = Transaction(payments.sparkSession, warehouse_folder)
    extend_dimension(draft, dimensions.ACCOUNT_DIMENSION, as_transactions(payments))
    return draft.publish()
