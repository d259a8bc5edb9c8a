"""Build dimension tables from transactions and resolve natural keys to surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, isnotnull, when

from tillstone.functions.calendar import calendar_columns
from tillstone.operators.blocks import BLOCK, TASK, Blocks
from tillstone.operators.joins import fits_broadcast, lookup_join
from tillstone.operators.keys import assign_ids_by_bucket, assign_sequential_ids
from tillstone.plans.payments import (
    PAYMENT_COLUMNS,
    WAREHOUSE_NAMES,
    all_not_null,
    loadable_transactions,
    with_measures,
)
from tillstone.plans.warehouse import schema
from tillstone.sources.scratch import materialize
from tillstone.sources.tables import create_literal_df


def account_type_id(account_name: Column) -> Column:
    """Return `MERCHANT` if the name starts with uppercase M, else `CUSTOMER` (including null)."""
    is_merchant = account_name.startswith(schema.MERCHANT_PREFIX)
    return when(is_merchant, schema.MERCHANT).otherwise(schema.CUSTOMER)


def account_type_name(type_id: Column) -> Column:
    """Map an account type id to its name, or to null if the id is unknown."""
    names = schema.ACCOUNT_TYPE_NAMES
    return coalesce(
        *(when(type_id == known_id, name) for known_id, name in names.items())
    )


def account_type_dimension(spark: SparkSession) -> DataFrame:
    """Build the static account type dimension: Customer and Merchant."""
    rows = schema.ACCOUNT_TYPE_NAMES.items()
    return create_literal_df(spark, rows, "account_type_id bigint, type_name string")


def time_dimension(transactions: DataFrame) -> DataFrame:
    """Build one row per distinct non-null step, with its day, week and hour of day."""
    steps = transactions.select("step").filter(isnotnull("step")).distinct()
    return steps.withColumns(calendar_columns(col("step")))


@dataclass(frozen=True)
class NamedDimension:
    """A dimension that assigns a surrogate key to each name (natural key) in the transactions."""

    table: str
    id_column: str
    name_column: str
    roles: dict[str, str]
    """Maps each natural key column in the transactions to its foreign key in the fact table."""

    def names_in(self, transactions: DataFrame) -> DataFrame:
        """Return the distinct names across all roles, compared exactly and including null."""
        name = explode(array(*self.roles)).alias(self.name_column)
        return transactions.select(name).distinct()

    def members(self, names: DataFrame, after: int = 0) -> DataFrame:
        """Build dimension rows from distinct names, with sequential ids starting at `after + 1`."""
        return assign_sequential_ids(
            materialize(names), self.id_column, [self.name_column], after
        )

    def build(self, transactions: DataFrame) -> DataFrame:
        return self.members(self.names_in(transactions))


class AccountDimension(NamedDimension):
    """A named dimension that also derives the account type from the account name."""

    def members(self, names: DataFrame, after: int = 0) -> DataFrame:
        type_id = account_type_id(col(self.name_column)).cast("bigint")
        return super().members(names, after).withColumn("account_type_id", type_id)


TYPE_DIMENSION = NamedDimension(
    schema.TYPES,
    "transaction_type_id",
    "transaction_type_name",
    {"transaction_type": "transaction_type_id"},
)
ACCOUNT_DIMENSION = AccountDimension(
    schema.ACCOUNTS,
    "account_id",
    "account_name",
    {"sender_name": "sender_account_id", "receiver_name": "receiver_account_id"},
)
NAMED_DIMENSIONS = (TYPE_DIMENSION, ACCOUNT_DIMENSION)


def build_facts(
    payments: DataFrame, ids: Sequence[DataFrame], after: int = 0
) -> DataFrame:
    """Build one fact row per loadable payment, with transaction ids starting at `after + 1`.

    `ids` holds a materialized lookup table for each of `NAMED_DIMENSIONS`, with one id per name.
    Columns outside the payment log schema, such as `source_id`, are preserved as lineage columns.
    The payments are shuffled once, whether or not the accounts are small enough to broadcast.
    """
    loadable, (types, accounts) = _select_source_columns(payments), ids
    if fits_broadcast(accounts.select("account_name", "account_id")):
        return _as_facts(
            _with_surrogate_keys(
                _assign_transaction_ids(loadable, after), ids, key_source=loadable
            )
        )

    roles = ACCOUNT_DIMENSION.roles
    identity_columns = _identity_columns(loadable)
    blocks = Blocks.deal(loadable, "sender_name", identity_columns)
    lookup_columns = {
        natural_key: {foreign_key: "account_id"}
        for natural_key, foreign_key in roles.items()
    }
    with_account_ids = blocks.look_up(accounts, "account_name", lookup_columns)
    buckets = blocks.rows.select(BLOCK, TASK)
    with_transaction_ids = assign_ids_by_bucket(
        with_account_ids, buckets, "transaction_id", identity_columns, after
    )
    matched = with_transaction_ids.filter(all_not_null(*roles.values())).drop(*roles)
    return _as_facts(
        _with_dimension_ids(matched, TYPE_DIMENSION, types, key_source=loadable)
    )


def resolve_payment_keys(payments: DataFrame, ids: Sequence[DataFrame]) -> DataFrame:
    """Replace the natural keys of loadable payments with surrogate keys.

    This is the key lookup stage of `build_facts`, for loads that persist the result and then
    assign transaction ids in batches.
    """
    loadable = _select_source_columns(payments)
    return _with_surrogate_keys(loadable, ids, key_source=loadable)


def number_facts(keyed: DataFrame, after: int) -> DataFrame:
    """Build fact rows from persisted `resolve_payment_keys` output, with ids from `after + 1`."""
    return _as_facts(_assign_transaction_ids(keyed, after))


def _select_source_columns(payments: DataFrame) -> DataFrame:
    """Select the source and lineage columns of loadable payments.

    Derived columns are added later to keep them out of the shuffles.
    """
    standard_columns = {*PAYMENT_COLUMNS, *schema.FACT_MEASURES}
    lineage_columns = [
        name for name in payments.columns if name not in standard_columns
    ]
    source_columns = [WAREHOUSE_NAMES.get(name, name) for name in PAYMENT_COLUMNS]
    return loadable_transactions(payments).select(*lineage_columns, *source_columns)


def _identity_columns(rows: DataFrame) -> list[str]:
    return ["source_id"] if "source_id" in rows.columns else rows.columns


def _assign_transaction_ids(rows: DataFrame, after: int) -> DataFrame:
    return assign_sequential_ids(rows, "transaction_id", _identity_columns(rows), after)


def _with_surrogate_keys(
    rows: DataFrame, ids: Sequence[DataFrame], key_source: DataFrame
) -> DataFrame:
    for dimension, members in zip(NAMED_DIMENSIONS, ids, strict=True):
        rows = _with_dimension_ids(rows, dimension, members, key_source)
    return rows


def _with_dimension_ids(
    rows: DataFrame,
    dimension: NamedDimension,
    members: DataFrame,
    key_source: DataFrame,
) -> DataFrame:
    for natural_key, foreign_key in dimension.roles.items():
        id_lookup = members.select(
            col(dimension.name_column).alias(natural_key),
            col(dimension.id_column).alias(foreign_key),
        )
        rows = lookup_join(
            rows, id_lookup, [natural_key], "inner", key_source=key_source
        ).drop(natural_key)
    return rows


def _as_facts(rows: DataFrame) -> DataFrame:
    fact_columns = ["transaction_id", *schema.FACT_KEYS, *schema.FACT_MEASURES]
    return with_measures(rows).select(
        *fact_columns, *(name for name in rows.columns if name not in fact_columns)
    )
