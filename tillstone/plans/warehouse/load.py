"""Full loads: rebuild the fact and dimension tables from a payment log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from tillstone.errors import DataQualityError
from tillstone.execution import run_in_parallel
from tillstone.functions.calendar import sim_week
from tillstone.operators.constraints import enforce_constraints
from tillstone.plans.payments import as_transactions, delivery_fingerprint
from tillstone.plans.warehouse import dimensions
from tillstone.plans.warehouse.append import clear_append_metadata
from tillstone.plans.warehouse.dimensions import ACCOUNT_DIMENSION, TYPE_DIMENSION
from tillstone.plans.warehouse.schema import (
    ACCOUNT_TYPES,
    ACCOUNTS,
    FACT,
    RECONCILIATION,
    REJECTED_PAYMENTS,
    TIME,
    TYPES,
    get_constraints,
)
from tillstone.plans.warehouse.screening import (
    MISSING_KEY,
    MISSING_VALUE,
    unloadable_payments,
)
from tillstone.sources.published import PROGRESS_FOLDERS, Transaction, Snapshot
from tillstone.sources.tables import create_literal_df

log = logging.getLogger(__name__)


def rebuild(payments: DataFrame, warehouse_folder: str) -> Snapshot:
    """Write, validate and atomically publish the fact table and its four dimensions.

    Unloadable payments are written to `rejected_payments` and counted in `load_reconciliation`.
    A complaints table in the same folder is left unchanged.
    """
    draft = Transaction(payments.sparkSession, warehouse_folder)
    _write_dimensions(draft, payments)
    draft.replace({FACT: dimensions.build_facts(payments, _ids(draft))})
    return _validate_and_publish(draft, payments)


def rebuild_resumably(
    payments: DataFrame, warehouse_folder: str, max_weeks: int | None = None
) -> Snapshot | None:
    """Run a checkpointed `rebuild`, one week of facts at a time, for loads too costly to restart.

    Surrogate keys are resolved in one pass and the result is partitioned by week, so each weekly
    batch reads only its own rows. Progress is checkpointed after the dimensions, after the key
    lookup and after each week, in a separate folder that is not visible to warehouse readers.
    Calling again with the same payments resumes from the last checkpoint; different payments start
    a separate load. If `max_weeks` is set, the call returns None after writing that many weeks, so
    a load can be spread across several maintenance windows.
    """
    spark = payments.sparkSession
    checkpoint_folder = (
        f"{warehouse_folder}/{PROGRESS_FOLDERS}/{delivery_fingerprint(payments)}"
    )
    checkpoint = Transaction(spark, checkpoint_folder)
    if TIME not in checkpoint:
        _write_dimensions(checkpoint, payments)
        checkpoint.publish()
    if "weeks_left" not in checkpoint.notes:
        checkpoint = Transaction(spark, checkpoint_folder)
        checkpoint.notes["weeks_left"] = _write_keyed_weeks(checkpoint, payments)
        checkpoint.publish()

    for weeks_written, week_table in enumerate(checkpoint.notes["weeks_left"], start=1):
        checkpoint = Transaction(spark, checkpoint_folder)
        loaded_count = checkpoint.row_count(FACT) if FACT in checkpoint else 0
        checkpoint.append(
            {
                FACT: dimensions.number_facts(
                    checkpoint.table(week_table), after=loaded_count
                )
            }
        )
        checkpoint.drop(week_table)
        checkpoint.notes["weeks_left"].remove(week_table)
        checkpoint.publish()
        if weeks_written == max_weeks:
            log.info("load paused with %s left", checkpoint.notes["weeks_left"])
            return None

    draft = Transaction(spark, warehouse_folder)
    draft.take_over(checkpoint)
    snapshot = _validate_and_publish(draft, payments)

    cleanup = Transaction(spark, checkpoint_folder)
    cleanup.drop(*cleanup.tables)
    cleanup.notes.clear()
    cleanup.publish()
    return snapshot


def _write_dimensions(draft: Transaction, payments: DataFrame) -> None:
    spark = payments.sparkSession
    transactions = as_transactions(payments)
    auxiliary_tables = {
        ACCOUNT_TYPES: dimensions.account_type_dimension(spark),
        TIME: dimensions.time_dimension(transactions),
        REJECTED_PAYMENTS: unloadable_payments(payments),
    }
    run_in_parallel(
        spark,
        lambda: draft.replace({ACCOUNTS: ACCOUNT_DIMENSION.build(transactions)}),
        lambda: draft.replace({TYPES: TYPE_DIMENSION.build(transactions)}),
        lambda: draft.replace(auxiliary_tables),
    )


def _ids(draft: Transaction) -> list[DataFrame]:
    return [draft.table(dimension.table) for dimension in dimensions.NAMED_DIMENSIONS]


def _write_keyed_weeks(draft: Transaction, payments: DataFrame) -> list[str]:
    """Resolve surrogate keys, write one staging table per week, and return the table names."""
    weeks = sorted(
        week for (week,) in draft.table(TIME).select("sim_week").distinct().collect()
    )
    keyed = dimensions.resolve_payment_keys(payments, _ids(draft))
    columns_by_table = {f"week_{week}": keyed.columns for week in weeks or [1]}
    draft.append_routed(
        keyed, concat(lit("week_"), sim_week(col("step"))), columns_by_table
    )
    return list(columns_by_table)


def _validate_and_publish(draft: Transaction, payments: DataFrame) -> Snapshot:
    constraints = get_constraints(FACT, TYPES, ACCOUNT_TYPES, ACCOUNTS, TIME)
    run_in_parallel(
        draft.spark,
        lambda: enforce_constraints(
            {name: draft.table(name) for name in constraints}, constraints
        ),
        lambda: draft.replace({RECONCILIATION: _reconcile(draft, payments)}),
    )
    clear_append_metadata(draft)
    return draft.publish()


def _reconcile(draft: Transaction, payments: DataFrame) -> DataFrame:
    """Reconcile the source row count against the loaded and rejected counts.

    A mismatch explained by rejected rows only logs a warning. Any other mismatch raises
    `DataQualityError`.
    """
    source_count = payments.count()
    loaded_count = draft.row_count(FACT)
    rejected_counts = dict(
        draft.table(REJECTED_PAYMENTS).groupBy("reason").count().collect()
    )
    if source_count != loaded_count + sum(rejected_counts.values()):
        raise DataQualityError(
            f"of {source_count} payments, {loaded_count} were loaded; rejected: {rejected_counts}"
        )
    level = logging.INFO if source_count == loaded_count else logging.WARNING
    log.log(level, "loaded %d of %d payments", loaded_count, source_count)
    counts = (
        source_count,
        loaded_count,
        rejected_counts.get(MISSING_KEY, 0),
        rejected_counts.get(MISSING_VALUE, 0),
    )
    return create_literal_df(
        draft.spark,
        [(*counts, source_count == loaded_count)],
        "source_rows bigint, loaded_rows bigint, missing_key_rows bigint, "
        "missing_value_rows bigint, matches boolean",
    )
