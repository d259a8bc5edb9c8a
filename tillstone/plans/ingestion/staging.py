"""Shared helpers that stage valid records and quarantine invalid ones in a single pass."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, size, when

from tillstone.session import set_default
from tillstone.sources.published import Transaction, Snapshot

log = logging.getLogger(__name__)

QUARANTINE = "quarantine"
WRONG_FIELD_COUNT = "wrong_field_count"
UNCLOSED_QUOTE = "unclosed_quote"

# Columns that identify the source of a staged record.
LINEAGE_COLUMNS = ("source_file", "record_id")
# Columns written only to the quarantine table. A source may not have all of them.
QUARANTINE_COLUMNS = ("reason", "record", "texts")

_COMPILED_METHOD_BYTES = 8000


def is_record_or_rejection() -> Column:
    """Return a predicate that excludes only the placeholder row of a valid file with no records."""
    return isnotnull("record") | isnotnull("layout.rejection")


def structural_error() -> Column:
    """Return the error code for a rejected file, unclosed quote or wrong field count, else null."""
    wrong_field_count = size("fields") != col("layout.width")
    error = when(isnull("fields"), UNCLOSED_QUOTE).when(
        wrong_field_count, WRONG_FIELD_COUNT
    )
    return coalesce("layout.rejection", error)


def append_records(
    txn: Transaction,
    table: str,
    records: DataFrame,
    lineage: tuple[str, ...] = LINEAGE_COLUMNS,
) -> None:
    """Append records with a null `reason` to `table`, and quarantine the rest as raw text."""
    # Whole-stage codegen would fuse all column parsing into a method too large to JIT-compile.
    set_default(
        records.sparkSession,
        "spark.sql.codegen.hugeMethodLimit",
        _COMPILED_METHOD_BYTES,
    )
    staged_cols = [name for name in records.columns if name not in QUARANTINE_COLUMNS]
    quarantine_cols = [name for name in QUARANTINE_COLUMNS if name in records.columns]
    txn.append_routed(
        records,
        when(isnull("reason"), table).otherwise(QUARANTINE),
        {table: staged_cols, QUARANTINE: [*lineage, *quarantine_cols]},
    )


def stage(records: DataFrame, table: str, staged_folder: str) -> Snapshot:
    """Overwrite `table` and the quarantine table in a staging folder."""
    txn = Transaction(records.sparkSession, staged_folder)
    txn.drop(table, QUARANTINE)
    append_records(txn, table, records)
    staged = txn.publish()
    log.info(
        "staged %d %s, quarantined %d",
        staged.row_count(table),
        table,
        staged.row_count(QUARANTINE),
    )
    return staged
