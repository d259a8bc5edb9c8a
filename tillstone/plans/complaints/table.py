"""Load complaint exports into the warehouse's complaints table.

Both the full refresh and the upsert validate the table before publishing it, and write rejected
export rows to `rejected_complaints`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    struct,
    when,
)

from tillstone.operators.constraints import enforce_constraints
from tillstone.operators.joins import lookup_join
from tillstone.operators.keys import latest_per_key
from tillstone.plans.complaints.cleaning import (
    COMPLAINT_COLUMNS,
    clean_export,
    revision_order,
)
from tillstone.plans.warehouse.schema import (
    COMPLAINT_OUTCOMES,
    COMPLAINTS,
    REJECTED_COMPLAINTS,
    get_constraints,
)
from tillstone.sources.published import Transaction, Snapshot
from tillstone.sources.scratch import materialize

log = logging.getLogger(__name__)


def latest_revisions(cleaned: DataFrame) -> DataFrame:
    """Return the latest revision for each valid complaint ID."""
    valid = cleaned.filter(isnotnull("complaint_id")).drop("id_text")
    return latest_per_key(valid, ["complaint_id"], revision_order(cleaned))


def get_rejected_rows(cleaned: DataFrame) -> DataFrame:
    """Return the rejected rows of a `_materialize_export` result, each with a `reason`.

    A row is rejected if it has an invalid ID, is superseded by a later revision, or is an exact
    duplicate of the loaded row.
    """
    sort_key = struct(struct(*revision_order(cleaned)).alias("revision"), "row_no")
    duplicate_ids = (
        cleaned.groupBy("complaint_id")
        .agg(F.max(sort_key).alias("last"), count("*").alias("revisions"))
        .filter(col("revisions") > 1)
    )
    reason = (
        when(isnull("complaint_id"), "bad_id")
        .when(sort_key["revision"] < col("last.revision"), "superseded")
        .when(sort_key < col("last"), "repeated")
    )
    return (
        lookup_join(cleaned, materialize(duplicate_ids), ["complaint_id"])
        .select(*cleaned.drop("row_no").columns, reason.alias("reason"))
        .filter(isnotnull("reason"))
    )


def merge_complaints(existing: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert one revision per ID, recording each complaint's merge result in `outcome`."""

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select("complaint_id", struct(*COMPLAINT_COLUMNS[1:]).alias(name))

    old, new = col("old"), col("new")
    outcome = (
        when(new.isNull(), "kept")
        .when(old.isNull(), "inserted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        pack_as_struct(existing, "old")
        .join(pack_as_struct(revisions, "new"), "complaint_id", "full")
        .withColumn("current", coalesce(new, old))
        .select("complaint_id", "current.*", outcome.alias("outcome"))
    )


def replace_complaints(export: DataFrame, warehouse_folder: str) -> Snapshot:
    """Create or overwrite the complaints table from an export."""
    txn = Transaction(export.sparkSession, warehouse_folder)
    cleaned = _materialize_export(export)
    txn.drop(COMPLAINT_OUTCOMES)
    return _publish(txn, latest_revisions(cleaned), cleaned)


def upsert_complaints(export: DataFrame, warehouse_folder: str) -> Snapshot:
    """Upsert an export into the complaints table and record the results in `complaint_outcomes`."""
    txn = Transaction(export.sparkSession, warehouse_folder)
    cleaned = _materialize_export(export)
    revisions = latest_revisions(cleaned)
    existing = txn.table_or_empty(COMPLAINTS, revisions.schema)
    merged = materialize(merge_complaints(existing, revisions))
    outcomes = merged.filter(col("outcome") != "kept").select("complaint_id", "outcome")
    txn.replace({COMPLAINT_OUTCOMES: outcomes})
    return _publish(txn, merged, cleaned)


def with_outcomes(warehouse: Snapshot) -> DataFrame:
    """Return all complaints with their `outcome` from the latest merge."""
    complaints = warehouse.table(COMPLAINTS)
    outcomes = warehouse.table(COMPLAINT_OUTCOMES)
    return complaints.join(outcomes, "complaint_id", "left").fillna({"outcome": "kept"})


def _materialize_export(export: DataFrame) -> DataFrame:
    """Clean and materialize the export, with a stable `row_no` to distinguish exact duplicates."""
    return materialize(
        clean_export(export).withColumn("row_no", monotonically_increasing_id())
    )


def _publish(txn: Transaction, complaints: DataFrame, cleaned: DataFrame) -> Snapshot:
    table = complaints.select(*COMPLAINT_COLUMNS)
    txn.replace({COMPLAINTS: table, REJECTED_COMPLAINTS: get_rejected_rows(cleaned)})
    enforce_constraints(
        {COMPLAINTS: txn.table(COMPLAINTS)}, get_constraints(COMPLAINTS)
    )
    snapshot = txn.publish()
    log.info("the complaints table holds %d rows", snapshot.row_count(COMPLAINTS))
    return snapshot
