"""Maintain current state from change streams with duplicate and out-of-order messages."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    json_tuple,
    lit,
    struct,
    to_json,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillstone.execution import deduplicate_locally
from tillstone.functions.calendar import year_month
from tillstone.plans.complaints.cleaning import clean_export
from tillstone.sources.published import Transaction, Snapshot
from tillstone.streaming.job import ROCKSDB_STATE_STORE_CONF, StreamJob

# Adjacent complaint IDs share a state row because each row costs a Python call.
_IDS_PER_BLOCK = 256
_MIN_LONG = -(1 << 63)


class CorrectionTracker(StreamJob):
    """Upserts each corrected payment's latest change and message counts into `payment_states`.

    The state store tracks seen change IDs and each payment's state, so a batch touches only its own
    keys. State grows with the number of corrections and is therefore kept on disk in RocksDB.
    """

    output_mode = "update"
    default_settings = ROCKSDB_STATE_STORE_CONF

    def prepare(self, stream: DataFrame) -> DataFrame:
        change = struct(
            col("change_id").alias("last_change_id"),
            coalesce("voided", lit(False)).alias("is_voided"),
            "amount",
            col("is_fraud").cast("boolean").alias("is_fraud"),
        )
        deliveries = stream.select("source_id", change.alias("change"))
        change_keys = deduplicate_locally(stream.select("source_id", "change_id"))
        unique_change_keys = change_keys.dropDuplicates(["change_id"])
        return (
            deliveries.unionByName(unique_change_keys, allowMissingColumns=True)
            .groupBy("source_id")
            .agg(
                count("change").alias("deliveries"),
                count("change_id").alias("change_count"),
                F.max("change").alias("newest"),
            )
            .select("source_id", "deliveries", "change_count", "newest.*")
        )

    def apply(self, txn: Transaction, batch: DataFrame) -> None:
        txn.upsert("payment_states", batch, key="source_id")

    def summarize(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.table("payment_states")


class MonthlyComplaintCounts(StreamJob):
    """Maintains `monthly_counts` per product and resolution as complaints arrive and are revised.

    The state store tracks each complaint's current group, so a revision can retract it from that
    group without a full recount. Each micro-batch contains count deltas.
    """

    output_mode = "update"
    default_settings = ROCKSDB_STATE_STORE_CONF
    _group = ("product", "year_month", "resolution")

    def prepare(self, stream: DataFrame) -> DataFrame:
        complaints = clean_export(stream).withColumn(
            "year_month", year_month(col("date_received"))
        )
        # Columns must be non-null, or pandas would cast integers to floats.
        revisions = complaints.where(isnotnull("complaint_id")).select(
            "complaint_id",
            coalesce("export_row", lit(_MIN_LONG)).cast("bigint").alias("export_row"),
            to_json(struct(*self._group)).alias("group"),
        )
        return (
            revisions.mapInArrow(_drop_superseded_revisions, revisions.schema)
            .withColumn(
                "block", col("complaint_id") - col("complaint_id") % _IDS_PER_BLOCK
            )
            .groupBy("block")
            .applyInPandasWithState(
                _compute_count_deltas,
                "group string, complaint_count bigint",
                "complaint_ids array<bigint>, export_rows array<bigint>, groups array<string>",
                self.output_mode,
                GroupStateTimeout.NoTimeout,
            )
        )

    def apply(self, txn: Transaction, batch: DataFrame) -> None:
        deltas = batch.select(
            json_tuple("group", *self._group).alias(*self._group), "complaint_count"
        )
        counts = (
            deltas.union(txn.table_or_empty("monthly_counts", deltas.schema))
            .groupBy(*self._group)
            .agg(F.sum("complaint_count").alias("complaint_count"))
        )
        txn.replace(monthly_counts=counts.where(col("complaint_count") > 0))

    def summarize(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.table("monthly_counts")


def _drop_superseded_revisions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop superseded revisions before the shuffle sends all of a complaint's rows to one task."""
    for batch in batches:
        sorted_revisions = pa.table(batch).sort_by(
            [("export_row", "ascending"), ("group", "ascending")]
        )
        latest = sorted_revisions.group_by("complaint_id", use_threads=False).aggregate(
            [("export_row", "last"), ("group", "last")]
        )
        yield from latest.rename_columns(batch.schema.names).to_batches()


def _compute_count_deltas(
    block: tuple[int], arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a block's state with each complaint's latest revision and yield per-group deltas."""
    complaint_ids, export_rows, groups = state.getOption or ((), (), ())
    latest_by_id = dict(zip(complaint_ids, zip(export_rows, groups)))
    deltas = Counter()
    for pdf in arrivals:
        revisions = zip(pdf["export_row"].tolist(), pdf["group"].tolist())
        for complaint_id, incoming in zip(pdf["complaint_id"].tolist(), revisions):
            if current := latest_by_id.get(complaint_id):
                if incoming <= current:
                    continue
                deltas[current[1]] -= 1
            deltas[incoming[1]] += 1
            latest_by_id[complaint_id] = incoming
    state.update((list(latest_by_id), *map(list, zip(*latest_by_id.values()))))
    if deltas:
        yield pd.DataFrame(deltas.items(), columns=["group", "complaint_count"])
