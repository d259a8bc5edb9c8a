"""Rolling totals and data quality metrics for the payment stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    isnull,
    lit,
    sequence,
)

from tillstone.operators.joins import lookup_join
from tillstone.plans.payments import all_not_null, as_transactions
from tillstone.plans.warehouse.dimensions import NAMED_DIMENSIONS
from tillstone.sources.keyed import SMALL_PAGE_OPTIONS, filter_by_keys
from tillstone.sources.published import Transaction, Snapshot
from tillstone.sources.scratch import materialize
from tillstone.sources.tables import Tables
from tillstone.streaming.job import StreamJob


class RollingTotals(StreamJob):
    """Maintains `rolling_totals`: volume, mean amount and fraud count per type and 24-hour window.

    The state store holds one row per type and six-hour pane, so it doesn't grow with payment volume,
    and each payment updates one pane rather than four sliding windows.
    """

    output_mode = "complete"
    pane_steps = 6
    panes_per_window = 4

    def prepare(self, stream: DataFrame) -> DataFrame:
        pane = floor((col("step") - 1) / self.pane_steps).alias("pane")
        return (
            as_transactions(stream)
            .filter(all_not_null("step", "transaction_type", "amount"))
            .groupBy(pane, "transaction_type")
            .agg(
                count("*").alias("volume"),
                F.sum("amount").alias("total_amount"),
                count_if("is_fraud").alias("fraud_count"),
            )
        )

    def apply(self, txn: Transaction, batch: DataFrame) -> None:
        first_panes = sequence(col("pane") - (self.panes_per_window - 1), "pane")
        last_step = col("first_step") + (self.pane_steps * self.panes_per_window - 1)
        window_totals = (
            batch.withColumn("first_pane", explode(first_panes))
            .withColumn("first_step", col("first_pane") * self.pane_steps + 1)
            .groupBy("first_step", "transaction_type", last_step.alias("last_step"))
            .agg(
                F.sum("volume").alias("volume"),
                (F.sum("total_amount") / F.sum("volume")).alias("mean_amount"),
                F.sum("fraud_count").alias("fraud_count"),
            )
        )
        txn.replace(rolling_totals=window_totals)

    def summarize(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.table("rolling_totals")


class QualityMonitor(StreamJob):
    """Maintains `daily_quality`: daily counts of incoming payments that would fail a warehouse check.

    Each dimension's natural keys are sorted and materialized once, and a batch looks up only the
    keys it references.
    """

    _checks = {
        "transaction_type": "unknown_types",
        "sender_name": "unknown_senders",
        "receiver_name": "unknown_receivers",
    }

    def __init__(self, spark: SparkSession, output_folder: str, warehouse: Tables):
        super().__init__(spark, output_folder)
        name_dfs = (
            warehouse[d.table].select(d.name_column).distinct()
            for d in NAMED_DIMENSIONS
        )
        self._stored_names = [
            materialize(names.orderBy(1), **SMALL_PAGE_OPTIONS) for names in name_dfs
        ]

    def prepare(self, stream: DataFrame) -> DataFrame:
        return as_transactions(stream).select(
            "sim_day", "is_fraud", "amount", *self._checks
        )

    def apply(self, txn: Transaction, batch: DataFrame) -> None:
        flagged_batch = batch
        checks = self._checks.items()
        for dimension, stored_names in zip(NAMED_DIMENSIONS, self._stored_names):
            matched_names = materialize(
                filter_by_keys(stored_names, materialize(dimension.names_in(batch)))
            )
            for role in dimension.roles:
                role_lookup = matched_names.toDF(role).withColumn(
                    f"knows_{role}", lit(True)
                )
                flagged_batch = lookup_join(
                    flagged_batch, role_lookup, [role], key_source=batch
                )
        batch_counts = flagged_batch.groupBy("sim_day").agg(
            count("*").alias("row_count"),
            count_if(isnull("is_fraud")).alias("null_labels"),
            count_if(col("amount") < 0).alias("negative_amounts"),
            *(count_if(isnull(f"knows_{role}")).alias(name) for role, name in checks),
        )
        existing_counts = txn.table_or_empty("daily_quality", batch_counts.schema)
        sum_exprs = [F.sum(name).alias(name) for name in batch_counts.columns[1:]]
        txn.replace(
            daily_quality=existing_counts.union(batch_counts)
            .groupBy("sim_day")
            .agg(*sum_exprs)
        )

    def summarize(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.table("daily_quality")
