"""Detect fraud patterns as soon as the payment that completes a pattern arrives."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
)

from tillstone.functions.calendar import sim_day
from tillstone.operators.joins import lookup_join, salted_join
from tillstone.plans.accounts.cash_outs import cash_legs
from tillstone.plans.payments import all_not_null, as_transactions
from tillstone.sources.keyed import filter_by_keys
from tillstone.sources.published import Transaction, Snapshot
from tillstone.sources.scratch import materialize
from tillstone.streaming.job import ROCKSDB_STATE_STORE_CONF, StreamJob

_TOTAL_COLUMNS = ("payment_count", "total_amount", "fraud_count")


class CashOutAlerts(StreamJob):
    """Appends to `alerts` when an account cashes out the exact amount of a recent incoming transfer.

    The two legs can arrive in any order and arbitrarily late, so all are retained in `cash_legs`.
    A table is used because stream-stream join state would skew a hot account onto one task. It is
    sorted by day and account, so a batch reads only the Parquet pages for its days and accounts.
    """

    max_delay = 24
    _link = ["account_name", "amount"]

    def prepare(self, stream: DataFrame) -> DataFrame:
        legs = cash_legs(as_transactions(stream)).drop("is_fraud")
        return legs.withColumn("sim_day", sim_day(col("step")))

    def apply(self, txn: Transaction, batch: DataFrame) -> None:
        existing_legs = txn.table("cash_legs") if "cash_legs" in txn else None
        txn.keep_in_order("cash_legs", "sim_day", "account_name")
        txn.append(cash_legs=batch)
        new_legs = txn.added("cash_legs")
        legs = new_legs.withColumn("is_new", lit(True))
        if existing_legs is not None:
            legs = legs.unionByName(self._within_reach(existing_legs, new_legs))
        txn.append(alerts=self._new_alerts(legs))

    def summarize(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.table("alerts")

    def _within_reach(self, existing_legs: DataFrame, new_legs: DataFrame) -> DataFrame:
        """Return existing legs that match a new leg on account and amount.

        Only legs within `max_delay` of one of the batch's per-day step ranges are considered.
        """
        step_ranges = (
            new_legs.groupBy("sim_day").agg(F.min("step"), F.max("step")).collect()
        )
        range_filters = [
            col("step").between(min_step - self.max_delay, max_step + self.max_delay)
            for _, min_step, max_step in step_ranges
        ]
        accounts = materialize(new_legs.select("account_name").distinct())
        candidates = filter_by_keys(
            existing_legs.filter(reduce(or_, range_filters, lit(False))), accounts
        )
        matched = lookup_join(
            candidates, new_legs.select(*self._link).distinct(), self._link, "left_semi"
        )
        return materialize(matched).withColumn("is_new", lit(False))

    def _new_alerts(self, legs: DataFrame) -> DataFrame:
        """Return matching transfer and cash-out pairs in which at least one leg is new.

        Each transfer first finds its matching hours in a lookup with one row per account and amount.
        Joining to the cash-outs on those hours then produces only pairs that are alerts.
        """
        cash_outs = legs.filter(~col("is_transfer")).select(
            *self._link,
            struct("step", "is_new").alias("slot"),
            col("source_id").alias("cashout_id"),
        )
        cash_out_slots = cash_outs.groupBy(*self._link).agg(
            collect_set("slot").alias("slots")
        )
        matching_slots = F.filter(
            "slots",
            lambda slot: (slot["step"] - col("step")).between(0, self.max_delay)
            & (slot["is_new"] | col("is_new")),
        )
        transfers = lookup_join(
            legs.filter("is_transfer"), materialize(cash_out_slots), self._link, "inner"
        )
        matched = transfers.withColumn("slot", explode(matching_slots)).drop("slots")
        return salted_join(
            materialize(matched), cash_outs, [*self._link, "slot"]
        ).select(
            col("source_id").alias("transfer_id"),
            "cashout_id",
            *self._link,
            (col("slot.step") - col("step")).alias("delay_steps"),
        )


class SenderBurstDetector(StreamJob):
    """Detects bursts: runs of consecutive hours in which a sender makes at least four payments in total.

    A late payment can merge two short runs, so the state store keeps every hour's totals, in one
    fixed-size row per sender and pane. Each pane also tracks three hours on either side, which is
    enough to determine which of its own hours are in a burst. Only those are written to `burst_hours`.
    """

    output_mode = "update"
    default_settings = ROCKSDB_STATE_STORE_CONF
    # Most payments create one or two panes, which take about 15 times the payment's size in Parquet.
    task_bytes = 8 << 20
    min_payments = 4
    pane_steps = 8

    def prepare(self, stream: DataFrame) -> DataFrame:
        step = col("step")
        overlap = self.min_payments - 1
        first_pane, last_pane = (
            end - pmod(end, self.pane_steps) for end in (step - overlap, step + overlap)
        )

        def aggregate_hour(offset: int) -> Column:
            at_offset = col("offset") == offset
            return struct(
                (col("pane_start") + offset).alias("step"),
                count_if(at_offset).alias("payment_count"),
                coalesce(F.sum(when(at_offset, col("amount"))), lit(0.0)).alias(
                    "total_amount"
                ),
                count_if(at_offset & col("is_fraud")).alias("fraud_count"),
            )

        return (
            as_transactions(stream)
            .filter(all_not_null("sender_name", "step"))
            .withColumn(
                "pane_start",
                explode(sequence(first_pane, last_pane, lit(self.pane_steps))),
            )
            .withColumn("offset", step - col("pane_start"))
            .groupBy(col("sender_name").alias("account_name"), "pane_start")
            .agg(
                count("*").alias("payments_seen"),
                array(
                    *map(aggregate_hour, range(-overlap, self.pane_steps + overlap))
                ).alias("hours"),
            )
        )

    def apply(self, txn: Transaction, batch: DataFrame) -> None:
        pane_keys = ("account_name", "pane_start")
        in_pane = (col("step") - col("pane_start")).between(0, self.pane_steps - 1)
        burst_hours = (
            batch.filter(col("payments_seen") >= self.min_payments)
            .select(*pane_keys, inline("hours"))
            .filter(col("payment_count") > 0)
            .withColumn("run", _consecutive_run_id(*pane_keys))
            .withColumn(
                "in_run",
                F.sum("payment_count").over(Window.partitionBy(*pane_keys, "run")),
            )
            .filter(in_pane & (col("in_run") >= self.min_payments))
            .select(struct("account_name", "step").alias("hour"), *_TOTAL_COLUMNS)
        )
        # Runs only grow, so a burst hour never needs to be deleted.
        txn.upsert("burst_hours", burst_hours, key="hour")

    def summarize(self, snapshot: Snapshot) -> DataFrame:
        return (
            snapshot.table("burst_hours")
            .select("hour.*", *_TOTAL_COLUMNS)
            .withColumn("run", _consecutive_run_id("account_name"))
            .groupBy("account_name", "run")
            .agg(
                F.min("step").alias("first_step"),
                F.max("step").alias("last_step"),
                *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
            )
            .drop("run")
        )


def _consecutive_run_id(*partition_cols: str) -> Column:
    """Return a gaps-and-islands ID shared by consecutive hours.

    Assumes at most one row per hour in each window partition.
    """
    return col("step") - row_number().over(
        Window.partitionBy(*partition_cols).orderBy("step")
    )
