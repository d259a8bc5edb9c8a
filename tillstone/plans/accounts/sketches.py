"""Approximate account metrics from fixed-size sketches, without shuffling by account name."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from tillstone.execution import coalesce_for_sketches

# 2^14 registers give a standard error of 0.8% in about 16 KB.
SKETCH_LOG_SIZE = 14


def daily_account_sketches(transactions: DataFrame) -> DataFrame:
    """Compute each day's exact `payment_count` and HyperLogLog sketch of senders and receivers."""

    def build_sketch(column: str) -> Column:
        # Hash account names first, since the sketch would otherwise skip empty strings.
        return hll_sketch_agg(
            when(isnotnull(column), xxhash64(column)), SKETCH_LOG_SIZE
        )

    return (
        coalesce_for_sketches(transactions.filter(isnotnull("step")))
        .groupBy("sim_day", "sim_week")
        .agg(
            count("*").alias("payment_count"),
            hll_union(build_sketch("sender_name"), build_sketch("receiver_name")).alias(
                "accounts"
            ),
        )
    )


def active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct active accounts per day, per week and overall from the daily sketches."""
    periods = create_map(
        lit("day"), "sim_day", lit("week"), "sim_week", lit("all"), lit(0)
    )
    return (
        sketches.select("*", explode(periods).alias("period_kind", "period_no"))
        .groupBy("period_kind", "period_no")
        .agg(
            F.sum("payment_count").alias("payment_count"),
            hll_sketch_estimate(hll_union_agg("accounts")).alias("active_accounts"),
        )
    )


def find_frequent_receivers(transactions: DataFrame, share: float = 0.001) -> DataFrame:
    """Return all receivers with at least `share` of the transactions, and none below half of that.

    A frequent-items sketch tracking 16/share names has an error below share/4, so the threshold is
    set to 0.75 * share. At most 2/share names can exceed share/2.
    """
    top_k_sql = (
        f"approx_top_k(receiver_name, {math.ceil(2 / share)}, {math.ceil(16 / share)})"
    )
    total = col("total_rows")
    return (
        coalesce_for_sketches(transactions.filter(isnotnull("receiver_name")))
        .agg(expr(top_k_sql).alias("heaviest"), count("*").alias("total_rows"))
        .select(inline("heaviest").alias("account_name", "estimated_count"), total)
        .filter(col("estimated_count") >= 0.75 * share * total)
    )
