"""Match each transfer to the receiver's next cash-out of 50% to 100% of the transfer amount.

Joining every transfer into an account with every cash-out from it would be quadratic for a hot
account. However, amounts from a/2 to a cover only a prefix of a's log2 bucket (`octave`) and a
suffix of the one below, so cash-outs are bucketed by account, octave and hour. A bucket's minimum
and maximum amounts determine whether it contains a match. With the bucket sorted by amount,
ascending or descending, the lowest matching ID is a running minimum at the transfer's position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    isnotnull,
    lit,
    log2,
    rint,
    struct,
    when,
)

from tillstone.execution import filter_without_pushdown
from tillstone.operators.joins import lookup_join
from tillstone.operators.sequences import with_preceding_extreme
from tillstone.plans.payments import CASH_OUT, TRANSFER, all_not_null
from tillstone.sources.scratch import materialize

_BUCKET_KEYS = ["account_name", "octave", "step"]


def cash_legs(transactions: DataFrame) -> DataFrame:
    """Select transfers (keyed by receiver) and cash-outs (keyed by sender) with positive amounts."""
    is_transfer = col("transaction_type") == TRANSFER
    account = when(is_transfer, col("receiver_name")).otherwise(col("sender_name"))
    return (
        transactions.filter(col("transaction_type").isin(TRANSFER, CASH_OUT))
        .withColumns({"is_transfer": is_transfer, "account_name": account})
        .filter(all_not_null("step", "account_name") & (col("amount") > 0))
        .select(
            "source_id", "is_transfer", "account_name", "step", "amount", "is_fraud"
        )
    )


def _log2_bucket(amount: Column) -> Column:
    """Return floor(log2(amount)), corrected for floating-point error in the logarithm."""
    exponent = rint(log2(amount))
    return (exponent - (amount < F.pow(2.0, exponent)).cast("int")).cast("int")


def _payment_struct() -> Column:
    return struct("step", "source_id", "amount", "is_fraud")


def _find_candidate_buckets(
    transfers: DataFrame, cash_outs: DataFrame, max_delay: int
) -> DataFrame:
    """Find each transfer's earliest matching bucket per octave and period, at most four in total.

    A cash-out in the bucket matches if `direction` times its amount is at most the probe's `place`.
    """
    period = floor(col("step") / (max_delay + 1))
    bucket_stats = (
        cash_outs.groupBy(*_BUCKET_KEYS)
        .agg(F.min("amount").alias("least"), F.max("amount").alias("greatest"))
        .groupBy("account_name", "octave", period.alias("period"))
        .agg(collect_list(struct("step", "least", "greatest")).alias("shelves"))
    )
    is_same_octave = col("direction") == 1
    amount = col("amount")
    exploded = (
        transfers.withColumn("period", explode(array(period, period + 1)))
        .withColumn("direction", explode(lit([1, -1])))
        .withColumn("octave", col("octave") - (~is_same_octave).cast("int"))
        .withColumn("place", when(is_same_octave, amount).otherwise(-amount / 2))
    )

    def has_match(bucket: Column) -> Column:
        min_sort_key = when(is_same_octave, bucket["least"]).otherwise(
            -bucket["greatest"]
        )
        is_within_delay = (bucket["step"] - col("step")).between(0, max_delay)
        return is_within_delay & (min_sort_key <= col("place"))

    earliest_step = array_min(F.filter("shelves", has_match)["step"])
    candidates = lookup_join(
        exploded,
        materialize(bucket_stats),
        ["account_name", "octave", "period"],
        "inner",
    )
    probes = candidates.withColumn("transfer", _payment_struct()).withColumn(
        "step", earliest_step
    )
    columns = [*_BUCKET_KEYS, "direction", "place", "transfer"]
    return filter_without_pushdown(probes.select(*columns), isnotnull("step"))


def transfer_cash_out_pairs(transactions: DataFrame, max_delay: int = 24) -> DataFrame:
    """Match each transfer to the receiver's first cash-out of 50% to 100% of its amount.

    Cash-outs within `max_delay` steps are ordered by step, then ID. One cash-out may match several
    transfers.
    """
    legs = cash_legs(transactions).withColumn("octave", _log2_bucket(col("amount")))
    cash_outs = legs.filter(~col("is_transfer"))
    scan_keys = [*_BUCKET_KEYS, "direction"]
    probes = materialize(
        _find_candidate_buckets(legs.filter("is_transfer"), cash_outs, max_delay)
    )
    candidates = lookup_join(
        cash_outs, probes.select(*scan_keys).distinct(), _BUCKET_KEYS, "inner"
    ).select(
        *scan_keys,
        (col("direction") * col("amount")).alias("place"),
        _payment_struct().alias("cash_out"),
    )
    # The bounds are inclusive, so a transfer sorts after cash-outs with the same sort key.
    combined = materialize(candidates).unionByName(probes, allowMissingColumns=True)
    scanned = with_preceding_extreme(
        combined.withColumn("is_probe", isnotnull("transfer")),
        "match",
        F.min,
        col("cash_out"),
        key=scan_keys,
        order=["place"],
        tie_break=["is_probe"],
    )
    either_fraud = col("transfer.is_fraud") | col("match.is_fraud")
    return (
        scanned.filter(col("is_probe") & isnotnull("match"))
        .groupBy("transfer", "account_name")
        .agg(F.min("match").alias("match"))
        .select(
            col("transfer.source_id").alias("transfer_id"),
            col("match.source_id").alias("cashout_id"),
            "account_name",
            (col("match.step") - col("transfer.step")).alias("delay_steps"),
            col("transfer.amount").alias("transfer_amount"),
            col("match.amount").alias("cashout_amount"),
            coalesce(either_fraud, lit(False)).alias("either_fraud"),
        )
    )
