"""Alert thresholds for the absolute balance drain, and backtests of simple fraud rules.

Null labels are treated as non-fraud, except in the backtest, which excludes unlabelled rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from tillstone.execution import coalesce_for_sketches
from tillstone.operators.ordering import (
    count_above,
    exact_percentiles,
    percentile_columns,
    running_counts,
)
from tillstone.sources.scratch import materialize
from tillstone.sources.tables import create_literal_df

TAIL_PERCENTILES = (75, 90, 95, 99)


def _drains(transactions: DataFrame) -> DataFrame:
    non_null = transactions.filter(isnotnull("balance_drain"))
    return non_null.withColumn("drain", F.abs("balance_drain"))


def drain_percentiles(
    transactions: DataFrame, percentiles: Sequence[int] = TAIL_PERCENTILES
) -> DataFrame:
    """Return the exact drain percentiles in one row, with columns such as `p75`."""
    quantiles = {f"p{pct}": pct / 100 for pct in percentiles}
    return percentile_columns(_drains(transactions), "drain", quantiles)


def fraud_tail_probability(
    transactions: DataFrame, percentiles: Sequence[int] = TAIL_PERCENTILES
) -> DataFrame:
    """Return each exact drain percentile and the fraud fraction among rows strictly above it."""
    quantiles = {f"p{pct}": pct / 100 for pct in percentiles}
    labels = create_literal_df(
        transactions.sparkSession,
        quantiles.items(),
        "threshold_label string, probability double",
    )
    tails = exact_percentiles(
        _drains(transactions),
        "drain",
        list(quantiles.values()),
        flags={"frauds": col("is_fraud")},
    )
    return labels.join(tails, "probability", "left").select(
        "threshold_label",
        col("percentile").alias("threshold_value"),
        coalesce("rows_above", lit(0)).alias("tail_rows"),
        try_divide("frauds_above", "rows_above").alias("p_fraud_given_threshold"),
    )


def approximate_thresholds(
    transactions: DataFrame,
    percentiles: Sequence[int] = (50, *TAIL_PERCENTILES),
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate drain percentiles in a single pass, per type and overall (reported as a null type).

    Each estimate is within `rank_error` times the group's row count of its true rank.
    """
    probabilities = [pct / 100 for pct in percentiles]
    thresholds = percentile_approx("drain", probabilities, int(1 / rank_error))
    exploded = explode(map_from_arrays(lit(list(percentiles)), "thresholds"))
    return (
        coalesce_for_sketches(
            _drains(transactions).filter(isnotnull("transaction_type"))
        )
        .rollup("transaction_type")
        .agg(count("*").alias("n"), thresholds.alias("thresholds"))
        .select("*", exploded.alias("percentile_no", "threshold_value"))
        .select("transaction_type", "percentile_no", "n", "threshold_value")
    )


def threshold_curve(transactions: DataFrame) -> DataFrame:
    """Return the alert count, precision and recall above each distinct drain value, in cents."""
    cents = col("drain") * 100
    # Round half up manually, since Spark's `round` converts every value to a decimal.
    rounded_cents = floor(cents) + (cents - floor(cents) >= 0.5).cast("bigint")
    counts = running_counts(
        _drains(transactions).withColumn("threshold_cents", rounded_cents),
        "threshold_cents",
        flags={"frauds": col("is_fraud")},
    )
    alerts = count_above("rows")
    true_positives = count_above("frauds")
    return counts.select(
        "threshold_cents",
        alerts.alias("rows_above"),
        true_positives.alias("frauds_above"),
        try_divide(true_positives, alerts).alias("p_fraud"),
        try_divide(true_positives, "frauds_total").alias("recall_rate"),
    )


def _rules(drain_threshold: Column) -> dict[str, Column]:
    drain = col("balance_drain")
    conditions = {
        "source_flag": col("is_flagged_fraud"),
        "sender_emptied": col("new_balance_sender") == 0,
        "receiver_zero": col("new_balance_receiver") == 0,
        "unexplained_drain": F.abs(drain - col("amount")) > 1,
        "large_drain": F.abs(drain) > drain_threshold,
    }
    return {
        name: coalesce(condition, lit(False)) for name, condition in conditions.items()
    }


def backtest_rules(
    transactions: DataFrame, large_drain_percentile: float = 0.95
) -> DataFrame:
    """Return the confusion matrix, precision and recall for five rules and a two-or-more vote.

    A rule with a null input evaluates to false. Rows are pre-aggregated by label and rule results
    (at most 64 combinations), and the rules are scored on those counts.
    """
    labelled = transactions.filter(isnotnull("is_fraud"))
    threshold = exact_percentiles(_drains(labelled), "drain", [large_drain_percentile])
    rules = _rules(materialize(threshold.select("lower_value")).scalar())
    votes = sum(col(name).cast("int") for name in rules)
    combinations = (
        labelled.select(
            "is_fraud", *(condition.alias(name) for name, condition in rules.items())
        )
        .groupBy("is_fraud", *rules)
        .count()
        .withColumn("two_or_more", votes >= 2)
    )

    def confusion_matrix(rule_name: str) -> Column:
        predicted = col(rule_name)
        is_fraud = col("is_fraud")
        cells = {
            "true_positives": predicted & is_fraud,
            "false_positives": predicted & ~is_fraud,
            "false_negatives": ~predicted & is_fraud,
            "true_negatives": ~predicted & ~is_fraud,
        }
        counts = [
            coalesce(F.sum(when(condition, col("count"))), lit(0)).alias(name)
            for name, condition in cells.items()
        ]
        return struct(lit(rule_name).alias("rule_name"), *counts)

    tp = col("true_positives")
    return (
        combinations.agg(
            array(*map(confusion_matrix, [*rules, "two_or_more"])).alias("rules")
        )
        .select(inline("rules"))
        .withColumn("precision_rate", try_divide(tp, tp + col("false_positives")))
        .withColumn("recall_rate", try_divide(tp, tp + col("false_negatives")))
    )
