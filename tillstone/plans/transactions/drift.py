"""Detect week-over-week drift in amounts and balance drains, so thresholds can be recalibrated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, sqrt, try_divide

from tillstone.operators.ordering import running_counts

# The critical value of the two-sample Kolmogorov-Smirnov test at the 1% level.
CRITICAL_VALUE = 1.628


def weekly_drift(
    transactions: DataFrame, critical_value: float = CRITICAL_VALUE
) -> DataFrame:
    """Compute the exact week-over-week Kolmogorov-Smirnov distance for each type and measure.

    Each value is used in the comparisons for both its own week and the next. Both empirical CDFs
    are computed from running counts, so no single task sorts a whole week.
    """
    group_cols = ["transaction_type", "measure_name", "sim_week"]
    values = (
        transactions.unpivot(
            ["transaction_type", "sim_week"],
            ["amount", "balance_drain"],
            "measure_name",
            "value",
        )
        .filter(isnotnull("value"))
        .withColumn("lag", explode(lit([0, 1])))
        .withColumn("sim_week", col("sim_week") + col("lag"))
    )
    samples = {"own": col("lag") == 0, "previous": col("lag") == 1}
    counts = running_counts(values, "value", group_cols, samples)
    cdf, prev_cdf = (
        try_divide(col(s) + col(f"{s}_before"), f"{s}_total") for s in samples
    )
    threshold = critical_value * sqrt(1 / col("n") + 1 / col("previous_n"))
    return (
        counts.filter((col("own_total") > 0) & (col("previous_total") > 0))
        .groupBy(*group_cols)
        .agg(
            F.max("own_total").alias("n"),
            F.max("previous_total").alias("previous_n"),
            F.max(F.abs(cdf - prev_cdf)).alias("ks_distance"),
        )
        .withColumns(
            {"critical_distance": threshold, "drifted": col("ks_distance") > threshold}
        )
    )
