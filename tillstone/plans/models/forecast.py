"""Forecast hourly transaction volume from daily and weekly seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when

from tillstone.functions.calendar import HOURS_PER_WEEK, hour_of_day, sim_day
from tillstone.plans.payments import all_not_null
from tillstone.sources.scratch import materialize_with_metrics

# Model factors in fitting order, as (grouping keys, prior count). The prior shrinks a factor toward
# 1: with that many transactions, the factor lies halfway between 1 and its observed value.
_FACTORS = (
    (["transaction_type"], 0),
    (["hour_of_day"], 1),
    (["weekday"], 1),
    (["transaction_type", "hour_of_day"], 200),
)


def forecast_hourly_volume(
    transactions: DataFrame, horizon: int = HOURS_PER_WEEK
) -> DataFrame:
    """Return actual and forecast counts per type for a holdout of the last `horizon` hours.

    The model is trained on the preceding hours. It multiplies each type's mean volume by shared
    hour-of-day and weekday factors, and by a per-type hourly factor shrunk toward 1 for sparse data.
    """
    step = col("step")
    actual = col("actual_count")
    forecast = col("forecast_count")
    counts, metrics = materialize_with_metrics(
        transactions.filter(all_not_null("step", "transaction_type"))
        .groupBy("transaction_type", step)
        .agg(F.count("*").alias("actual_count")),
        last_step=F.max(step),
    )
    last_step = metrics["last_step"] or 1
    is_training = step <= last_step - horizon
    hourly = (
        counts.filter(is_training)
        .select("transaction_type")
        .distinct()
        .withColumn("step", explode(sequence(lit(1), lit(last_step).cast("bigint"))))
        .join(counts, ["transaction_type", "step"], "left")
        .fillna({"actual_count": 0})
        .withColumns({"hour_of_day": hour_of_day(step), "weekday": sim_day(step) % 7})
        .withColumn("forecast_count", lit(1.0))
    )
    for keys, prior in _FACTORS:
        observed, fitted = (
            F.sum(when(is_training, count).otherwise(0)).over(Window.partitionBy(*keys))
            + prior
            for count in (actual, forecast)
        )
        hourly = hourly.withColumn("forecast_count", forecast * observed / fitted)
    return hourly.filter(~is_training).select(
        "transaction_type", step, actual, forecast
    )
