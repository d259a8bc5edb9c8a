"""The four reporting views, as functions and as temporary views for ad-hoc SQL.

`type_column` lets a view group by the type's name or by its key, whichever its input has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, trunc

from tillstone.functions.calendar import year_month
from tillstone.plans.warehouse.reading import with_time
from tillstone.plans.warehouse.schema import COMPLAINTS, FACT, TIME
from tillstone.sources.tables import Tables

DAYS_PER_MONTH = 30


def monthly_volume(
    facts: DataFrame, type_column: str, whole_months: bool = False
) -> DataFrame:
    """Return the total amount and transaction count per type and `sim_month`.

    By default `sim_month` is the day divided by 30, so each day maps to a distinct fractional
    month. With `whole_months`, days 1 to 30 form month 1.
    """
    day = col("sim_day")
    if whole_months:
        period_columns = [(floor((day - 1) / DAYS_PER_MONTH) + 1).alias("sim_month")]
    else:
        period_columns = [day, (day / DAYS_PER_MONTH).alias("sim_month")]
    return facts.groupBy(type_column, *period_columns).agg(
        F.sum("amount").alias("total_amount"), count("*").alias("transaction_count")
    )


def fraud_counts() -> list[Column]:
    """Return row count, fraud count and fraud rate aggregates. A null label counts as not fraud."""
    total = count("*")
    fraud = count_if("is_fraud")
    rate = fraud / total
    return [
        total.alias("total_count"),
        fraud.alias("fraud_count"),
        rate.alias("fraud_rate"),
    ]


def fraud_by_type(
    facts: DataFrame, type_column: str, *extra_aggregates: Column
) -> DataFrame:
    """Compute `fraud_counts` and any extra aggregates per type in a single pass."""
    return facts.groupBy(type_column).agg(*fraud_counts(), *extra_aggregates)


def monthly_complaints(complaints: DataFrame) -> DataFrame:
    """Count complaints per product and `yyyy-MM`. Null dates form a separate group."""
    return (
        complaints.groupBy("product", trunc("date_received", "month").alias("month"))
        .agg(count("*").alias("complaint_count"))
        .select(
            "product", year_month(col("month")).alias("year_month"), "complaint_count"
        )
    )


def balance_anomalies(
    facts: DataFrame, id_column: str, tolerance: float = 0.01
) -> DataFrame:
    """Return transactions labelled not fraud whose sender balance changed by over `tolerance`."""
    exceeds_tolerance = F.abs("balance_drain") > tolerance
    return facts.filter(~col("is_fraud") & exceeds_tolerance).select(
        id_column, "amount", "balance_drain", "is_fraud"
    )


def register_views(tables: Tables) -> None:
    """Register temporary views for the tables and the reports they support. No data is stored."""
    views = dict(tables)
    if FACT in tables:
        facts = tables[FACT]
        type_id = "transaction_type_id"
        views["v_monthly_volume"] = monthly_volume(
            with_time(facts, tables[TIME]), type_id
        ).drop("sim_day")
        views["v_fraud_by_type"] = fraud_by_type(facts, type_id)
        views["v_balance_anomalies"] = balance_anomalies(facts, "transaction_id")
    if COMPLAINTS in tables:
        views["v_monthly_complaints"] = monthly_complaints(tables[COMPLAINTS])
    for name, df in views.items():
        df.createOrReplaceTempView(name)
