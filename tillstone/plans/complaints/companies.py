"""Company-level complaint scorecards and surge detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    month,
    struct,
    trunc,
    when,
    year,
)

from tillstone.operators.ranking import rank_by_count
from tillstone.sources.scratch import materialize


def company_scorecard(complaints: DataFrame) -> DataFrame:
    """Compute share, rank, state count, top issue and top resolution per product and company.

    Ties for the most frequent issue or resolution go to the lexicographically smallest value.
    """
    facet = col("facet")
    value = col("value")
    row_count = col("count")

    def most_frequent(name: str) -> Column:
        return F.min(
            when(facet == name, struct((-row_count).alias("negated_rows"), value))
        )

    facets = ["issue", "resolution", "state"]
    company_stats = materialize(
        complaints.unpivot(["product", "company"], facets, "facet", "value")
        .groupBy("product", "company", facet, value)
        .count()
        .groupBy("product", "company")
        .agg(
            F.sum(when(facet == "issue", row_count)).alias("complaint_count"),
            count_if((facet == "state") & (value != "")).alias("states"),
            most_frequent("issue").alias("issue"),
            most_frequent("resolution").alias("resolution"),
        )
    )
    count = col("complaint_count")
    product_totals = company_stats.groupBy("product").agg(
        F.sum(count).alias("product_count")
    )
    return (
        rank_by_count(company_stats, "complaint_count", ["product"], "company_rank")
        .join(product_totals, "product")
        .select(
            "product",
            "company",
            count,
            (count / col("product_count")).alias("product_share"),
            "company_rank",
            "states",
            col("issue.value").alias("top_issue"),
            col("resolution.value").alias("top_resolution"),
            (-col("resolution.negated_rows") / count).alias("top_resolution_share"),
        )
    )


def complaint_surges(
    complaints: DataFrame,
    lookback_months: int = 6,
    factor: float = 3,
    min_count: int = 5,
) -> DataFrame:
    """Find months in which a company's complaints exceed `factor` times its trailing monthly mean.

    Months without complaints count as 0. The table's first months lack a full lookback window and
    are never reported.
    """
    month_start = col("month_start")
    month_no = col("month_no")
    count = col("complaint_count")
    monthly_counts = (
        complaints.filter(isnotnull("date_received"))
        .groupBy("company", trunc("date_received", "month").alias("month_start"))
        .agg(F.count("*").alias("complaint_count"))
        .withColumn("month_no", year(month_start) * 12 + month(month_start))
    )
    window = (
        Window.partitionBy("company")
        .orderBy(month_no)
        .rangeBetween(-lookback_months, -1)
    )
    first_month = complaints.agg(trunc(F.min("date_received"), "month")).scalar()
    trailing_count = col("recent")
    return (
        monthly_counts.withColumn("recent", coalesce(F.sum(count).over(window), lit(0)))
        .filter(
            (count >= min_count) & (count * lookback_months > factor * trailing_count)
        )
        .filter(month_start >= add_months(first_month, lookback_months))
        .select(
            "company",
            month_start,
            count,
            (trailing_count / lookback_months).alias("baseline"),
        )
    )
