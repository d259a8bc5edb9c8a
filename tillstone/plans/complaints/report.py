"""Complaints report: monthly trends for the main products and the top issues per product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, trunc

from tillstone.operators.ranking import sort_report, rank_by_count, with_row_numbers
from tillstone.plans.warehouse.schema import COMPLAINTS
from tillstone.sources.published import Snapshot, publish, read_table

# Products included in the trend. Unlike the scope filter terms, these require an exact match.
MAIN_PRODUCTS = ("Credit card", "Checking or savings account")


def complaint_records(complaints: DataFrame) -> DataFrame:
    """Select each complaint's ID, product, issue and resolution, omitting company and consumer."""
    return complaints.select("complaint_id", "product", "issue", "resolution")


def product_trend(
    complaints: DataFrame, products: Sequence[str] = MAIN_PRODUCTS
) -> DataFrame:
    """Count complaints by product and month, numbering rows in that order with null months last."""
    counts = (
        complaints.filter(col("product").isin(*products))
        .groupBy("product", trunc("date_received", "month").alias("month_start"))
        .agg(count("*").alias("complaint_count"))
    )
    return with_row_numbers(counts, "product", "month_start", "row_no")


def _issue_counts(complaints: DataFrame) -> DataFrame:
    return complaints.groupBy("product", "issue").agg(count("*").alias("issue_count"))


def ranked_issues(complaints: DataFrame) -> DataFrame:
    """Rank all issues by count within each product. Ties share a rank."""
    return rank_by_count(
        _issue_counts(complaints), "issue_count", ["product"], "issue_rank"
    )


def top_issues(complaints: DataFrame, k: int = 5) -> DataFrame:
    """Return the top k issues per product. Ties can produce more than k rows.

    Spark also applies the rank limit before the shuffle, so a product's long tail is not shuffled.
    """
    rank = F.rank().over(Window.partitionBy("product").orderBy(desc("issue_count")))
    return (
        _issue_counts(complaints)
        .withColumn("issue_rank", rank)
        .filter(col("issue_rank") <= k)
    )


def write_complaints_report(
    spark: SparkSession, input_folder: str, report_folder: str
) -> Snapshot:
    """Publish the complaint extract, product trend and top issues from a warehouse."""
    complaints = read_table(spark, input_folder, COMPLAINTS)
    return publish(
        spark,
        report_folder,
        complaint_records=complaint_records(complaints),
        product_trend=sort_report(product_trend(complaints), ["row_no"]),
        top_issues=sort_report(
            top_issues(complaints), ["product", "issue_rank", "issue"]
        ),
    )
