"""Ranks and row numbers for reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, struct


def rank_by_count(
    df: DataFrame, count_col: str, by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based rank by descending count within each group; ties share a rank and leave gaps.

    The window runs over a group's distinct counts. Counts that sum to n have fewer than sqrt(2n)
    distinct values, regardless of how many rows are ranked.
    """
    window = Window.partitionBy(*by).orderBy(desc(count_col))
    ranks = (
        df.groupBy(*by, count_col)
        .agg(count("*").alias("_tied"))
        .select(
            struct(*by, count_col).alias("_place"),
            (F.sum("_tied").over(window) - col("_tied") + 1)
            .cast("int")
            .alias(output_col),
        )
    )
    return (
        df.withColumn("_place", struct(*by, count_col))
        .join(ranks, "_place")
        .drop("_place")
    )


def sort_report(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort a report by its keys, ascending and with nulls last."""
    return report.orderBy(*map(asc_nulls_last, keys))


def with_row_numbers(
    report: DataFrame, section_col: str, order_col: str, output_col: str
) -> DataFrame:
    """Add global 1-based row numbers in `sort_report` order by `section_col`, then `order_col`.

    Each section is numbered independently; the unpartitioned window sees only one row per section.
    """
    running_total = F.sum("count").over(Window.orderBy(asc_nulls_last("_section")))
    offsets = (
        report.groupBy(col(section_col).alias("_section"))
        .count()
        .select("_section", (running_total - col("count")).alias("_offset"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(section_col).orderBy(asc_nulls_last(order_col))
    )
    return report.join(offsets, col(section_col).eqNullSafe(col("_section"))).select(
        *report.columns, (col("_offset") + row_number).alias(output_col)
    )
