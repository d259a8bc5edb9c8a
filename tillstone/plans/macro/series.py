"""Parse the macro series into a long-format table of series, date and value."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    isnull,
    size,
    stddev_samp,
    struct,
    trunc,
    when,
)

from tillstone.functions.csv_text import field_at, find_column_position
from tillstone.functions.parsing import parse_date, parse_decimal
from tillstone.sources.csv_files import parse_text_layouts, parse_text_records
from tillstone.sources.published import Snapshot, publish
from tillstone.sources.tables import create_literal_df

log = logging.getLogger(__name__)

UNEMPLOYMENT = "UNRATE"
PRICES = "CPIAUCSL"
EXCHANGE_RATE = "DEXUSEU"

# Accepted headers for the date column, in priority order.
DATE_HEADERS = ("DATE", "date", "observation_date")

# Accepted headers for each series' value column, in priority order. The first is the measure name.
VALUE_HEADERS = {
    UNEMPLOYMENT: (
        "unemployment_rate",
        "UNRATE",
        "UNEMPLOY",
        "UNEMPLOYMENT",
        "unrate",
        "UNEMPLOYMENT_RATE",
        "Unemployment_rate",
    ),
    PRICES: ("cpi", "CPIAUCSL", "CPI", "cpi_aucsl", "Cpi"),
    EXCHANGE_RATE: ("usd_eur", "DEXUSEU", "USD_EUR", "EXUSEU", "dexuseu", "Usd_eur"),
}
MEASURE_NAMES = {series_id: headers[0] for series_id, headers in VALUE_HEADERS.items()}


def known_series(spark: SparkSession) -> DataFrame:
    """Return all known series IDs as a DataFrame, so reports can include series with no data."""
    return create_literal_df(
        spark, [(series_id,) for series_id in VALUE_HEADERS], "series_id string"
    )


def _per_series(value_fn: Callable[[str], Column | str]) -> Column:
    return coalesce(*(when(col("series_id") == s, value_fn(s)) for s in VALUE_HEADERS))


def _series_layout(header: Column) -> Column:
    """Locate the date and value columns. In multi-column files, the date defaults to the first."""
    date_pos = coalesce(
        find_column_position(header, DATE_HEADERS), when(size(header) >= 2, 1)
    )
    value_pos = _per_series(
        lambda series_id: find_column_position(header, VALUE_HEADERS[series_id])
    )
    return struct(date_pos.alias("date_at"), value_pos.alias("value_at"))


def clean_observations(observations: DataFrame) -> DataFrame:
    """Parse observation dates and values, dropping rows where either is missing or invalid."""
    return observations.withColumns(
        {
            "observation_date": parse_date(col("observation_date")),
            "observed_value": parse_decimal(col("observed_value")),
        }
    ).dropna(subset=["observation_date", "observed_value"])


def _filter_known_series(files: DataFrame) -> DataFrame:
    return files.filter(col("series_id").isin(*VALUE_HEADERS))


def unreadable_files(files: DataFrame) -> DataFrame:
    """Return series files that lack a date or value column, with their `missing_columns`."""
    missing_cols = [
        when(isnull(f"layout.{column}_at"), column) for column in ("date", "value")
    ]
    return (
        parse_text_layouts(_filter_known_series(files), _series_layout)
        .withColumn("missing_columns", concat_ws(", ", *missing_cols))
        .filter(col("missing_columns") != "")
        .drop("layout", "records")
    )


def report_unreadable_files(files: DataFrame, report_folder: str) -> Snapshot:
    """Publish the `unreadable_files` table, and log the number of skipped files, if any."""
    report = publish(
        files.sparkSession, report_folder, unreadable_files=unreadable_files(files)
    )
    if skipped_count := report.row_count("unreadable_files"):
        log.warning(
            "skipped %d series files, listed in %s", skipped_count, report.folder
        )
    return report


def parse_series_files(files: DataFrame) -> DataFrame:
    """Parse CSV content for each `series_id` into cleaned observations, skipping unreadable files."""
    records = parse_text_records(_filter_known_series(files), _series_layout)
    return clean_observations(
        records.select(
            *files.drop("content").columns,
            _per_series(MEASURE_NAMES.get).alias("measure_name"),
            field_at(col("fields"), col("layout.date_at")).alias("observation_date"),
            field_at(col("fields"), col("layout.value_at")).alias("observed_value"),
        )
    )


def filter_series(observations: DataFrame, series_id: str) -> DataFrame:
    return observations.filter(col("series_id") == series_id)


def observation_month() -> Column:
    return trunc("observation_date", "month").alias("month_start")


def mean_value() -> Column:
    """Return a mean aggregate that avoids floating-point error when all values are equal."""
    value = col("observed_value")
    return when(F.min(value) == F.max(value), F.min(value)).otherwise(avg(value))


def monthly_levels(observations: DataFrame) -> DataFrame:
    """Compute each series' monthly `level` (mean) and `volatility` (stddev; needs two values)."""
    return observations.groupBy("series_id", observation_month()).agg(
        mean_value().alias("level"), stddev_samp("observed_value").alias("volatility")
    )
