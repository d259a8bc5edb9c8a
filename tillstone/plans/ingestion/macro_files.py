"""Store the latest successful download of each macro series as a raw CSV file."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    get,
    greatest,
    lit,
    size,
    substring_index,
    when,
)

from tillstone.functions.csv_text import split_records
from tillstone.plans.macro.series import VALUE_HEADERS, known_series
from tillstone.sources import filesystem
from tillstone.sources.landing import land_files
from tillstone.sources.published import Transaction, Snapshot, load_current_snapshot
from tillstone.sources.tables import empty_table, create_literal_df

log = logging.getLogger(__name__)

REPORT_TABLE = "downloads"
_RAW_FILES = "raw_files"


def select_latest_downloads(
    downloads: DataFrame, blank_is_good: bool = False
) -> DataFrame:
    """Return the latest successful `file_id` and the `failed_downloads` count per known series.

    A download is successful if it has HTTP status 200 and at least one non-empty line; the content
    is not otherwise validated. With `blank_is_good`, content with only line breaks also counts.
    """
    content = col("content")
    has_content = content != "" if blank_is_good else content.rlike(r"[^\r\n]|\r(?!\n)")
    is_successful = coalesce((col("http_status") == 200) & has_content, lit(False))
    download_stats = (
        downloads.filter(col("series_id").isin(*VALUE_HEADERS))
        .groupBy("series_id")
        .agg(
            F.max(when(is_successful, col("file_id"))).alias("file_id"),
            count_if(~is_successful).alias("failed_downloads"),
        )
    )
    series = known_series(downloads.sparkSession)
    return series.join(download_stats, "series_id", "left").fillna(
        {"failed_downloads": 0}
    )


def store_series(
    downloads: DataFrame, raw_folder: str, blank_is_good: bool = False
) -> Snapshot:
    """Write each series' latest successful download unchanged, and verify it by reading it back.

    A series with no successful download keeps its file from a previous run. The published
    `downloads` table lists this run's selected file, header, row count and failure count.
    """
    spark = downloads.sparkSession
    txn = Transaction(spark, raw_folder)
    latest_downloads = select_latest_downloads(downloads, blank_is_good)
    results = latest_downloads.collect()
    for result in results:
        if result.failed_downloads:
            log.warning(
                "%d downloads of %s failed", result.failed_downloads, result.series_id
            )

    latest_file_ids = {
        row.series_id: row.file_id for row in results if row.file_id is not None
    }
    subfolder = txn.new_subfolder("csv")
    land_files(
        downloads.filter(col("file_id").isin(*latest_file_ids.values())),
        concat("series_id", lit(".csv")),
        f"{txn.folder}/{subfolder}",
    )
    written_paths = {
        series_id: f"{subfolder}/{series_id}.csv" for series_id in latest_file_ids
    }

    lines = split_records(col("content"), multiline=False)
    file_stats = _read_files(txn, written_paths).select(
        "series_id",
        get(lines, 0).alias("header"),
        greatest(size(lines) - 1, lit(0)).cast("bigint").alias("row_count"),
    )
    report = create_literal_df(spark, results, latest_downloads.schema).join(
        file_stats, "series_id", "left"
    )
    columns = ["series_id", "file_id", "header", "row_count", "failed_downloads"]
    txn.replace({REPORT_TABLE: report.select(*columns)})
    txn.notes.setdefault(_RAW_FILES, {}).update(written_paths)
    return txn.publish()


def read_series_files(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Read the files written by `store_series` as `series_id` and `content` columns.

    Also supports a plain folder with files named like `UNRATE.csv`.
    """
    snapshot = load_current_snapshot(spark, filesystem.require_path(spark, raw_folder))
    default_paths = {series_id: f"{series_id}.csv" for series_id in VALUE_HEADERS}
    return _read_files(snapshot, snapshot.notes.get(_RAW_FILES, default_paths))


def _read_files(snapshot: Snapshot, files: dict[str, str]) -> DataFrame:
    spark = snapshot.spark
    if not files:
        return empty_table(spark, "series_id string, content string")
    paths = [
        filesystem.require_path(spark, f"{snapshot.folder}/{path}")
        for path in files.values()
    ]
    return spark.read.text(paths, wholetext=True).select(
        substring_index("_metadata.file_name", ".", 1).alias("series_id"),
        col("value").alias("content"),
    )
