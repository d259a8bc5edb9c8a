"""Export the current tables of an output folder to plain Parquet for path-based readers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstone.errors import DataQualityError, JobError
from tillstone.execution import run_in_parallel
from tillstone.sources import filesystem
from tillstone.sources.published import load_current_snapshot
from tillstone.sources.tables import create_literal_df


def export_tables(spark: SparkSession, folder: str, export_folder: str) -> DataFrame:
    """Write each current table of a warehouse, or of any output folder, as a plain Parquet folder.

    All tables come from one snapshot, even if a job publishes concurrently. The export folder must
    be new or empty. Each table is read back to verify its row count; `_SUCCESS` marks completion.
    """
    snapshot = load_current_snapshot(spark, filesystem.require_path(spark, folder))
    if not snapshot.number:
        raise FileNotFoundError(f"nothing is published in {folder}")
    if not filesystem.is_missing_or_empty(spark, export_folder):
        raise JobError(f"{export_folder} is not empty; export to a new folder")

    def export(name: str) -> tuple[str, str, int]:
        df = snapshot.table(name)
        path = f"{export_folder}/{name}"
        df.write.parquet(path)
        published = df.count()
        exported = spark.read.parquet(path).count()
        if published != exported:
            raise DataQualityError(
                f"{name} has {published} rows, but its export has {exported}"
            )
        return name, path, exported

    exports = run_in_parallel(
        spark, *(partial(export, name) for name in sorted(snapshot.tables))
    )
    filesystem.create_text(
        spark, f"{export_folder}/_SUCCESS", f"version {snapshot.number}\n"
    )
    return create_literal_df(
        spark, exports, "table_name string, path string, row_count bigint"
    )
