"""Streaming file sources that process a backlog in micro-batches sized for the cluster."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillstone.sources import filesystem

_BATCH_BYTES_PER_CORE = 256 << 20
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None, batch_bytes: int | None = None
) -> DataStreamReader:
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    max_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    return spark.readStream.option(
        "maxBytesPerTrigger", min(max_bytes, batch_bytes or max_bytes)
    )


def get_max_file_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of the largest file under `path`. Files are never split across batches."""
    files = spark.read.load(
        filesystem.require_path(spark, path), "binaryFile", recursiveFileLookup=True
    )
    return files.agg(F.max("length")).first()[0] or 0


def parquet_stream(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the Parquet files at `path`. At least one file must exist for schema inference."""
    # The file source requires a directory or glob, so express a single file as a glob.
    source = (
        path
        if filesystem.is_folder(spark, path)
        else re.sub(r"[^/]+$", r"{\g<0>}", path)
    )
    reader = _create_stream_reader(spark, files_per_batch, batch_bytes)
    return reader.schema(spark.read.parquet(path).schema).parquet(source)


def read_batch_files(path: str, schema: StructType, batch: DataFrame) -> DataFrame:
    """Read a `parquet_stream` micro-batch from its source files, given each row's file path."""
    spark = batch.sparkSession
    # Safe to collect: Spark's file source already holds the batch's paths on the driver.
    files = sorted(
        filesystem.uri_to_glob(file) for (file,) in batch.distinct().collect()
    )
    # Partition columns are discovered from the directory names under basePath.
    options = {"basePath": path} if filesystem.is_folder(spark, path) else {}
    return spark.read.schema(schema).options(**options).parquet(*files)


def landed_file_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the paths, as `file_id`, of the files that land in a folder or its subfolders."""
    files = _create_stream_reader(spark, files_per_batch).load(
        filesystem.require_path(spark, folder),
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
    )
    return files.select(
        col("_metadata.file_path").alias("file_id"),
        "_metadata.file_name",
        col("_metadata.file_modification_time").alias("landed_at"),
    )
