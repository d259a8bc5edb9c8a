"""Stage payment files and load the warehouse as data arrives."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    sha2,
    substring_index,
    xxhash64,
)

from tillstone.operators.joins import lookup_join
from tillstone.plans.ingestion import staging
from tillstone.plans.ingestion.payment_files import parse_payments, payment_layout
from tillstone.plans.payments import STAGED_TABLE
from tillstone.plans.warehouse.append import append_payments
from tillstone.plans.warehouse.reading import denormalize_facts, warehouse_tables
from tillstone.sources import filesystem
from tillstone.sources.csv_files import (
    find_empty_files,
    read_records,
    parse_text_records,
)
from tillstone.sources.keyed import filter_by_keys
from tillstone.sources.published import Transaction, Snapshot
from tillstone.sources.scratch import materialize
from tillstone.streaming.inputs import parquet_stream, read_batch_files
from tillstone.streaming.job import StreamJob

LOAD_LOG = "load_log"


class PaymentFileStaging(StreamJob):
    """Appends records from delivered CSV files to the `payments` or `quarantine` table.

    Deliveries are deduplicated by file name and content, so each file is loaded once. `load_log`
    has one row per delivery, with zero totals for skipped duplicates.
    """

    def deliveries(self, txn: Transaction, batch: DataFrame) -> DataFrame:
        """Return the `file_id`, `file_name`, `landed_at` and `digest` of each delivery in a batch."""
        digest = coalesce(sha2("content", 256), lit("no content")).alias("digest")
        return batch.select("file_id", "file_name", "landed_at", digest)

    def records(self, batch: DataFrame, file_ids: DataFrame) -> DataFrame:
        """Return the records of the files in `file_ids`, each tagged with its `file_id`."""
        files = lookup_join(
            batch.select("file_id", "content"), file_ids, ["file_id"], "inner"
        )
        return parse_text_records(files, payment_layout, spread=True)

    def apply(self, txn: Transaction, batch: DataFrame) -> None:
        txn.keep_in_order(LOAD_LOG, "file_name")
        deliveries = materialize(self.deliveries(txn, batch))
        dedup_keys = ["file_name", "digest"]
        new_file_ids = (
            deliveries.groupBy(*dedup_keys)
            .agg(F.min("file_id").alias("file_id"))
            .join(
                _get_log_entries_by_file_name(txn, deliveries), dedup_keys, "left_anti"
            )
            .select("file_id")
        )
        records = parse_payments(self.records(batch, materialize(new_file_ids)))
        staging.append_records(txn, STAGED_TABLE, records, ("file_id", "record_id"))

        staged_totals = (
            txn.added(STAGED_TABLE)
            .groupBy("file_id")
            .agg(
                count("*").alias("staged_rows"), F.sum("amount").alias("staged_amount")
            )
        )
        quarantine_counts = (
            txn.added(staging.QUARANTINE)
            .groupBy("file_id")
            .agg(count("record").alias("quarantined_rows"))
        )
        entries = deliveries.join(staged_totals, "file_id", "left").join(
            quarantine_counts, "file_id", "left"
        )
        txn.append({LOAD_LOG: entries.fillna(0)})

    def summarize(self, snapshot: Snapshot) -> DataFrame:
        metric_cols = ("staged_rows", "quarantined_rows", "staged_amount")
        return (
            snapshot.table(LOAD_LOG)
            .groupBy("file_name")
            .agg(
                count("*").alias("deliveries"),
                *(F.sum(name).alias(name) for name in metric_cols),
            )
        )


class PaymentFolderStaging(PaymentFileStaging):
    """Stages CSV files from a landing folder and its subfolders, identifying deliveries by path.

    The stream carries only file paths. Files are read as in a batch job, with large ones split
    across tasks. Spark's file source skips zero-byte files, so those are found by listing the folder.
    """

    def __init__(self, spark: SparkSession, output_folder: str, landing_folder: str):
        super().__init__(spark, output_folder)
        self.landing_folder = landing_folder

    def deliveries(self, txn: Transaction, batch: DataFrame) -> DataFrame:
        checksum = F.sum(
            xxhash64("record_id", "record", "layout").cast("decimal(38, 0)")
        )
        records = self.records(batch, batch.select("file_id"))
        digests = records.groupBy("file_id").agg(
            checksum.cast("string").alias("digest")
        )
        empty_files = materialize(
            find_empty_files(batch.sparkSession, self.landing_folder).select(
                col("source_file").alias("file_id"),
                substring_index("source_file", "/", -1).alias("file_name"),
                current_timestamp().alias("landed_at"),
                lit("no content").alias("digest"),
            )
        )
        new_empty_files = empty_files.join(
            _get_log_entries_by_file_name(txn, empty_files), "file_id", "left_anti"
        )
        return batch.join(digests, "file_id").unionByName(new_empty_files)

    def records(self, batch: DataFrame, file_ids: DataFrame) -> DataFrame:
        # Safe to collect: Spark's file source already holds the batch's paths on the driver.
        paths = [filesystem.uri_to_glob(file_id) for (file_id,) in file_ids.collect()]
        records = read_records(batch.sparkSession, paths, payment_layout)
        return records.withColumnRenamed("source_file", "file_id")


def _get_log_entries_by_file_name(txn: Transaction, deliveries: DataFrame) -> DataFrame:
    """Return load log entries for the file names in `deliveries`, which must be materialized."""
    load_log = txn.table_or_empty(LOAD_LOG, deliveries.schema)
    return (
        filter_by_keys(load_log, deliveries.select("file_name"))
        if LOAD_LOG in txn
        else load_log
    )


class WarehouseLoader(StreamJob):
    """Appends incoming payments to a warehouse. IDs never change once committed.

    The load scans the payments several times, and a materialized table allows column pruning.
    The `materialize_batch` callback returns that table for each batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_folder: str,
        materialize_batch: Callable[[DataFrame], DataFrame] = materialize,
    ):
        super().__init__(spark, output_folder)
        self.stored = materialize_batch

    def run_on_files(self, path: str, interval: str | None = None) -> DataFrame:
        """Run the load, reading the source files in place since batches consist of whole files."""
        stream = parquet_stream(self.spark, path)
        read_in_place = partial(read_batch_files, path, stream.schema)
        job = WarehouseLoader(self.spark, self.output_folder, read_in_place)
        return job.run(stream.select("_metadata.file_path"), interval)

    def apply(self, txn: Transaction, batch: DataFrame) -> None:
        append_payments(txn, self.stored(batch))

    def summarize(self, snapshot: Snapshot) -> DataFrame:
        return denormalize_facts(warehouse_tables(snapshot), validated=True)
