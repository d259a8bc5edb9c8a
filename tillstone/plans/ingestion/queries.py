"""Ingestion queries that read source files from a data folder and write to scratch folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstone.plans.ingestion import (
    all_sources,
    complaint_files,
    flows,
    macro_files,
    payment_files,
    replay,
)
from tillstone.plans.payments import PAYMENT_COLUMNS, STAGED_TABLE
from tillstone.plans.warehouse.schema import COMPLAINTS
from tillstone.sources.landing import delivery_id, land_deliveries
from tillstone.sources.scratch import new_scratch_folder
from tillstone.sources.tables import input_path, read_input


def _land_input(spark: SparkSession, data_folder: str, table: str) -> str:
    return land_deliveries(read_input(spark, data_folder, table))


def ingest_transactions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Land and stage the payment files, and return the valid records with their `file_id`."""
    landing_folder = _land_input(spark, data_folder, "payment_files")
    staged = payment_files.stage_payments(
        spark, landing_folder, new_scratch_folder(spark, "staged")
    )
    file_id = delivery_id(col("source_file")).alias("file_id")
    return staged.table(STAGED_TABLE).select(file_id, *PAYMENT_COLUMNS)


def ingest_complaints(spark: SparkSession, data_folder: str) -> DataFrame:
    """Land the complaint files, then stage and return the card and bank account records."""
    landing_folder = _land_input(spark, data_folder, "complaint_files")
    staged = complaint_files.stage_complaints(
        spark, landing_folder, new_scratch_folder(spark, "staged")
    )
    columns = [
        "complaint id",
        "date received",
        "product",
        "issue",
        "company",
        "narrative",
    ]
    return staged.table(COMPLAINTS).select(
        delivery_id(col("source_file")).alias("file_id"),
        *(
            complaint_files.source_value(name).alias(name.replace(" ", "_"))
            for name in columns
        ),
    )


def ingest_macro_series(spark: SparkSession, data_folder: str) -> DataFrame:
    """Store each macro series' latest successful download, and report its header and row count."""
    downloads = read_input(spark, data_folder, "macro_files")
    snapshot = macro_files.store_series(downloads, new_scratch_folder(spark, "macro"))
    return snapshot.table(macro_files.REPORT_TABLE)


def ingest_all_sources(spark: SparkSession, data_folder: str) -> DataFrame:
    """Ingest all three sources in one run, and report the files, rows and status of each."""
    tables = ("payment_files", "macro_files", "complaint_files")
    inputs = [input_path(data_folder, table) for table in tables]
    return all_sources.ingest_sources(
        spark, *inputs, new_scratch_folder(spark, "staged"), from_tables=True
    )


def replay_rejected_values(spark: SparkSession, data_folder: str) -> DataFrame:
    """Stage the payment files, reparse rejected values leniently, and report each outcome."""
    landing_folder = _land_input(spark, data_folder, "payment_files")
    staged = payment_files.stage_payments(
        spark, landing_folder, new_scratch_folder(spark, "staged")
    )
    export_path = input_path(data_folder, "complaint_exports")
    report = replay.replay_rejected(
        spark, staged.folder, export_path, new_scratch_folder(spark, "report")
    )
    return report.table(replay.REJECTED_VALUES)


def transform_transactions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the payments with their balance residual and log amount, and return them."""
    transformed = payment_files.transform_payments(
        spark,
        input_path(data_folder, "payments"),
        new_scratch_folder(spark, "transformed"),
    )
    return transformed.table(STAGED_TABLE)


def resolve_complaint_headers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Map each complaint file's headers to target columns, and flag files that can't be loaded."""
    return complaint_files.resolve_headers(
        read_input(spark, data_folder, "complaint_files")
    )


def files_to_fraud_rates(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load payment files through staging into the warehouse, and return fraud rates by type."""
    landing_folder = _land_input(spark, data_folder, "payment_files")
    return flows.run_payment_flow(
        spark, landing_folder, new_scratch_folder(spark, "flow")
    ).table("fraud_rates")


def files_to_monthly_complaints(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load complaint files through staging into the complaints table, and return monthly counts."""
    landing_folder = _land_input(spark, data_folder, "complaint_files")
    report = flows.run_complaint_flow(
        spark, landing_folder, new_scratch_folder(spark, "flow")
    )
    return report.table("monthly_complaints")
