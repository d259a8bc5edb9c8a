"""End-to-end pipelines from CSV files to a report.

Each pipeline writes the `staged`, `warehouse` and `report` subfolders of its output folder, and
builds the report from the published warehouse. A rerun overwrites all three.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tillstone.plans.complaints.table import replace_complaints
from tillstone.plans.ingestion import staging
from tillstone.plans.ingestion.complaint_files import stage_complaints
from tillstone.plans.ingestion.payment_files import stage_payments
from tillstone.plans.payments import STAGED_TABLE
from tillstone.plans.warehouse import views
from tillstone.plans.warehouse.load import rebuild
from tillstone.plans.warehouse.quality import quality_report
from tillstone.plans.warehouse.reading import facts_with_time_and_type, warehouse_tables
from tillstone.plans.warehouse.schema import COMPLAINTS
from tillstone.sources.published import Snapshot, publish


def run_payment_flow(
    spark: SparkSession, csv_folder: str, output_folder: str
) -> Snapshot:
    """Stage payment files, rebuild the warehouse, and report quality and fraud rates by type."""
    staged = stage_payments(spark, csv_folder, f"{output_folder}/staged")
    tables = warehouse_tables(
        rebuild(staged.table(STAGED_TABLE), f"{output_folder}/warehouse")
    )
    rates = views.fraud_by_type(
        facts_with_time_and_type(tables),
        "transaction_type",
        F.sum("amount").alias("total_amount"),
        count_distinct("sender_account_id").alias("senders"),
    )
    checks = quality_report(tables)
    return publish(
        spark, f"{output_folder}/report", fraud_rates=rates, quality_checks=checks
    )


def run_complaint_flow(
    spark: SparkSession, csv_folder: str, output_folder: str
) -> Snapshot:
    """Stage complaint files, overwrite the complaints table, and report monthly counts.

    Input files are unordered, so records are deduplicated by ID, keeping the latest by date.
    The report also lists each skipped file with all of its missing columns.
    """
    staged = stage_complaints(
        spark, csv_folder, f"{output_folder}/staged", loadable_only=True
    )
    warehouse = replace_complaints(
        staged.table(COMPLAINTS), f"{output_folder}/warehouse"
    )
    skipped = (
        staged.table(staging.QUARANTINE)
        .filter(~col("reason").isin(staging.WRONG_FIELD_COUNT, staging.UNCLOSED_QUOTE))
        .groupBy("source_file", "reason")
        .agg(count("record").alias("records"))
    )
    return publish(
        spark,
        f"{output_folder}/report",
        monthly_complaints=views.monthly_complaints(warehouse.table(COMPLAINTS)),
        skipped_files=skipped,
    )
