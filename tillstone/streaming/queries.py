"""Entry points that run each streaming job over all available data in an input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.plans.warehouse.reading import read_stored_tables
from tillstone.plans.warehouse.schema import ACCOUNTS, TYPES
from tillstone.sources.scratch import new_scratch_folder
from tillstone.sources.tables import input_path
from tillstone.streaming.alerts import CashOutAlerts, SenderBurstDetector
from tillstone.streaming.inputs import parquet_stream
from tillstone.streaming.loading import PaymentFileStaging, WarehouseLoader
from tillstone.streaming.monitoring import QualityMonitor, RollingTotals
from tillstone.streaming.revisions import CorrectionTracker, MonthlyComplaintCounts


def _read_input_stream(spark: SparkSession, data_folder: str, table: str) -> DataFrame:
    return parquet_stream(spark, input_path(data_folder, table))


def stream_payment_files(spark: SparkSession, data_folder: str) -> DataFrame:
    """Stage each incoming payment file exactly once and return load log totals per file name."""
    job = PaymentFileStaging(spark, new_scratch_folder(spark, "stream"))
    return job.run(_read_input_stream(spark, data_folder, "payment_files"))


def stream_warehouse_load(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load incoming payments into a new warehouse and return its denormalized facts."""
    job = WarehouseLoader(spark, new_scratch_folder(spark, "stream"))
    return job.run_on_files(input_path(data_folder, "payments")).select(
        "source_id",
        "transaction_id",
        "transaction_type",
        "step",
        "sender_account_id",
        "sender_name",
        "receiver_account_id",
        "receiver_name",
        "amount",
    )


def stream_rolling_totals(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the rolling 24-hour volume, mean amount and fraud count per transaction type."""
    job = RollingTotals(spark, new_scratch_folder(spark, "stream"))
    return job.run(_read_input_stream(spark, data_folder, "payments"))


def stream_quality_monitor(spark: SparkSession, data_folder: str) -> DataFrame:
    """Run the warehouse's quality checks on incoming payments and return daily failure counts."""
    warehouse = read_stored_tables(spark, data_folder, TYPES, ACCOUNTS)
    job = QualityMonitor(spark, new_scratch_folder(spark, "stream"), warehouse)
    return job.run(_read_input_stream(spark, data_folder, "payments"))


def stream_cashout_alerts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return alerts for accounts that cash out the exact amount of a recent incoming transfer."""
    job = CashOutAlerts(spark, new_scratch_folder(spark, "stream"))
    return job.run(_read_input_stream(spark, data_folder, "payments"))


def stream_sender_bursts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return bursts of at least four payments by one sender in consecutive hours."""
    job = SenderBurstDetector(spark, new_scratch_folder(spark, "stream"))
    return job.run_on_files(input_path(data_folder, "payments"))


def stream_payment_corrections(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the current state of each corrected payment."""
    job = CorrectionTracker(spark, new_scratch_folder(spark, "stream"))
    return job.run(_read_input_stream(spark, data_folder, "payment_corrections"))


def stream_monthly_complaints(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return monthly counts of deduplicated complaints per product and resolution."""
    job = MonthlyComplaintCounts(spark, new_scratch_folder(spark, "stream"))
    return job.run(_read_input_stream(spark, data_folder, "complaint_exports"))
