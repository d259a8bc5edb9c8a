"""Job entry points that take input and output folders. Each is also a CLI subcommand.

The CLI shows the first rows of a returned DataFrame, or lists the tables of a returned Snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.catalog import all_queries
from tillstone.plans.accounts.balances import write_daily_balances
from tillstone.plans.complaints import table as complaints_table
from tillstone.plans.complaints.report import write_complaints_report
from tillstone.plans.corrections import merge, restate
from tillstone.plans.fraud.report import write_fraud_report
from tillstone.plans.ingestion.all_sources import ingest_sources
from tillstone.plans.ingestion.complaint_files import stage_complaints
from tillstone.plans.ingestion.flows import run_complaint_flow, run_payment_flow
from tillstone.plans.ingestion.macro_files import store_series
from tillstone.plans.ingestion.payment_files import stage_payments, transform_payments
from tillstone.plans.ingestion.replay import replay_rejected
from tillstone.plans.macro.report import write_macro_report
from tillstone.plans.models import fraud_models
from tillstone.plans.payments import as_transactions, read_staged_payments
from tillstone.plans.transactions.report import write_transaction_report
from tillstone.plans.warehouse import append, load, repair, screening
from tillstone.plans.warehouse.quality import run_quality_gate
from tillstone.plans.warehouse.reading import adopt_stored_tables, open_warehouse
from tillstone.plans.warehouse.schema import COMPLAINTS
from tillstone.plans.warehouse.views import register_views
from tillstone.sources.export import export_tables
from tillstone.sources.published import (
    Snapshot,
    adopt,
    load_current_snapshot,
    publish,
    read_table,
    unused_folders,
)
from tillstone.streaming.alerts import CashOutAlerts, SenderBurstDetector
from tillstone.streaming.inputs import landed_file_stream, parquet_stream
from tillstone.streaming.loading import (
    PaymentFileStaging,
    PaymentFolderStaging,
    WarehouseLoader,
)
from tillstone.streaming.monitoring import QualityMonitor, RollingTotals
from tillstone.streaming.revisions import CorrectionTracker, MonthlyComplaintCounts

# Maps each stream name to its job class and source reader.
STREAMS = {
    "payment-csv": (PaymentFolderStaging, landed_file_stream),
    "payment-files": (PaymentFileStaging, parquet_stream),
    "warehouse-load": (WarehouseLoader, parquet_stream),
    "rolling-totals": (RollingTotals, parquet_stream),
    "cashout-alerts": (CashOutAlerts, parquet_stream),
    "sender-bursts": (SenderBurstDetector, parquet_stream),
    "payment-corrections": (CorrectionTracker, parquet_stream),
    "monthly-complaints": (MonthlyComplaintCounts, parquet_stream),
}


def ingest_macro(
    spark: SparkSession, downloads_folder: str, raw_folder: str
) -> Snapshot:
    """Store the latest valid download of each macro series as a raw CSV file."""
    return store_series(read_table(spark, downloads_folder, "macro_files"), raw_folder)


def screen_payments(
    spark: SparkSession, staged_folder: str, output_folder: str
) -> Snapshot:
    """Split staged payments into accepted and quarantined rows, recording all rejection reasons."""
    return screening.validate_payments(
        read_staged_payments(spark, staged_folder), output_folder
    )


def rebuild_warehouse(
    spark: SparkSession, staged_folder: str, warehouse_folder: str
) -> Snapshot:
    """Atomically rebuild the fact and dimension tables from staged payments."""
    return load.rebuild(read_staged_payments(spark, staged_folder), warehouse_folder)


def resume_load(
    spark: SparkSession,
    staged_folder: str,
    warehouse_folder: str,
    max_weeks: int | None = None,
) -> Snapshot | None:
    """Rebuild the warehouse week by week, resuming where the previous run stopped."""
    payments = read_staged_payments(spark, staged_folder)
    return load.rebuild_resumably(payments, warehouse_folder, max_weeks)


def append_payments(
    spark: SparkSession,
    staged_folder: str,
    warehouse_folder: str,
    delivery_id: str | None = None,
) -> Snapshot:
    """Append a delivery of staged payments to the warehouse, skipping it if already loaded."""
    payments = read_staged_payments(spark, staged_folder)
    return append.append_delivery(payments, warehouse_folder, delivery_id)


def extend_accounts(
    spark: SparkSession, staged_folder: str, warehouse_folder: str
) -> Snapshot:
    """Insert new accounts from staged payments into the warehouse's account dimension."""
    return append.extend_accounts(
        read_staged_payments(spark, staged_folder), warehouse_folder
    )


def repair_warehouse(
    spark: SparkSession, warehouse_folder: str, output_folder: str
) -> Snapshot:
    """Repair and rewrite the fact and dimension tables so they pass the quality gate."""
    return repair.repair(open_warehouse(spark, warehouse_folder), output_folder)


def reload_complaints(
    spark: SparkSession, export_folder: str, warehouse_folder: str
) -> Snapshot:
    """Replace the complaints table with a staged export."""
    export = read_table(spark, export_folder, COMPLAINTS)
    return complaints_table.replace_complaints(export, warehouse_folder)


def upsert_complaints(
    spark: SparkSession, export_folder: str, warehouse_folder: str
) -> Snapshot:
    """Upsert a staged export into the complaints table."""
    export = read_table(spark, export_folder, COMPLAINTS)
    return complaints_table.upsert_complaints(export, warehouse_folder)


def merge_corrections(
    spark: SparkSession, corrections_folder: str, staged_folder: str
) -> Snapshot:
    """Merge corrections into the staged payments."""
    corrections = read_table(spark, corrections_folder, "payment_corrections")
    return merge.merge_corrections(corrections, staged_folder)


def write_daily_totals(
    spark: SparkSession, staged_folder: str, totals_folder: str
) -> Snapshot:
    """Write payment count, amount and fraud totals by day and type."""
    return restate.write_daily_totals(
        read_staged_payments(spark, staged_folder), totals_folder
    )


def restate_daily_totals(
    spark: SparkSession, staged_folder: str, corrections_folder: str, totals_folder: str
) -> Snapshot:
    """Apply corrections to the daily totals. Run this before merging them into the payments."""
    corrections = read_table(spark, corrections_folder, "payment_corrections")
    payments = read_staged_payments(spark, staged_folder)
    withdrawals = merge.read_withdrawals(load_current_snapshot(spark, staged_folder))
    return restate.restate_totals(payments, corrections, totals_folder, withdrawals)


def train_risk_model(
    spark: SparkSession, staged_folder: str, model_folder: str
) -> Snapshot:
    """Train a fraud probability model on labeled staged payments."""
    transactions = as_transactions(read_staged_payments(spark, staged_folder))
    return fraud_models.train_risk_model(transactions, model_folder)


def score_payments(
    spark: SparkSession, staged_folder: str, model_folder: str, output_folder: str
) -> Snapshot:
    """Score staged payments with a trained model and write them with their fraud probabilities."""
    transactions = as_transactions(read_staged_payments(spark, staged_folder))
    scored = fraud_models.with_fraud_scores(transactions, model_folder)
    return publish(spark, output_folder, scored_transactions=scored)


def run_stream(
    spark: SparkSession,
    stream: str,
    input_folder: str,
    output_folder: str,
    interval: str | None = None,
) -> DataFrame:
    """Process a folder's available files, or keep running at a trigger interval like '1 minute'."""
    job_class, reader = STREAMS[stream]
    if reader is parquet_stream:
        return job_class(spark, output_folder).run_on_files(input_folder, interval)
    return job_class(spark, output_folder, input_folder).run(
        reader(spark, input_folder), interval
    )


def monitor_quality(
    spark: SparkSession,
    input_folder: str,
    warehouse_folder: str,
    output_folder: str,
    interval: str | None = None,
) -> DataFrame:
    """Count incoming payments per day that would fail the warehouse's quality checks."""
    job = QualityMonitor(spark, output_folder, open_warehouse(spark, warehouse_folder))
    return job.run(parquet_stream(spark, input_folder), interval)


def run_sql(spark: SparkSession, folder: str, statement: str) -> DataFrame:
    """Run SQL against the tables in any output folder. A warehouse also exposes its four views."""
    register_views(open_warehouse(spark, folder))
    return spark.sql(statement)


def run_query(
    spark: SparkSession, query: str, data_folder: str, output_folder: str | None = None
) -> DataFrame | Snapshot:
    """Run a named query on a data folder, and show its first rows or write the full result."""
    result_df = all_queries()[query](spark, data_folder)
    return (
        publish(spark, output_folder, {query: result_df})
        if output_folder
        else result_df
    )


JOBS = {
    "ingest-payments": stage_payments,
    "ingest-complaints": stage_complaints,
    "ingest-macro": ingest_macro,
    "ingest-all": ingest_sources,
    "replay-rejected": replay_rejected,
    "transform-payments": transform_payments,
    "screen-payments": screen_payments,
    "adopt-table": adopt,
    "adopt-warehouse": adopt_stored_tables,
    "rebuild-warehouse": rebuild_warehouse,
    "resume-load": resume_load,
    "append-payments": append_payments,
    "extend-accounts": extend_accounts,
    "reload-complaints": reload_complaints,
    "upsert-complaints": upsert_complaints,
    "check-warehouse": run_quality_gate,
    "repair-warehouse": repair_warehouse,
    "merge-corrections": merge_corrections,
    "write-daily-totals": write_daily_totals,
    "restate-daily-totals": restate_daily_totals,
    "daily-balances": write_daily_balances,
    "transaction-report": write_transaction_report,
    "fraud-report": write_fraud_report,
    "macro-report": write_macro_report,
    "complaints-report": write_complaints_report,
    "payment-flow": run_payment_flow,
    "complaint-flow": run_complaint_flow,
    "train-risk-model": train_risk_model,
    "score-payments": score_payments,
    "stream": run_stream,
    "monitor-quality": monitor_quality,
    "sql": run_sql,
    "query": run_query,
    "export": export_tables,
    "unused-folders": unused_folders,
}
