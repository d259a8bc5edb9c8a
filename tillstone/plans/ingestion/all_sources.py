"""Ingest payments, macro series and complaints in one run."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.execution import run_in_parallel
from tillstone.plans.ingestion.complaint_files import stage_complaints
from tillstone.plans.ingestion.macro_files import REPORT_TABLE, store_series
from tillstone.plans.ingestion.payment_files import stage_payments
from tillstone.plans.payments import STAGED_TABLE
from tillstone.plans.warehouse.schema import COMPLAINTS
from tillstone.sources.csv_files import count_files
from tillstone.sources.landing import land_deliveries
from tillstone.sources.tables import create_literal_df

log = logging.getLogger(__name__)


def _try_ingest_source(
    source: str, count: Callable[[], int], stage: Callable[[], int]
) -> tuple:
    file_count = row_count = 0
    try:
        file_count = count()
        row_count = stage()
    except Exception:
        log.exception("ingesting %s failed", source)
    else:
        if not row_count:
            log.error("ingesting %s staged no rows from %d files", source, file_count)
    return source, file_count, row_count, "ok" if row_count else "failed"


def ingest_sources(
    spark: SparkSession,
    payment_folder: str,
    macro_downloads: str,
    complaint_folder: str,
    output_folder: str,
    in_turn: bool = False,
    from_tables: bool = False,
) -> DataFrame:
    """Stage each source in its own subfolder and return its file count, row count and status.

    `macro_downloads` is a Parquet table of downloads. The payment and complaint folders contain CSV
    files or, if `from_tables` is set, Parquet tables of deliveries that are landed as files first.
    A failed source is logged and doesn't stop the others. Sources run in parallel, or sequentially
    if `in_turn` is set. If the latest download of a series contains only line breaks, the series
    stages no rows and does not fall back to an older download.
    """

    def count_rows(path: str) -> int:
        return spark.read.parquet(path).count()

    def prepare_csv(path: str) -> str:
        return land_deliveries(spark.read.parquet(path)) if from_tables else path

    def ingest_payments() -> int:
        staged = stage_payments(
            spark, prepare_csv(payment_folder), f"{output_folder}/transactions"
        )
        return staged.row_count(STAGED_TABLE)

    def ingest_macro() -> int:
        downloads = spark.read.parquet(macro_downloads)
        staged = store_series(downloads, f"{output_folder}/macro", blank_is_good=True)
        return staged.table(REPORT_TABLE).agg(F.sum("row_count")).first()[0] or 0

    def ingest_complaints() -> int:
        folder = prepare_csv(complaint_folder)
        return stage_complaints(spark, folder, f"{output_folder}/complaints").row_count(
            COMPLAINTS
        )

    count_inputs = count_rows if from_tables else partial(count_files, spark)
    tasks = [
        partial(
            _try_ingest_source,
            "transactions",
            partial(count_inputs, payment_folder),
            ingest_payments,
        ),
        partial(
            _try_ingest_source,
            "macro",
            partial(count_rows, macro_downloads),
            ingest_macro,
        ),
        partial(
            _try_ingest_source,
            "complaints",
            partial(count_inputs, complaint_folder),
            ingest_complaints,
        ),
    ]
    results = [task() for task in tasks] if in_turn else run_in_parallel(spark, *tasks)
    return create_literal_df(
        spark,
        results,
        "source string, files_seen bigint, rows_staged bigint, status string",
    )
