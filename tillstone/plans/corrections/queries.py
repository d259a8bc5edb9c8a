"""Correction jobs that read from a data folder and write to scratch folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.plans.corrections import merge, restate
from tillstone.plans.payments import STAGED_TABLE
from tillstone.sources.published import adopt
from tillstone.sources.scratch import new_scratch_folder
from tillstone.sources.tables import input_path, read_input


def merge_payment_corrections(spark: SparkSession, data_folder: str) -> DataFrame:
    """Upsert corrected payments, delete withdrawn ones, and return the merged table."""
    folder = new_scratch_folder(spark, "staged")
    adopt(spark, input_path(data_folder, "payments"), folder, STAGED_TABLE)
    corrections = read_input(spark, data_folder, "payment_corrections")
    return merge.merge_corrections(corrections, folder).table(STAGED_TABLE)


def restate_daily_totals(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write and restate the daily totals, returning old and new values for each affected group."""
    payments = read_input(spark, data_folder, "payments")
    folder = new_scratch_folder(spark, "totals")
    restate.write_daily_totals(payments, folder)
    corrections = read_input(spark, data_folder, "payment_corrections")
    return restate.restate_totals(payments, corrections, folder).table(
        restate.RESTATEMENTS
    )
