"""Entry points for complaint loads and reports on a data folder. Jobs write to scratch folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.plans.complaints import companies, report, table
from tillstone.plans.warehouse.reading import adopt_stored_tables
from tillstone.plans.warehouse.schema import COMPLAINTS
from tillstone.sources.scratch import new_scratch_folder
from tillstone.sources.tables import input_path, read_input


def reload_complaints(spark: SparkSession, data_folder: str) -> DataFrame:
    """Overwrite the complaints table with the export and return the new table."""
    export = read_input(spark, data_folder, "complaint_exports")
    return table.replace_complaints(
        export, new_scratch_folder(spark, "warehouse")
    ).table(COMPLAINTS)


def upsert_complaints(spark: SparkSession, data_folder: str) -> DataFrame:
    """Upsert the export into the stored complaints and return every complaint with its outcome."""
    export = read_input(spark, data_folder, "complaint_exports")
    folder = new_scratch_folder(spark)
    adopt_stored_tables(spark, data_folder, folder, COMPLAINTS)
    return table.with_outcomes(table.upsert_complaints(export, folder))


def complaints_analysis(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the complaints report and return each product's top five issues."""
    snapshot = report.write_complaints_report(
        spark,
        input_path(data_folder, "stored_complaints"),
        new_scratch_folder(spark, "report"),
    )
    return snapshot.table("top_issues")


def complaint_records(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the ID, product, issue and resolution of every stored complaint."""
    return report.complaint_records(read_input(spark, data_folder, "stored_complaints"))


def product_complaint_trend(spark: SparkSession, data_folder: str) -> DataFrame:
    """The ordered monthly series for credit cards and for checking or savings accounts."""
    return report.product_trend(read_input(spark, data_folder, "stored_complaints"))


def ranked_issues(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the count and rank of every issue within each product."""
    return report.ranked_issues(read_input(spark, data_folder, "stored_complaints"))


def company_scorecard(spark: SparkSession, data_folder: str) -> DataFrame:
    """Rank companies within each product, with their state count, top issue and top resolution."""
    return companies.company_scorecard(
        read_input(spark, data_folder, "stored_complaints")
    )


def complaint_surges(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return months in which a company's complaint count spiked above its trailing baseline."""
    return companies.complaint_surges(
        read_input(spark, data_folder, "stored_complaints")
    )
