"""Reprocess numbers and dates rejected by strict parsing, using lenient rules.

Ingestion stays strict so that upstream format changes are detected. After such a change, this job
repairs unambiguous formats, such as padding, `.5`, `1,250.00` or a date with a time component, and
reports the outcome for every rejected value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    forall,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tillstone.functions import parsing
from tillstone.plans.ingestion.payment_files import parse_value
from tillstone.plans.ingestion.staging import QUARANTINE_COLUMNS, QUARANTINE
from tillstone.plans.payments import PAYMENT_COLUMNS, STAGED_TABLE
from tillstone.plans.warehouse.schema import COMPLAINTS
from tillstone.sources.published import Transaction, Snapshot, read_table
from tillstone.sources.scratch import materialize

REJECTED_VALUES = "rejected_values"
RECOVERED_COMPLAINTS = "recovered_complaints"

_LENIENT_PARSERS = {"bigint": parsing.mend_integer, "double": parsing.mend_decimal}


def replay_rejected(
    spark: SparkSession, staged_folder: str, export_folder: str, report_folder: str
) -> Snapshot:
    """Recover quarantined payments and rejected complaint dates using lenient parsing.

    Recovered payments move from the quarantine to the staged payments table in a single commit, so
    reruns add no duplicates. The report contains `rejected_values` and `recovered_complaints`.
    """
    staging_txn = Transaction(spark, staged_folder)
    report_txn = Transaction(spark, report_folder)
    quarantine = staging_txn.table(QUARANTINE)
    payments = materialize(reparse_payments(quarantine))
    export = read_table(spark, export_folder, COMPLAINTS)
    complaints = materialize(reparse_dates(export))

    rejected_numbers = payments.select(inline("rejected"), "recovered")
    rejected_dates = complaints.select(
        lit("date_received").alias("column_name"),
        col("date_received").alias("raw_text"),
        "date_value",
        isnotnull("date_value").alias("recovered"),
    )
    rejected_values = (
        rejected_numbers.unionByName(rejected_dates, allowMissingColumns=True)
        .groupBy("column_name", "raw_text")
        .agg(
            count("*").alias("occurrences"),
            *(F.max(name).alias(name) for name in ("number_value", "date_value")),
            count_if("recovered").alias("recovered_records"),
        )
    )
    with_parsed_dates = complaints.withColumn(
        "date_received", col("date_value").cast("string")
    )
    recovered_complaints = with_parsed_dates.dropna(subset="date_received").drop(
        "date_value"
    )
    report_txn.replace(
        {REJECTED_VALUES: rejected_values, RECOVERED_COMPLAINTS: recovered_complaints}
    )

    lineage = quarantine.drop(*QUARANTINE_COLUMNS).columns
    staging_txn.append(
        {STAGED_TABLE: payments.filter("recovered").select(*lineage, *PAYMENT_COLUMNS)}
    )
    staging_txn.replace(
        {QUARANTINE: payments.filter("NOT recovered").select(quarantine.columns)}
    )
    staging_txn.publish()
    return report_txn.publish()


def reparse_payments(quarantine: DataFrame) -> DataFrame:
    """Add leniently parsed columns, the originally `rejected` values, and a `recovered` flag."""
    parsed_cols, rejections = {}, []
    for i, (name, dtype) in enumerate(PAYMENT_COLUMNS.items()):
        text = col("texts")[i]
        parsed_cols[name] = parse_value(
            _LENIENT_PARSERS[dtype](text) if dtype in _LENIENT_PARSERS else text, dtype
        )
        if dtype in _LENIENT_PARSERS:
            rejection = struct(
                lit(name).alias("column_name"),
                text.alias("raw_text"),
                col(name).cast("double").alias("number_value"),
            )
            rejections.append(
                when(_is_rejected(text, parse_value(text, dtype)), rejection)
            )
    all_parsed = forall("rejected", lambda value: value["number_value"].isNotNull())
    abs_values = [
        F.abs(name) for name, dtype in PAYMENT_COLUMNS.items() if dtype == "double"
    ]
    in_range = greatest(lit(0.0), *abs_values) < float("inf")
    return (
        quarantine.withColumns(parsed_cols)
        .withColumn("rejected", array_compact(array(*rejections)))
        .withColumn("recovered", isnotnull("texts") & all_parsed & in_range)
    )


def reparse_dates(complaints: DataFrame) -> DataFrame:
    """Return complaints with a rejected `date_received`, adding a leniently parsed `date_value`."""
    text = col("date_received")
    rejected = complaints.filter(_is_rejected(text, parsing.parse_date(text)))
    return rejected.withColumn(
        "date_value", parsing.parse_date(parsing.repair_date(text))
    )


def _is_rejected(text: Column, strict_value: Column) -> Column:
    return strict_value.isNull() & ~parsing.is_missing(text)
