"""Stage payment CSV files as typed Parquet, and derive features from the staged table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    get,
    greatest,
    lit,
    log1p,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillstone.functions import parsing
from tillstone.functions.csv_text import field_at
from tillstone.plans.ingestion import staging
from tillstone.plans.payments import (
    PAYMENT_COLUMNS,
    STAGED_TABLE,
    read_staged_payments,
    cast_payments,
)
from tillstone.sources.csv_files import read_records
from tillstone.sources.published import Snapshot, publish


def payment_layout(header: Column) -> Column:
    """Resolve column positions. The header must have exactly the payment columns, in any order."""
    names = transform(header, parsing.snake_case)
    expected = lit(list(PAYMENT_COLUMNS))
    rejection = when(header.isNull(), "empty_file").when(
        sort_array(names) != sort_array(expected), "unexpected_header"
    )
    positions = transform(
        expected, lambda name: array_position(names, name).cast("int")
    )
    return struct(
        rejection.alias("rejection"),
        size(header).alias("width"),
        positions.alias("positions"),
    )


def parse_value(
    text: Column, dtype: str, prevalidated: Column | bool = False
) -> Column:
    """Parse a field as `dtype`, returning null if it is missing or malformed."""
    if dtype == "bigint":
        return parsing.parse_integer(text, prevalidated)
    if dtype == "double":
        return parsing.parse_decimal(text, exponent=True, checked=prevalidated)
    return parsing.null_if_missing(text)


def parse_payments(records: DataFrame) -> DataFrame:
    """Parse records read with `payment_layout` into typed columns, setting `reason` if invalid.

    A single regex match validates all numeric fields of a record. Only if it fails are they
    validated individually, with the raw fields retained as `texts` in `PAYMENT_COLUMNS` order.
    """
    lineage = [
        name for name in records.columns if name not in ("layout", "fields", "record")
    ]
    fields = {
        name: field_at(col("fields"), get("layout.positions", i))
        for i, name in enumerate(PAYMENT_COLUMNS)
    }
    integer_cols, double_cols = (
        [name for name, dtype in PAYMENT_COLUMNS.items() if dtype == target_type]
        for target_type in ("bigint", "double")
    )
    numbers_safe = parsing.all_safe_numbers(
        [fields[n] for n in integer_cols], [fields[n] for n in double_cols]
    )

    def parse_field(name: str, prevalidated: Column | bool = False) -> Column:
        return parse_value(fields[name], PAYMENT_COLUMNS[name], prevalidated)

    parse_errors = [
        when(
            parse_field(name).isNull() & ~parsing.is_missing(fields[name]),
            f"bad_{name}",
        )
        for name, dtype in PAYMENT_COLUMNS.items()
        if dtype != "string"
    ]
    max_abs_value = greatest(*(F.abs(parse_field(name)) for name in double_cols))
    overflow_error = when(max_abs_value == float("inf"), "number_out_of_range")
    numeric_error = when(~numbers_safe, coalesce(*parse_errors, overflow_error))
    # A single projection lets Spark evaluate the shared match once, without intermediate row copies.
    return records.filter(staging.is_record_or_rejection()).select(
        *lineage,
        *(parse_field(name, numbers_safe).alias(name) for name in PAYMENT_COLUMNS),
        coalesce(staging.structural_error(), numeric_error).alias("reason"),
        "record",
        when(
            ~numbers_safe & staging.structural_error().isNull(), array(*fields.values())
        ).alias("texts"),
    )


def stage_payments(
    spark: SparkSession, csv_folder: str, staged_folder: str
) -> Snapshot:
    """Overwrite the staged `payments` and `quarantine` tables with the records in a CSV folder.

    No cleaning or deduplication is applied: duplicate records and redelivered files are retained.
    """
    records = read_records(spark, csv_folder, payment_layout)
    return staging.stage(parse_payments(records), STAGED_TABLE, staged_folder)


def derive_features(payments: DataFrame) -> DataFrame:
    """Add `log_amount` and `balance_drain`, the decrease in origin balance minus the amount.

    The warehouse's `balance_drain` differs: it is the full decrease, without subtracting the amount.
    """
    residual = col("oldbalance_org") - col("newbalance_orig") - col("amount")
    return cast_payments(payments).withColumns(
        {"balance_drain": residual, "log_amount": log1p("amount")}
    )


def transform_payments(
    spark: SparkSession, staged_folder: str, output_folder: str
) -> Snapshot:
    """Write the staged payments with their balance residual and log amount added."""
    transformed = derive_features(read_staged_payments(spark, staged_folder))
    return publish(spark, output_folder, {STAGED_TABLE: transformed})
