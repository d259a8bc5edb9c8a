"""Stage card and bank account complaints from CSV files, handling schema drift in the headers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    col,
    concat,
    explode,
    forall,
    isnotnull,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from tillstone.execution import filter_without_pushdown
from tillstone.functions.csv_text import field_at, find_column_position
from tillstone.functions.parsing import normalize_header, null_if_missing
from tillstone.plans.complaints.cleaning import HEADER_ALIASES, is_in_scope
from tillstone.plans.ingestion import staging
from tillstone.plans.warehouse.schema import COMPLAINTS
from tillstone.sources.csv_files import read_records
from tillstone.sources.published import Snapshot


def header_positions(header: Column) -> Column:
    """Return an array of header positions for the eight complaint columns, null where unmatched.

    The first matching alias is used. If several headers normalize to that name, the last is used.
    """
    reversed_names = reverse(transform(header, normalize_header))
    matches = [
        find_column_position(reversed_names, aliases)
        for aliases in HEADER_ALIASES.values()
    ]
    return array(*(size(header) + 1 - pos for pos in matches))


def resolve_headers(files: DataFrame) -> DataFrame:
    """Map each target column to its source header in every delivered file.

    `loadable` is true if the file has all eight columns. Empty files are skipped.
    """
    first_line = regexp_replace(substring_index("content", "\n", 1), r"\r\z", "")
    header = col("header")
    positions = col("positions")
    position_map = map_from_arrays(lit(list(HEADER_ALIASES)), positions)
    return (
        files.filter(col("content") != "")
        .select("file_id", split(first_line, ",").alias("header"))
        .withColumn("positions", header_positions(header))
        .select("*", explode(position_map).alias("target_column", "header_position"))
        .select(
            "file_id",
            "target_column",
            field_at(header, col("header_position")).alias("source_header"),
            "header_position",
            forall(positions, isnotnull).alias("loadable"),
        )
    )


def _build_layout(header: Column, rejection: Column, positions: Column) -> Column:
    return struct(
        when(header.isNull(), "empty_file").otherwise(rejection).alias("rejection"),
        size(header).alias("width"),
        transform(header, lower).alias("headers"),
        positions.alias("positions"),
    )


def _product_layout(header: Column) -> Column:
    """Build a layout that requires the lowercased headers to be unique and include `product`."""
    names = transform(header, lower)
    rejection = when(
        ~array_contains(names, "product"), "missing_columns: product"
    ).when(size(array_distinct(names)) < size(names), "repeated_header")
    product_index = list(HEADER_ALIASES).index("product")
    positions = transform(
        header_positions(header),
        lambda pos, i: when(
            i == product_index, find_column_position(names, ["product"])
        ).otherwise(pos),
    )
    return _build_layout(header, rejection, positions)


def _loadable_layout(header: Column) -> Column:
    """Build a layout that requires all eight columns and lists every missing one on rejection."""
    positions = header_positions(header)
    missing = array_join(
        zip_with(
            lit(list(HEADER_ALIASES)),
            positions,
            lambda name, pos: when(pos.isNull(), name),
        ),
        ", ",
    )
    rejection = concat(lit("missing_columns: "), nullif(missing, lit("")))
    return _build_layout(header, rejection, positions)


def stage_complaints(
    spark: SparkSession,
    csv_folder: str,
    staged_folder: str,
    loadable_only: bool = False,
) -> Snapshot:
    """Overwrite the staged `complaints` and `quarantine` tables from a folder of CSV files.

    All values remain strings. `headers` and `values` preserve every source column regardless of the
    file's schema, and the eight complaint columns are also resolved by alias. Only the product
    column is required, or all eight if `loadable_only` is set.
    """
    layout_fn = _loadable_layout if loadable_only else _product_layout
    values = col("values")
    positions = col("layout.positions")
    records = (
        read_records(spark, csv_folder, layout_fn, multiline=True)
        .filter(staging.is_record_or_rejection())
        .withColumn("values", transform("fields", null_if_missing))
        .select(
            *staging.LINEAGE_COLUMNS,
            *(
                field_at(values, positions[i]).alias(name)
                for i, name in enumerate(HEADER_ALIASES)
            ),
            "layout.headers",
            values,
            staging.structural_error().alias("reason"),
            "record",
        )
    )
    filtered = filter_without_pushdown(
        records, isnotnull("reason") | is_in_scope(col("product"))
    )
    return staging.stage(filtered, COMPLAINTS, staged_folder)


def source_value(header: str) -> Column:
    """Return a staged complaint's value for a lowercased header, or null if its file lacks it."""
    return field_at(col("values"), find_column_position(col("headers"), [header]))
