"""Clean a raw, all-string complaint export and convert it to the complaints table schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillstone.functions.parsing import contains_any, parse_date, parse_identifier
from tillstone.operators.columns import resolve_columns

# A complaint is in scope if its product contains one of these terms.
PRODUCT_TERMS = ("credit card", "checking or savings")

# Maps each complaints table column to its normalized source headers, in priority order.
HEADER_ALIASES = {
    "complaint_id": ("complaint_id", "complaintid", "id"),
    "date_received": ("date_received", "date"),
    "product": ("product",),
    "sub_product": ("sub-product", "sub_product"),
    "issue": ("issue",),
    "company": ("company",),
    "state": ("state",),
    "resolution": ("company_response_to_consumer", "company_response", "resolution"),
}
COMPLAINT_COLUMNS = tuple(HEADER_ALIASES)
TEXT_COLUMNS = COMPLAINT_COLUMNS[2:]


def is_in_scope(product: Column, terms: Sequence[str] = PRODUCT_TERMS) -> Column:
    """Check whether the product is a card or bank account product; null if the product is null."""
    return contains_any(product, terms)


def revision_order(export: DataFrame) -> list[str]:
    """Return the ordering columns that determine a complaint's latest revision.

    Uses `export_row` if present, otherwise the date followed by the text columns.
    """
    return (
        ["export_row"]
        if "export_row" in export.columns
        else list(COMPLAINT_COLUMNS[1:])
    )


def clean_export(export: DataFrame) -> DataFrame:
    """Filter the export to in-scope complaints and convert them to the table schema.

    Invalid IDs and dates become null, with the raw ID preserved in `id_text`. Null text becomes
    the empty string. `export_row` is preserved if present.
    """
    aliases = HEADER_ALIASES | {
        name: (name,) for name in export.columns if name == "export_row"
    }
    resolved = resolve_columns(export, aliases)
    string_df = resolved.withColumns(
        {name: col(name).cast("string") for name in COMPLAINT_COLUMNS}
    )
    return (
        string_df.filter(is_in_scope(col("product")))
        .withColumn("id_text", col("complaint_id"))
        .withColumn("complaint_id", parse_identifier(col("id_text")))
        .withColumn("date_received", parse_date(col("date_received")))
        .fillna("", list(TEXT_COLUMNS))
    )
