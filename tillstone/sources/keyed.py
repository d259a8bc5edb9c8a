"""Key lookups on sorted tables, using predicate pushdown to read only a few pages.

Parquet stores min/max statistics for each page. When rows are sorted by key, Spark's reader
skips every page that can't contain any of the keys in a filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillstone.operators.joins import lookup_join
from tillstone.session import set_default

# Write options for key-sorted tables. A lookup reads one page per key.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}

_MAX_PUSHDOWN_KEYS = 1000


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `df` to the keys in the single-column `keys_df`. Both should be materialized.

    Up to 1,000 keys are pushed down as an IN filter; beyond that, only their range is pushed down.
    """
    (key,) = keys_df.columns
    key_values = [value for (value,) in keys_df.take(_MAX_PUSHDOWN_KEYS + 1)]
    if len(key_values) > _MAX_PUSHDOWN_KEYS:
        in_range = col(key).between(*keys_df.agg(F.min(key), F.max(key)).first())
        return lookup_join(df.filter(in_range), keys_df, [key], "left_semi")
    # For an IN list longer than this threshold, the reader would use only its min/max range.
    for session in (df.sparkSession, keys_df.sparkSession):
        set_default(
            session, "spark.sql.parquet.pushdown.inFilterThreshold", _MAX_PUSHDOWN_KEYS
        )
    return df.filter(
        col(key).isin([value for value in key_values if value is not None])
    )
