"""Exact column profiling."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from tillstone.sources.tables import create_literal_df


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's null count, distinct count, top value frequency, minimum and maximum.

    For string columns, the minimum and maximum are lengths. Columns of the same type are aggregated
    together, so each column is read once and no value is cast for comparison.
    """
    dtypes = dict(df.dtypes)
    profiles = []
    for dtype in dict.fromkeys(dtypes[name] for name in columns):
        same_type_cols = {
            i: name for i, name in enumerate(columns) if dtypes[name] == dtype
        }
        profiles.append(
            _profile_same_type_columns(
                df, same_type_cols, length if dtype == "string" else col
            )
        )
    names_df = create_literal_df(
        df.sparkSession, enumerate(columns), "place int, column_name string"
    )
    return (
        names_df.join(reduce(DataFrame.unionByName, profiles), "place", "left")
        .fillna(0, ["null_rows", "distinct_values", "top_value_rows"])
        .drop("place")
    )


def _profile_same_type_columns(
    df: DataFrame, columns: dict[int, str], measure_fn: Callable[[str], Column]
) -> DataFrame:
    indexed_values = [
        struct(lit(index).alias("place"), col(name).alias("value"))
        for index, name in columns.items()
    ]
    row_count = col("count")
    is_null = isnull("value")
    return (
        df.select(inline(array(*indexed_values)))
        .groupBy("place", "value")
        .count()
        .groupBy("place")
        .agg(
            F.sum(when(is_null, row_count)).alias("null_rows"),
            count("value").alias("distinct_values"),
            F.max(when(~is_null, row_count)).alias("top_value_rows"),
            F.min(measure_fn("value")).cast("double").alias("min_value"),
            F.max(measure_fn("value")).cast("double").alias("max_value"),
        )
    )
