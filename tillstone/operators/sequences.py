"""Running window aggregates per key that split hot keys across tasks to avoid skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, struct, when, xxhash64

from tillstone.operators.joins import HotKeys, lookup_join
from tillstone.operators.ordering import with_range_buckets
from tillstone.sources.scratch import materialize


def with_preceding_extreme(
    df: DataFrame,
    output_col: str,
    agg_fn: Callable[[Column], Column],
    value: Column,
    key: Sequence[str],
    order: Sequence[str],
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add `agg_fn` (`F.min` or `F.max`) of `value` over the preceding rows with the same key.

    Taking the maximum of a struct that starts with the ordering columns returns the previous row.
    `order` names non-null numeric columns; all but the last should have low cardinality. Ties are
    ordered by `tie_break`.

    Non-skewed keys use one window partition each. Hot keys are split into ordered segments, each
    seeded with the aggregate of the preceding segments. `df` is evaluated more than once.
    """

    def preceding_window(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> WindowSpec:
        # A leading hash lets the sort compare most rows by prefix, without reading the full row.
        window = Window.partitionBy(xxhash64(*partition_cols), *partition_cols).orderBy(
            *order_cols
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    hot_keys = HotKeys.find(df, key)
    if not hot_keys:
        return df.withColumn(
            output_col, agg_fn(value).over(preceding_window(key, [*order, *tie_break]))
        )

    *leading_cols, range_col = order
    is_hot = col("_is_hot")
    # Wrap the segment's join key in a struct so that null keys still match.
    segmented = with_range_buckets(
        hot_keys.flag(df, "_is_hot"), {range_col: "_slice"}, among=is_hot
    ).withColumn(
        "_stretch",
        struct(*key, when(is_hot, struct(*leading_cols, "_slice")).alias("_part")),
    )
    segment_seeds = materialize(
        segmented.filter(is_hot)
        .groupBy(*key, "_stretch")
        .agg(agg_fn(value).alias("_own"))
        .withColumn(
            "_carried", agg_fn(col("_own")).over(preceding_window(key, ["_stretch"]))
        )
        .select("_stretch", "_carried")
    )
    combine_fn = {F.min: least, F.max: greatest}[agg_fn]
    segment_agg = agg_fn(value).over(
        preceding_window(["_stretch"], [*order, *tie_break])
    )
    return lookup_join(segmented, segment_seeds, ["_stretch"]).select(
        *df.columns, combine_fn(segment_agg, col("_carried")).alias(output_col)
    )
