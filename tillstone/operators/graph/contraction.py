"""Contract a graph by relabelling nodes, and map the original nodes to their final labels.

Edges have endpoints `a` and `b`. A mapping is a materialized table of `node` and its new `label`;
unmapped nodes are left unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tillstone.operators.joins import lookup_join
from tillstone.sources.scratch import materialize


def relabel(df: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in the given columns with their labels from `mapping`."""
    relabelled = df
    for column in columns:
        lookup = mapping.select(col("node").alias(column), col("label").alias("_label"))
        relabelled = (
            lookup_join(relabelled, lookup, [column], key_source=df)
            .withColumn(column, coalesce("_label", column))
            .drop("_label")
        )
    return relabelled.select(*df.columns)


def compose_mappings(mappings: Sequence[DataFrame]) -> DataFrame:
    """Return the final label of each node in the first mapping.

    Each mapping must cover the nodes of the next. They are composed in reverse order so that the
    large early tables are joined only once.
    """
    composed, *earlier = reversed(mappings)
    for mapping in earlier:
        composed = materialize(relabel(mapping, composed, "label"))
    return composed
