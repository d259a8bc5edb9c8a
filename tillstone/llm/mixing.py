"""Mix sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998).

A document's expected copy count is its source's target divided by the source's size. The integer
part is always allocated, and the fractional parts are rounded pairwise. Mass, measured in words, is
transferred between two documents at random and without bias until one is fully included or
excluded, and the other carries over to the next pair. Each small group of documents leaves one such
residual, and residuals are combined by tree reduction. Each step preserves the total word count, so
the only error comes from rounding the root's residual to the nearest whole copy: at most half a
document per source.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillstone.llm.frames import document_key, deduplicate_by_key, stored, uniform
from tillstone.llm.tasks import Columns, map_groups
from tillstone.llm.words import word_count
from tillstone.operators.joins import lookup_join
from tillstone.session import shuffle_partitions
from tillstone.sources.scratch import materialize, materialize_with_metrics
from tillstone.sources.tables import create_literal_df

Weights = Mapping[str | None, float] | Sequence[float]

_FAN_IN = 64
_REPEATS_PER_BLOCK = 1024


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `copies` in the mix, its `size` in words, and their product, `taken`.

    Also returns `doc_id`, `source`, `source_size` and the source's `target`. A `share` of the total
    word count is split across sources by weight. Each target is capped at `max_copies` times the
    source's size, and the excess is redistributed by weight. `weights` is either a mapping by
    source (unlisted sources get zero) or a sequence cycled over the sources in code point order.

    A null source is treated as its own source and sorts last. Texts that are null or have no words
    get no copies. Rows with the same id, source and text split their copies evenly. The result is
    deterministic for a given input and `seed`, regardless of row order or partitioning.
    """
    allocations = _allocate_copies(documents, weights, share, max_copies, seed)
    copies = floor((col("copies") + col("repeat")) / col("rows"))
    return _repeat_rows(allocations, "rows", allocations).select(
        "key.doc_id",
        "key.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def mix_documents(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by `plan_mix`, emitting each row unchanged once per copy."""
    allocations = _allocate_copies(documents, weights, share, max_copies, seed)
    copy_counts = allocations.filter(col("copies") > 0).select("key", "copies")
    selected_docs = deduplicate_by_key(documents, _document_source_key()).join(
        copy_counts, "key"
    )
    return _repeat_rows(selected_docs, "copies", copy_counts).select("row.*")


def pivotal_round(
    sizes: Sequence[int], masses: Sequence[float], draws: Sequence[float]
) -> tuple[list[float], int]:
    """Round each mass to zero or its full size, preserving the total and each expected value.

    Returns the rounded masses and the index of the residual, the only one that may be fractional.
    """
    masses, pivot = list(masses), 0
    for i in range(1, len(masses)):
        total = masses[pivot] + masses[i]
        upper = min(sizes[pivot], total)
        lower = total - min(sizes[i], total)
        pivot_wins = draws[i] * (upper - lower) < masses[pivot] - lower
        winner, loser = (pivot, i) if pivot_wins else (i, pivot)
        masses[winner] = min(sizes[winner], total)
        masses[loser] = total - masses[winner]
        pivot = loser if total >= sizes[winner] else winner
    return masses, pivot


def _document_source_key() -> Column:
    return document_key().withField("source", col("source"))


def _repeat_rows(df: DataFrame, count_col: str, counts_df: DataFrame) -> DataFrame:
    """Repeat each row `count_col` times, numbering the copies in a `repeat` column.

    If any count is very large, blocks of copies are repartitioned to avoid skew. That check uses
    `counts_df`, which has the same counts as `df` but is cheaper to evaluate.
    """
    total = col(count_col)
    block_start = col("first")
    blocks = df.withColumn(
        "first", explode(sequence(lit(0), total - 1, lit(_REPEATS_PER_BLOCK)))
    )
    if not counts_df.filter(total > _REPEATS_PER_BLOCK).isEmpty():
        blocks = blocks.repartition(shuffle_partitions(df.sparkSession), "key", "first")
    block_end = least(block_start + _REPEATS_PER_BLOCK, total) - 1
    return blocks.withColumn("repeat", explode(sequence(block_start, block_end)))


@stored
def _allocate_copies(
    documents: DataFrame, weights: Weights, share: float, max_copies: int, seed: int
) -> DataFrame:
    """Return the total `copies` for each distinct document, with its input row count in `rows`."""
    doc_sizes = documents.select(
        _document_source_key().alias("key"), word_count().alias("size")
    )
    distinct_docs = materialize(
        doc_sizes.groupBy("key", "size").agg(count("*").alias("rows"))
    ).withColumn("origin", struct(isnull("key.source").alias("is_null"), "key.source"))
    size, n_rows = col("size"), col("rows")
    sources = distinct_docs.groupBy("origin").agg(
        F.sum(size * n_rows).alias("source_size"),
        ceil(count("*") / _FAN_IN).alias("nodes"),
    )
    weighted = materialize(
        _with_source_index(sources).withColumn("weight", _source_weight(weights))
    )
    targets = _with_targets(weighted, share, max_copies).drop("weight")

    expected = when(size > 0, n_rows * (col("target") / col("source_size"))).otherwise(
        0.0
    )
    leaves = lookup_join(distinct_docs, targets, ["origin"]).withColumns(
        {
            "copies": floor(expected),
            "mass": (expected - floor(expected)) * size,
            "node": pmod(xxhash64("key", lit(seed)), col("nodes")),
        }
    )
    copies = col("copies") + (2 * col("mass") > size).cast("long")
    return _tree_round_masses(leaves.drop("origin"), seed).select(
        "key", "size", "rows", "source_size", "target", copies.alias("copies")
    )


def _with_source_index(sources: DataFrame) -> DataFrame:
    """Add each source's zero-based index as `place`, numbering range partitions in parallel."""
    partitioned = materialize(
        sources.repartitionByRange("origin").withColumn("range", spark_partition_id())
    )
    counts = dict(sorted(partitioned.groupBy("range").count().collect()))
    offset_rows = zip(counts, itertools.accumulate(counts.values(), initial=0))
    offsets = create_literal_df(
        sources.sparkSession, offset_rows, "range int, start long"
    )
    local_index = row_number().over(Window.partitionBy("range").orderBy("origin")) - 1
    return partitioned.join(broadcast(offsets), "range").select(
        *sources.columns, (col("start") + local_index).alias("place")
    )


def _source_weight(weights: Weights) -> Column:
    values = [
        float(w)
        for w in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("a mix needs weights, and none may be negative")
    if isinstance(weights, Mapping):
        source = col("origin.source")
        cases = (
            when(source.eqNullSafe(name), value) for name, value in zip(weights, values)
        )
        return coalesce(*cases, lit(0.0))
    return lit(values)[(col("place") % len(values)).cast("int")]


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add `target` by water-filling: raise words per unit weight until no new source is capped."""
    weight = col("weight")
    size = col("source_size")
    level = 0.0
    cap = (size * max_copies).cast("double")
    while True:
        is_capped = weight * level >= cap
        remaining = F.sum(size) * share - F.sum(when(is_capped, cap).otherwise(0))
        (next_level,) = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(weight * level, cap))
        level = next_level


def _tree_round_masses(pending_df: DataFrame, seed: int) -> DataFrame:
    """Round every `mass` by tree reduction, processing one level for all sources per iteration."""
    finished_dfs = []
    for level in itertools.count():
        level_df = pending_df.withColumns(
            {"draw": uniform("key", lit(seed), lit(level)), "residual": lit(False)}
        )
        is_pending = col("residual") & (col("nodes") > 1)
        rounded_df, metrics = materialize_with_metrics(
            map_groups(level_df, ["place", "node"], _round_group, level_df.schema),
            rows=count_if(is_pending),
        )
        finished_dfs.append(rounded_df.filter(~is_pending))
        if not metrics["rows"]:
            return reduce(DataFrame.unionByName, finished_dfs)
        pending_df = rounded_df.filter(is_pending).withColumns(
            {
                "node": floor(col("node") / _FAN_IN),
                "nodes": ceil(col("nodes") / _FAN_IN),
            }
        )


def _round_group(group: pa.Table) -> Iterator[Columns]:
    """Round one group, longest documents first so that the residual tends to be a short one."""
    group = group.sort_by([("size", "descending"), ("key", "ascending")])
    masses, pivot = pivotal_round(
        *(group[name].to_pylist() for name in ("size", "mass", "draw"))
    )
    updates = {
        "mass": np.array(masses, float),
        "residual": np.arange(len(group)) == pivot,
    }
    yield [
        updates.get(name, group[name].combine_chunks()) for name in group.column_names
    ]
