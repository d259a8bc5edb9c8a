"""Compare rows that share a cell pairwise, in tiles of bounded size.

Within a cell, every query row must be compared with every index (`resident`) row. A large cell is
split into a grid: index rows are hashed to a grid row and query rows to a grid column, so each pair
is compared in exactly one tile, and no task holds the whole cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillstone.llm.tasks import Columns, map_groups
from tillstone.operators.joins import lookup_join
from tillstone.session import shuffle_partitions
from tillstone.sources.scratch import materialize_with_metrics


def compare_in_tiles(
    index_df: DataFrame,
    query_df: DataFrame,
    compare: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
    tile_shape: tuple[int, int],
) -> DataFrame:
    """Apply `compare(index_rows, query_rows)` to each tile and return the combined results.

    Both inputs have the same columns, including the integers `cell` and `node` (the row id).
    `tile_shape` is the approximate maximum number of index and query rows per tile. Cells in which
    a node would only be compared with itself are skipped.
    """
    is_index = col("resident")
    combined_df = index_df.withColumn("resident", lit(True)).unionByName(
        query_df.withColumn("resident", lit(False))
    )
    height, width = col("height"), col("width")
    grids_df, metrics = materialize_with_metrics(
        combined_df.groupBy("cell")
        .agg(
            ceil(count_if(is_index) / tile_shape[0]).alias("height"),
            ceil(count_if(~is_index) / tile_shape[1]).alias("width"),
            (F.min("node") < F.max("node")).alias("shared"),
        )
        .filter(col("shared") & (height * width > 0))
        .drop("shared"),
        tiles=F.sum(height * width),
    )
    replica = col("across")
    tile_id = when(
        is_index, pmod(xxhash64("node"), height) * width + replica
    ).otherwise(replica * width + pmod(xxhash64("node"), width))
    tiled_df = (
        lookup_join(combined_df, grids_df, ["cell"], "inner")
        .withColumn(
            "across",
            explode(sequence(lit(0), when(is_index, width).otherwise(height) - 1)),
        )
        .select(*combined_df.columns, tile_id.alias("tile"))
    )

    def compare_tile(tile_rows: pa.Table) -> Iterable[Columns]:
        index_mask = tile_rows["resident"]
        sides = tile_rows.filter(index_mask), tile_rows.filter(pc.invert(index_mask))
        return compare(*sides) if all(map(len, sides)) else ()

    num_partitions = min(
        shuffle_partitions(combined_df.sparkSession), 2 * (metrics["tiles"] or 1)
    )
    return map_groups(tiled_df, ["cell", "tile"], compare_tile, schema, num_partitions)
