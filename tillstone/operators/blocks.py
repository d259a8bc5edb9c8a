"""Join several columns of a wide DataFrame to one large lookup table, shuffling the rows once.

A separate join per column would shuffle the wide rows each time. Instead, they are hash-partitioned
into blocks by one column. Each task handles several blocks, and receives one copy of each lookup
row that they reference.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from tillstone.operators.joins import HotKeys
from tillstone.session import shuffle_partitions

BLOCK = "_block"
TASK = "_task"

_BLOCKS_PER_TASK = 8
_ROWS_PER_TASK = 300_000


def _block_id(num_tasks: int, *columns: str) -> Column:
    return pmod(xxhash64(*columns), lit(_BLOCKS_PER_TASK * num_tasks))


def _task_id(num_tasks: int, block: Column) -> Column:
    return (block % num_tasks).cast("int")


@dataclass(frozen=True)
class Blocks:
    """Rows tagged with `BLOCK` and `TASK` ids, and a task count derived from the row count."""

    rows: DataFrame
    tasks: int

    @classmethod
    def deal(cls, df: DataFrame, partition_col: str, id_cols: Sequence[str]) -> Blocks:
        """Hash materialized rows into blocks by `partition_col`, or by `id_cols` for hot keys."""
        num_tasks = max(
            shuffle_partitions(df.sparkSession), math.ceil(df.count() / _ROWS_PER_TASK)
        )
        flagged_df = HotKeys.find(df, [partition_col]).flag(df, "_hot")
        block = when(col("_hot"), _block_id(num_tasks, *id_cols)).otherwise(
            _block_id(num_tasks, partition_col)
        )
        assigned_df = flagged_df.select(*df.columns, block.alias(BLOCK))
        return cls(
            assigned_df.withColumn(TASK, _task_id(num_tasks, col(BLOCK))), num_tasks
        )

    def look_up(
        self, lookup_df: DataFrame, key: str, lookups: Mapping[str, Mapping[str, str]]
    ) -> DataFrame:
        """Left join each column in `lookups` to `lookup_df`, which must have one row per `key`.

        For each join column, `lookups` maps output column names to source columns in `lookup_df`.
        The result is partitioned by `TASK`.
        """
        # A hash join can't spill, so use it only if the rows could reference the entire table.
        use_hash_join = lookup_df.count() <= len(lookups) * self.tasks * _ROWS_PER_TASK
        join_hint = "shuffle_hash" if use_hash_join else "merge"
        replicated_df = self._entries(lookup_df, key, list(lookups)).repartitionById(
            self.tasks, TASK
        )
        joined_df = self.rows.repartitionById(self.tasks, TASK)
        for join_col, column_map in lookups.items():
            value_cols = (
                col(source).alias(name) for name, source in column_map.items()
            )
            right_df = replicated_df.select(
                TASK, col(key).alias(join_col), *value_cols
            ).hint(join_hint)
            # Both sides are already co-partitioned, so the join needs no additional shuffle.
            joined_df = joined_df.join(right_df, [TASK, join_col], "left").select(
                *joined_df.columns, *column_map
            )
        return joined_df

    def _entries(
        self, lookup_df: DataFrame, key: str, join_cols: Sequence[str]
    ) -> DataFrame:
        """Replicate each lookup row to its key's default task and every other task that uses it."""
        default_task = _task_id(self.tasks, _block_id(self.tasks, key))
        references_df = (
            self.rows.select(TASK, explode(array(*join_cols)).alias(key))
            .withColumn(key, col(key).try_cast(lookup_df.schema[key].dataType))
            .filter(col(TASK) != default_task)
            .groupBy(key)
            .agg(collect_set(TASK).alias("_asking"))
        )
        task_ids = array_append(coalesce("_asking", array()), default_task)
        non_null_df = lookup_df.filter(isnotnull(key))
        return non_null_df.join(references_df, key, "left").withColumn(
            TASK, explode(task_ids)
        )
