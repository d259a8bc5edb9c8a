"""Process rows with NumPy inside Spark tasks, using size-bounded Arrow batches."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tillstone.session import set_default

Columns = Sequence[Sequence]

_BATCH_BYTES = 4 << 20


def limit_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batch bytes to keep long-text batches small, unless a limit is already set."""
    set_default(spark, "spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES)


def map_values(
    spark: SparkSession, func: Callable[..., Any], kind: str, *input_cols: Column | str
) -> Column:
    """Return a column of DDL type `kind` by applying `func` to each row's `input_cols`."""
    limit_batch_size(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(kind))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(list(map(func, *(c.to_pylist() for c in columns))), arrow_type)

    return arrow_udf(apply, kind)(*input_cols)


def flat_map(
    df: DataFrame,
    func: Callable[..., Columns],
    input_cols: Sequence[Column | str],
    schema: str,
    keep_cols: Sequence[Column | str],
) -> DataFrame:
    """Map each row to zero or more rows, copying its `keep_cols` to each.

    `func` takes one row's `input_cols` and returns equal-length columns matching `schema`.
    """
    limit_batch_size(df.sparkSession)
    out_schema = StructType(
        [*df.select(*keep_cols).schema, *StructType.fromDDL(schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(out_schema)
    n_keep = len(keep_cols)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = map(func, *(c.to_pylist() for c in batch.columns[n_keep:]))
            offset = 0
            for columns, lengths in _batch_results(
                results, arrow_schema.types[n_keep:]
            ):
                parent_indices = offset + np.repeat(np.arange(len(lengths)), lengths)
                offset += len(lengths)
                repeated = [
                    column.take(parent_indices) for column in batch.columns[:n_keep]
                ]
                yield pa.record_batch([*repeated, *columns], schema=arrow_schema)

    columns = (col(c) if isinstance(c, str) else c for c in input_cols)
    aliased_cols = (column.alias(f"_input_{i}") for i, column in enumerate(columns))
    return df.select(*keep_cols, *aliased_cols).mapInArrow(expand, out_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: StructType | str,
    n_partitions: int | None = None,
) -> DataFrame:
    """Apply `func`, which yields sets of columns, to each group. The caller must bound group size.

    The `keys` must be non-null integers. Many small groups share one batch, which is far cheaper
    than `applyInArrow`. Set `n_partitions` when the input is small but compute-intensive.
    """
    limit_batch_size(df.sparkSession)
    out_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(out_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = itertools.chain.from_iterable(map(func, _iter_groups(batches, keys)))
        for columns, _ in _batch_results(results, arrow_schema.types):
            yield pa.record_batch(columns, schema=arrow_schema)

    partitioned = (
        df.repartition(n_partitions, *keys) if n_partitions else df.repartition(*keys)
    )
    return partitioned.sortWithinPartitions(*keys).mapInArrow(apply, out_schema)


def _iter_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    def iter_key_runs() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key] for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, stop in itertools.pairwise(
                [0, *boundaries.tolist(), len(batch)]
            ):
                yield key_values[start].tolist(), batch[start:stop]

    for _, group in itertools.groupby(iter_key_runs(), key=lambda run: run[0]):
        yield pa.Table.from_batches([run for _, run in group])


def _batch_results(
    parts: Iterable[Columns], arrow_types: Sequence[pa.DataType]
) -> Iterator[tuple[list[pa.Array], list[int]]]:
    """Concatenate small results into batches, yielding each with the row counts of its parts."""
    parts = iter(parts)
    while True:
        buffer, buffered_bytes = [], 0
        for part in parts:
            buffer.append(part)
            buffered_bytes += sum(map(_estimated_bytes, part))
            if buffered_bytes >= _BATCH_BYTES:
                break
        if not buffer:
            return
        columns = zip(zip(*buffer), arrow_types, strict=True)
        yield list(itertools.starmap(_concat_arrays, columns)), [
            len(part[0]) for part in buffer
        ]


def _estimated_bytes(values: Sequence) -> int:
    is_text = len(values) and isinstance(values[-1], (str, bytes))
    return len(values) * (8 + (len(values[-1]) if is_text else 0)) + 128


def _concat_arrays(parts: Sequence[Sequence], kind: pa.DataType) -> pa.Array:
    if isinstance(parts[0], pa.Array):
        return pa.concat_arrays(parts).cast(kind)
    if isinstance(parts[0], np.ndarray):
        return pa.array(np.concatenate(parts), kind)
    return pa.array(list(itertools.chain.from_iterable(parts)), kind)


class BoundedCache(dict):
    """A per-task memoization cache keyed by word, cleared when it exceeds its size limit."""

    _BYTES, _BYTES_PER_ENTRY, _BYTES_PER_CHARACTER = 64 << 20, 140, 4

    def __init__(self, func: Callable[[Any], Any]) -> None:
        super().__init__()
        self._function, self._bytes = func, 0

    def __missing__(self, key: Hashable) -> Any:
        if self._bytes > self._BYTES:
            self.clear()
            self._bytes = 0
        self._bytes += self._BYTES_PER_ENTRY + self._BYTES_PER_CHARACTER * len(key)
        self[key] = result = self._function(key)
        return result
