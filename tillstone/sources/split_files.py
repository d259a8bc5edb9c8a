"""Assign record IDs to text files read by multiple tasks, without shuffling the text.

The input has each line's `value`, its `source_file` and the start offset of its `block`. Each task
aggregates its chunks of consecutive lines, and a window over those small aggregates gives each
chunk's record offset. The output has one row per record, with the header as `record_id` 0, plus the
file's `layout` and `total` record count. The `add_layout` callback derives each file's layout from
its `first` record.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    first,
    get,
    greatest,
    last,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from tillstone.execution import with_fixed_splits
from tillstone.functions import csv_text
from tillstone.operators.joins import lookup_join
from tillstone.sources.scratch import materialize

AddLayout = Callable[[DataFrame], DataFrame]

LINES_PER_CHUNK = 10_000

_RECORD_COLUMNS = ("source_file", "layout", "total", "record_id", "record")


def split_single_line_records(
    lines: DataFrame, files: DataFrame, add_layout: AddLayout
) -> DataFrame:
    """Return one record per non-empty line of `files`, counting the lines in a first pass."""
    line = col("value")
    split_id = xxhash64("source_file", "block")
    record = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    non_empty = lines.filter(~line.isin("", "\r")).withColumns(
        {"value": record, "split": split_id}
    )
    records = with_fixed_splits(
        non_empty.withColumn("line_id", monotonically_increasing_id())
    )

    file_window = _chunk_order_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Including collect_set makes Spark use hash aggregation instead of sorting the lines.
    split_stats = (
        records.groupBy("split")
        .agg(
            first("source_file").alias("source_file"),
            collect_set("block")[0].alias("block"),
            F.min("line_id").alias("chunk_id"),
            count("*").alias("count"),
            min_by(line, "line_id").alias("first"),
        )
        .withColumn("first", first("first").over(file_window))
    )
    id_offset = (col("before") - col("chunk_id")).alias("shift")
    splits = materialize(
        add_layout(_with_offsets(split_stats)).select(
            "split", *_RECORD_COLUMNS[:3], id_offset
        )
    )
    empty_files = files.join(splits, "source_file", "left_anti").withColumns(
        {"total": lit(0), "first": lit(None).cast("string")}
    )
    # Safe to broadcast: one small row per input split, and Spark already holds a list of the splits.
    return (
        records.drop("source_file")
        .join(broadcast(splits), "split")
        .withColumns({"record_id": col("line_id") + col("shift"), "record": line})
        .select(*_RECORD_COLUMNS)
        .unionByName(
            add_layout(empty_files).select("source_file", "layout"),
            allowMissingColumns=True,
        )
    )


def split_multiline_records(
    lines: DataFrame, add_layout: AddLayout, max_bytes: int
) -> DataFrame:
    """Parse lines into records when a task's input may start inside a quoted field.

    A chunk that starts inside quotes has a head (the remainder of an earlier record), and one that
    ends inside quotes has a tail. Only these fragments are shuffled for reassembly. If a record is
    still `unclosed` at end of file or after `max_bytes`, its fragments remain separate rows.
    """
    chunks = _group_lines_into_chunks(
        lines.withColumn("line_id", monotonically_increasing_id())
    )
    chunks = materialize(_with_quote_states(chunks))
    records = col("records")
    record_count = size("records")
    ends_inside = col("ends_inside")
    parsed_chunks = (
        lookup_join(
            chunks,
            materialize(_resolve_chunk_boundaries(chunks)),
            ["chunk_id"],
            "inner",
        )
        .withColumn(
            "records", csv_text.split_records(substr("text", col("head") + 1), True)
        )
        .withColumn(
            "whole", F.slice(records, 1, greatest(record_count - ends_inside, lit(0)))
        )
    )
    chunk_keys = ["source_file", "block", "chunk_id"]
    edges = materialize(
        parsed_chunks.select(
            *chunk_keys,
            record_count.alias("count"),
            get("whole", 0).alias("first"),
            left("text", "head").alias("head"),
            when(ends_inside == 1, get(records, record_count - 1)).alias("tail"),
            ((record_count > 0) | (ends_inside == 0)).alias("closes"),
        )
    )
    offsets = materialize(_with_offsets(edges.select(*chunk_keys, "count")))
    edges = edges.join(offsets.select("chunk_id", "before"), "chunk_id")
    reassembled = materialize(_merge_record_fragments(edges, max_bytes))

    header_dfs = [
        edges.filter("before = 0").select("source_file", "first"),
        reassembled.filter("record_id = 0 AND NOT unclosed").select(
            "source_file", "record"
        ),
    ]
    totals = offsets.select("source_file", "total").distinct()
    file_headers = totals.join(
        DataFrame.union(*header_dfs).dropna(), "source_file", "left"
    )
    files = materialize(
        add_layout(file_headers).select("source_file", "layout", "total")
    )

    unfragmented = (
        lookup_join(
            parsed_chunks,
            offsets.select("chunk_id", "before"),
            ["chunk_id"],
            key_source=chunks,
        )
        .select("source_file", "before", posexplode("whole").alias("place", "record"))
        .withColumns(
            {"record_id": col("before") + col("place"), "unclosed": lit(False)}
        )
    )
    empty_files = files.filter("total = 0").select("source_file")
    rows = (
        unfragmented.select(reassembled.columns)
        .union(reassembled)
        .unionByName(empty_files, allowMissingColumns=True)
    )
    return lookup_join(rows, files, ["source_file"], key_source=chunks).select(
        *_RECORD_COLUMNS, "unclosed"
    )


def _chunk_order_window() -> WindowSpec:
    return Window.partitionBy("source_file").orderBy("block", "chunk_id")


def _with_offsets(chunks: DataFrame) -> DataFrame:
    """Add each chunk's record offset within its file (`before`) and the file's `total` count."""
    file_window = _chunk_order_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset = F.sum("count").over(_chunk_order_window()) - col("count")
    return chunks.withColumns(
        {"before": offset, "total": F.sum("count").over(file_window)}
    )


def _group_lines_into_chunks(lines: DataFrame) -> DataFrame:
    """Group consecutive lines into chunks without a shuffle, keyed by their first line's ID."""
    max_lines = LINES_PER_CHUNK

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            file, block, line_id, line = batch.columns
            is_boundary = pc.or_(
                pc.not_equal(file[1:], file[:-1]), pc.not_equal(block[1:], block[:-1])
            )
            starts = np.union1d(
                np.flatnonzero(is_boundary) + 1, np.arange(0, len(batch), max_lines)
            )
            chunk_lines = pa.ListArray.from_arrays(np.append(starts, len(batch)), line)
            line_keys = pa.record_batch(
                {"source_file": file, "block": block, "chunk_id": line_id}
            )
            yield line_keys.take(starts).append_column(
                "text", pc.binary_join(chunk_lines, "\n")
            )

    return lines.select("source_file", "block", "line_id", "value").mapInArrow(
        build_chunks, "source_file string, block bigint, chunk_id bigint, text string"
    )


def _with_quote_states(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's final quote state for both starting states: outside and inside quotes."""
    text = col("text")
    quote_prefixed = concat(lit('"'), "text")
    return chunks.withColumn("text", concat(text, lit("\n"))).withColumns(
        {
            "opens": csv_text.ends_inside_quotes(text).cast("int"),
            "stays_open": csv_text.ends_inside_quotes(quote_prefixed).cast("int"),
            "rest_length": csv_text.first_record_length(quote_prefixed) - 1,
        }
    )


def _resolve_chunk_boundaries(chunks: DataFrame) -> DataFrame:
    """Return each chunk's `head` length and whether it `ends_inside` quotes (0 or 1).

    A chunk either preserves the quote state, flips it, or resets it to a value independent of the
    starting state. Each chunk therefore starts in the state set by the last reset, flipped once for
    every flipping chunk since.
    """
    preceding_window = _chunk_order_window().rowsBetween(Window.unboundedPreceding, -1)
    opens = col("opens")
    stays_open = col("stays_open")
    flips = col("flips")
    reset_state = when(opens == stays_open, opens + flips)
    last_reset_state = last(reset_state, ignorenulls=True).over(preceding_window)
    starts_inside = (coalesce(last_reset_state, lit(0)) + flips) % 2 == 1
    return chunks.withColumn(
        "flips", count_if(opens > stays_open).over(preceding_window)
    ).select(
        "chunk_id",
        when(starts_inside, col("rest_length")).otherwise(0).alias("head"),
        when(starts_inside, stays_open).otherwise(opens).alias("ends_inside"),
    )


def _merge_record_fragments(edges: DataFrame, max_bytes: int) -> DataFrame:
    """Reassemble records that span chunk boundaries."""
    record_keys = ["source_file", "record_id"]
    prev_record_id = col("before") - 1
    heads = edges.withColumns({"record_id": prev_record_id, "piece": col("head")})
    tails = edges.withColumns(
        {
            "record_id": prev_record_id + col("count"),
            "piece": col("tail"),
            "closes": lit(False),
        }
    )
    fragments = heads.union(tails).filter(col("piece") != "")
    too_long = F.sum(octet_length("piece")) > max_bytes + len("\r\n")
    record_status = fragments.groupBy(*record_keys).agg(
        (~bool_or("closes") | too_long).alias("unclosed")
    )
    sorted_fragments = sort_array(collect_list(struct("block", "chunk_id", "piece")))[
        "piece"
    ]
    return (
        fragments.join(record_status, record_keys)
        .groupBy(
            *record_keys,
            "unclosed",
            when(col("unclosed"), col("chunk_id")).alias("apart"),
        )
        .agg(
            regexp_replace(array_join(sorted_fragments, ""), r"\r?\n\z", "").alias(
                "record"
            )
        )
        .drop("apart")
    )
