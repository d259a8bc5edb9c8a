"""Read CSV files with differing headers, returning one row per record.

Every reader here returns `record` (the raw text), `fields` (the parsed values), `record_id` (the
1-based position in the file) and `layout`. The layout is whatever the caller derives from the
file's header, such as the positions of the columns it needs, and is computed once per file. A file
without records yields one row with a null `record`, so that it can be reported.

A quote that isn't closed by the end of the file, or within `MAX_RECORD_BYTES`, makes the record
malformed (flagged internally as `runaway`). It is returned as one row per line, with null `fields`.

Small files are parsed whole, with no join or shuffle. Large files are split across tasks, even
when quoted fields span lines. Both paths produce the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    ltrim,
    octet_length,
    posexplode_outer,
    size,
    when,
)

from tillstone.functions import csv_text
from tillstone.session import shuffle_partitions, whole_file_bytes
from tillstone.sources import filesystem, split_files
from tillstone.sources.scratch import materialize
from tillstone.sources.tables import create_literal_df

Layout = Callable[[Column], Column]

MAX_RECORD_BYTES = 16 << 20
_BYTES_PER_TASK = 128 << 20


def parse_text_layouts(
    files: DataFrame, layout: Layout, multiline: bool = False
) -> DataFrame:
    """Parse each file's `content` into a `layout` and an array of `records`, one row per file."""
    return (
        files.withColumn("records", csv_text.split_records(col("content"), multiline))
        .withColumn("header", _parse_header(get("records", 0), multiline))
        .withColumn("layout", layout(col("header")))
        .drop("content", "header")
    )


def parse_text_records(
    files: DataFrame, layout: Layout, multiline: bool = False, spread: bool = False
) -> DataFrame:
    """Parse each file's `content` into one row per record, preserving the other columns.

    Set `spread` to repartition the records when file sizes are heavily skewed.
    """
    records = (
        parse_text_layouts(files, layout, multiline)
        .withColumn("total", size("records"))
        .select("*", posexplode_outer("records").alias("record_id", "record"))
        .drop("records")
        .withColumn("unclosed", _is_last_record() & _has_unclosed_quote(col("record")))
    )
    if spread:
        partition_columns = [*files.drop("content").columns, "record_id"]
        records = records.repartition(
            shuffle_partitions(files.sparkSession), *partition_columns
        )
    return _with_fields(records, multiline)


def read_records(
    spark: SparkSession,
    paths: str | Sequence[str],
    layout: Layout,
    multiline: bool = False,
) -> DataFrame:
    """Read records from the given files, or recursively from a folder, adding `source_file`."""
    listing = _list_files(spark, paths)
    is_small = col("_metadata.file_size") <= whole_file_bytes(spark)
    nonempty_count, large_count, small_bytes = listing.agg(
        count("*"), count_if(~is_small), F.sum(when(is_small, col("length")))
    ).first()

    source_file = col("_metadata.file_path").alias("source_file")
    record_dfs = []
    has_empty_files = nonempty_count < _file_count(listing)
    if has_empty_files or large_count < nonempty_count or not nonempty_count:
        contents = _normalize_whole_texts(
            _recursive_reader(spark).text(paths, wholetext=True).filter(is_small)
        )
        if has_empty_files:
            # Materialize to keep the join out of this plan, or Spark would re-plan parsing after it.
            empty_files = materialize(_filter_empty_files(listing))
            contents = contents.union(empty_files.withColumn("content", lit("")))
        # Coalesce: Spark packs only a few dozen tiny files per task, and each writes its own output.
        tasks = max(
            spark.sparkContext.defaultParallelism, (small_bytes or 0) // _BYTES_PER_TASK
        )
        record_dfs.append(
            parse_text_records(contents.coalesce(tasks), layout, multiline)
        )
    if large_count:
        lines = _recursive_reader(spark).text(paths, lineSep="\n").filter(~is_small)
        lines = lines.select(
            source_file, expr("_metadata.file_block_start AS block"), "value"
        )
        large_files = listing.filter(~is_small).select(source_file)
        record_dfs.append(_split_records(lines, large_files, layout, multiline))
    return reduce(DataFrame.unionByName, record_dfs)


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the files that `read_records` would read, without opening them."""
    return _file_count(_list_files(spark, folder))


def find_empty_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return each zero-byte `source_file`. Spark lists these files, but scans skip them."""
    return _filter_empty_files(_list_files(spark, paths))


def _filter_empty_files(listing: DataFrame) -> DataFrame:
    spark = listing.sparkSession
    # `inputFiles` would call the JVM twice per file. The paths are URIs, so they contain no spaces.
    uris = spark._jvm.org.apache.hadoop.util.StringUtils.join(
        " ", listing._jdf.inputFiles()
    )
    paths = [(uri.replace(":///", ":/", 1),) for uri in uris.split(" ") if uri]
    nonempty = listing.select(col("_metadata.file_path").alias("source_file"))
    return create_literal_df(spark, paths, "source_file string").join(
        nonempty, "source_file", "anti"
    )


def _file_count(listing: DataFrame) -> int:
    return len(listing._jdf.inputFiles())


def _recursive_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", True)


def _list_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    input_paths = (
        filesystem.require_path(spark, paths) if isinstance(paths, str) else paths
    )
    return _recursive_reader(spark).format("binaryFile").load(input_paths)


def _normalize_whole_texts(df: DataFrame) -> DataFrame:
    """Strip the byte order mark and append a newline, to match line-by-line reads."""
    content = concat(ltrim("value", lit("\N{ZERO WIDTH NO-BREAK SPACE}")), lit("\n"))
    return df.select(
        col("_metadata.file_path").alias("source_file"), content.alias("content")
    )


def _split_records(
    lines: DataFrame, files: DataFrame, layout: Layout, multiline: bool
) -> DataFrame:
    def with_layout(first_records: DataFrame) -> DataFrame:
        column_names = coalesce(_parse_header(col("first"), multiline), array())
        headers_df = first_records.withColumn(
            "header", when(col("total") > 0, column_names)
        )
        return headers_df.withColumn("layout", layout(col("header")))

    if multiline:
        records = split_files.split_multiline_records(
            lines, with_layout, MAX_RECORD_BYTES
        )
    else:
        records = split_files.split_single_line_records(lines, files, with_layout)
    return _with_fields(records, multiline)


def _is_last_record() -> Column:
    return col("record_id") == col("total") - 1


def _has_unclosed_quote(record: Column) -> Column:
    return csv_text.ends_inside_quotes(concat(record, lit("\n")))


def _parse_header(record: Column, multiline: bool) -> Column:
    """Parse column names from a file's first record. A malformed multiline header yields none."""
    column_names = csv_text.split_header(record)
    is_malformed = _has_unclosed_quote(record) | (
        octet_length(record) > MAX_RECORD_BYTES
    )
    return (
        when(is_malformed, array()).otherwise(column_names)
        if multiline
        else column_names
    )


def _with_fields(records: DataFrame, multiline: bool) -> DataFrame:
    """Parse raw records into reader output. Expects all `total` records per file, header at 0."""
    record = col("record")
    malformed = col("runaway")
    if multiline:
        lines = when(malformed, csv_text.split_records(record, False)).otherwise(
            array(record)
        )
        too_long = octet_length(record) > MAX_RECORD_BYTES
        records = records.withColumn("runaway", col("unclosed") | too_long)
        records = records.withColumn("record", explode(lines))
    else:
        records = records.withColumn("runaway", lit(False))
    is_data = (col("record_id") > 0) | malformed
    return (
        records.filter(is_data | (coalesce("total", lit(0)) <= 1))
        .withColumn("record", when(is_data, record))
        .withColumn("record_id", when(is_data, col("record_id").cast("bigint")))
        .withColumn("fields", when(~malformed, csv_text.split_fields(record)))
        .drop("total", "unclosed", "runaway")
    )
