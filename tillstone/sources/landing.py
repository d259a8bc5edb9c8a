"""Write delivered file contents to a landing folder for file-based jobs to ingest."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, substring_index

from tillstone.sources import filesystem
from tillstone.sources.scratch import new_scratch_folder


def land_files(files: DataFrame, name: Column, folder: str) -> int:
    """Write each row's `content`, unchanged, to `folder/name`; return the number of files.

    Writes run on the executors. Each file is written under a hidden temporary name and then
    renamed, so task retries are idempotent. Null content produces an empty file.
    """
    spark = files.sparkSession
    filesystem.make_folder(spark, folder)
    uri = quote(
        re.sub(r"^s3[an]:", "s3:", filesystem.qualify_path(spark, folder)), safe=":/@"
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target_fs, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for file_name, content in zip(batch["name"].to_pylist(), batch["content"]):
                if "/" in file_name:
                    raise ValueError(f"not a plain file name: {file_name}")
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with target_fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                target_fs.move(temp_path, f"{root}/{file_name}")
            yield pa.record_batch({"files": [batch.num_rows]})

    content = coalesce("content", lit(""))
    output_df = files.select(name.alias("name"), content.alias("content"))
    return (
        output_df.mapInArrow(write_files, "files bigint").agg(F.sum("files")).first()[0]
        or 0
    )


def land_deliveries(files: DataFrame) -> str:
    """Land a table of deliveries in a new scratch folder, and return that folder.

    The files are named `<file_id>.csv` because delivered file names may not be unique.
    """
    folder = new_scratch_folder(files.sparkSession, "landed")
    land_files(files, concat(col("file_id").cast("string"), lit(".csv")), folder)
    return folder


def delivery_id(source_file: Column) -> Column:
    """Extract the `file_id` from the path of a file written by `land_deliveries`."""
    return substring_index(substring_index(source_file, "/", -1), ".", 1).cast("bigint")
