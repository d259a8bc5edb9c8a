"""From raw documents to the token ids of a training mix.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every stage
except the last preserves the document schema. See the underlying operators' docstrings for how
nulls, empty texts and duplicate rows are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillstone.llm import encoding, mixing, quality, simhash, substrings
from tillstone.llm.labels import training_labels
from tillstone.llm.queries import MIN_QUALITY_SCORE, SOURCE_WEIGHTS, TOKENIZER_FILE
from tillstone.llm.tokenizer import Tokenizer
from tillstone.session import build_session
from tillstone.sources.scratch import IterationCheckpoint
from tillstone.sources.tables import read_input


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty and low-quality documents using a classifier trained on the labels in `sf_dir`."""
    statistics = quality.document_statistics(read_input(spark, sf_dir, "documents"))
    labels = training_labels(read_input(spark, sf_dir, "labels"), "quality")
    model = quality.fit_quality_model(statistics, labels)
    return quality.filter_by_quality(docs, model, MIN_QUALITY_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the lowest-id row in each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words that appear in an earlier document. No rows are dropped."""
    trimmed_df = substrings.remove_repeated_spans(docs, window=50)
    if "n_chars" not in docs.columns:
        return trimmed_df
    return trimmed_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights. A document appears up to three times, with the same id."""
    return mixing.mix_documents(docs, SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `n_tokens`, packed `ids` and the decoded `text`."""
    return encoding.encode_documents(
        docs, Tokenizer.load(TOKENIZER_FILE), round_trip=True
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("source_mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each stage's output to Parquet."""
    docs = read_input(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint()
    for _, stage in STAGES:
        docs, _ = checkpoint.advance(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_folder", help="holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output_folder", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_folder).write.parquet(arguments.output_folder)
