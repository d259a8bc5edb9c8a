"""Queries that run the corpus operators on a data folder's tables with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from tillstone.llm import (
    embedding_dedup,
    encoding,
    impact_search,
    mixing,
    quality,
    simhash,
    substrings,
    toxicity,
)
from tillstone.llm.labels import is_held_out, training_labels
from tillstone.llm.token_counts import count_tokens
from tillstone.llm.tokenizer import Tokenizer
from tillstone.sources.scratch import materialize
from tillstone.sources.tables import read_input

SOURCE_WEIGHTS = (1, 2, 3)
MIN_QUALITY_SCORE = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
QUERY_ID_STEP = 50


def source_mix(spark: SparkSession, data_folder: str) -> DataFrame:
    """Plan how many words to sample from each document, cycling through source weights 1, 2, 3."""
    plan = mixing.plan_mix(read_input(spark, data_folder, "documents"), SOURCE_WEIGHTS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_folder: str) -> DataFrame:
    """Score document toxicity. `predicted` uses a global threshold, `flagged` a per-language one."""
    documents = read_input(spark, data_folder, "documents")
    labels = training_labels(read_input(spark, data_folder, "labels"), "toxic")
    model = toxicity.fit_toxicity_model(documents, labels)
    scores = materialize(toxicity.score_toxicity(documents, model))
    flagged = toxicity.flag_toxic(scores, toxicity.calibrate_thresholds(scores, labels))
    return flagged.select(
        *_prediction_columns(toxicity.DEFAULT_THRESHOLD), "threshold", "flagged"
    )


def simhash_groups(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_input(spark, data_folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate the probability that each document is of good quality."""
    statistics = quality.document_statistics(
        read_input(spark, data_folder, "documents")
    )
    labels = training_labels(read_input(spark, data_folder, "labels"), "quality")
    scores = quality.score_quality(
        statistics, quality.fit_quality_model(statistics, labels)
    )
    return scores.select(*_prediction_columns(MIN_QUALITY_SCORE))


def nearest_vectors(spark: SparkSession, data_folder: str) -> DataFrame:
    """Search all vectors for the top five by inner product, using every 50th id as a query."""
    embeddings = read_input(spark, data_folder, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return impact_search.top_inner_products(embeddings, queries)


def token_counts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length."""
    documents = read_input(spark, data_folder, "documents")
    counts = count_tokens(documents, Tokenizer.load(TOKENIZER_FILE))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def encoding_digests(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    documents = read_input(spark, data_folder, "documents")
    encoded = encoding.encode_documents(
        documents, Tokenizer.load(TOKENIZER_FILE), round_trip=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the words each document repeats from earlier ones, and hash the remaining text."""
    deduplicated = substrings.cut_repeated_spans(
        read_input(spark, data_folder, "documents")
    )
    normalized_text = regexp_replace(
        coalesce("text", lit("")), r"\s(?:\s+|(?<! ))", " "
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized_text), 256).alias("kept_sha256"),
    )


def embedding_groups(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each vector's near-duplicate count and group. A group's smallest id is marked `kept`."""
    groups = embedding_dedup.near_duplicate_vectors(
        read_input(spark, data_folder, "embeddings")
    )
    return groups.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
