"""Score documents for toxicity, and flag them using thresholds calibrated per language.

Scores come from the `text_cnn` model and depend only on the text. The model is trained on a bounded
sample and then applied to each full text. Score distributions differ for languages with few
training examples, so each language's threshold is calibrated on all of its labelled documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    min_by,
    octet_length,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillstone.llm.frames import bounded_sample, text_or_empty, uniform
from tillstone.llm.tasks import Columns, flat_map
from tillstone.llm.text_cnn import TextCnn, WordHasher, train
from tillstone.operators.joins import lookup_join
from tillstone.sources.scratch import materialize, materialize_with_metrics
from tillstone.sources.tables import create_literal_df

DEFAULT_THRESHOLD = 0.5

_THRESHOLD_STEPS = 100
_TOXIC_SHARE_OF_SAMPLE = 0.25


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 12_000,
    sample_bytes: int = 32 << 20,
    steps: int = 400,
) -> TextCnn:
    """Train for `steps` batches on documents that have a `label` in `labels` (1 means toxic).

    The sample is limited to `sample_rows` full texts and `sample_bytes` in total, with a quarter of
    the rows reserved for toxic examples. Rows are deduplicated, and texts that are null or have no
    words are skipped. Without toxic examples, the model flags nothing.
    """
    key = xxhash64("doc_id", "text").alias("key")
    sizes_df = documents.select("doc_id", key, octet_length("text").alias("bytes"))
    labelled_df, label_counts = materialize_with_metrics(
        sizes_df.filter(col("bytes").between(1, sample_bytes))
        .distinct()
        .join(labels, "doc_id"),
        **{str(label): count_if(col("label") == label) for label in (0, 1)},
    )
    toxic_rows = int(sample_rows * _TOXIC_SHARE_OF_SAMPLE)
    candidates = [
        row
        for label, max_rows in enumerate([sample_rows - toxic_rows, toxic_rows])
        for row in bounded_sample(
            labelled_df.filter(col("label") == label),
            uniform("key"),
            label_counts[str(label)],
            max_rows,
        ).collect()
    ]
    label_by_key = {}
    for row in sorted(candidates, key=lambda row: row["key"]):
        if row["bytes"] <= sample_bytes:
            sample_bytes -= row["bytes"]
            label_by_key[row["key"]] = row["label"]

    keys_df = broadcast(
        create_literal_df(documents.sparkSession, zip(label_by_key), "key long")
    )
    texts = (
        documents.select(key, "text")
        .join(keys_df, "key", "left_semi")
        .distinct()
        .toArrow()
    )
    texts, hasher = texts.sort_by("key"), WordHasher()
    hashed = zip(
        texts["key"].to_pylist(), (hasher(text.as_py()) for text in texts["text"])
    )
    examples = {key: slots for key, slots in hashed if len(slots)}
    return train(
        list(examples.values()),
        np.array([label_by_key[key] for key in examples]),
        steps,
    )


def score_toxicity(documents: DataFrame, model: TextCnn) -> DataFrame:
    """Return `doc_id`, `lang` and a `score` in [0, 1] per row. Null and wordless texts score 0."""
    hasher = WordHasher()

    def score_text(text: str) -> Columns:
        return [[model.probability(hasher(text))]]

    return flat_map(
        documents, score_text, [text_or_empty()], "score double", ["doc_id", "lang"]
    )


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, min_examples: int = 5
) -> DataFrame:
    """Return the `threshold` per `lang` that minimizes errors on its labelled `scores`.

    Thresholds are multiples of 0.01, and ties go to the one closest to the default. Null languages
    and languages with fewer than `min_examples` of either class are omitted.
    """
    is_toxic = col("label") == 1
    step = col("step")
    count = col("count")
    histogram_df = (
        lookup_join(
            scores.filter(col("lang").isNotNull()),
            materialize(labels),
            ["doc_id"],
            "inner",
        )
        .groupBy("lang", "label", floor(col("score") * _THRESHOLD_STEPS).alias("bin"))
        .count()
    )
    candidates_df = (
        histogram_df.withColumn(
            "step", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", (step / _THRESHOLD_STEPS).alias("threshold"))
        .agg(
            F.sum(when((col("bin") >= step) != is_toxic, count).otherwise(0)).alias(
                "errors"
            ),
            least(
                *(
                    F.sum(in_class.cast("int") * count)
                    for in_class in (is_toxic, ~is_toxic)
                )
            ).alias("rarer"),
        )
        .filter(col("rarer") >= min_examples)
    )
    sort_key = struct(
        "errors", F.abs(col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    return candidates_df.groupBy("lang").agg(
        min_by("threshold", sort_key).alias("threshold")
    )


def flag_toxic(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the per-language `threshold`, falling back to the default, and a `flagged` column."""
    return (
        lookup_join(scores, materialize(thresholds), ["lang"])
        .fillna({"threshold": DEFAULT_THRESHOLD})
        .withColumn("flagged", col("score") >= col("threshold"))
    )
