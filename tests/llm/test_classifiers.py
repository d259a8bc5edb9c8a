"""Classifier tests. The labelled texts are synthetic, with nonsense words in place of insults."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpus import edge_case_rows, documents, generate_text
from tests.support import assert_same_rows, to_tuples
from tillstone.llm import quality, queries, text_cnn, toxicity
from tillstone.llm.labels import training_labels
from tillstone.sources.tables import create_literal_df, read_input

INSULTS = "grxblat", "zzyfnork", "quorbwit"


def make_labels(spark, labels):
    return create_literal_df(spark, labels, "doc_id long, label int")


def make_toxic_text(text, seed):
    words, rng = text.split(), random.Random(seed)
    words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_junk_text(text, seed):
    words = text.split()
    return ["!! ".join(words).upper(), " | ".join(words), f"{words[0]} " * len(words)][
        seed % 3
    ]


def test_training_excludes_held_out_conflicting_and_null_labels(spark):
    held_out, *_, a, b, c, d = sorted(
        range(40), key=lambda i: zlib.crc32(b"%d" % i) % 5
    )
    labels = [
        (a, 1),
        (a, 1),
        (b, 0),
        (b, 1),
        (c, None),
        (d, 0),
        (None, 1),
        (held_out, 1),
    ]
    assert_same_rows(
        training_labels(make_labels(spark, labels), "label"), [(a, 1), (d, 0)]
    )


def test_discriminant_score_matches_gaussian_posterior():
    rng = np.random.default_rng(0)
    classes = [
        rng.normal(c, 1 + c, (40 + 30 * c, 3)) @ rng.random((3, 3)) for c in (0, 1)
    ]
    augmented = [np.column_stack([rows, np.ones(len(rows))]) for rows in classes]
    model = quality.model_from_moments(
        np.array([rows.T @ rows for rows in augmented]), 0, 0
    )

    def weighted_density(x, rows):
        covariance = np.cov(rows.T, bias=True)
        offset = x - rows.mean(axis=0)
        density = np.exp(-offset @ np.linalg.solve(covariance, offset) / 2)
        return (len(rows) + 1) * density / np.sqrt(np.linalg.det(covariance))

    for x in np.vstack(classes):
        neg_density, pos_density = (weighted_density(x, rows) for rows in classes)
        assert model.score(x) == pytest.approx(
            pos_density / (neg_density + pos_density)
        )


def test_quality_filter_drops_junk_and_blank_texts_and_preserves_other_rows(spark):
    texts = {i: generate_text(i, 40 + i) for i in range(200)}
    rows = [
        (i, text if i % 4 else make_junk_text(text, i)) for i, text in texts.items()
    ]
    docs = documents(spark, rows + edge_case_rows())
    statistics = quality.document_statistics(docs)
    labels = make_labels(spark, [(i, int(i % 4 > 0)) for i in [*range(60, 140), 1001]])
    model = quality.fit_quality_model(statistics, labels)

    scores = to_tuples(quality.score_quality(statistics, model))
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert [dict(scores)[blank_id] for blank_id in (1000, 1001, 1002)] == [0, 0, 0]
    filtered_df = quality.filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        to_tuples(filtered_df, "doc_id"), [(i,) for i, score in scores if score >= 0.3]
    )
    assert {i for i in texts if dict(scores)[i] >= 0.3} == {i for i in texts if i % 4}


def test_text_statistics_do_not_truncate_long_text():
    compute_stats = quality.TextStatistics()
    text = generate_text(0, 100_000)
    symbols_index = quality.STATISTICS.index("other symbols")
    assert (
        compute_stats(text)[symbols_index]
        == 0
        < compute_stats(text + " $")[symbols_index]
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    slots = np.arange(15).reshape(5, 3)
    filter_mask = text_cnn._filter_mask()
    shapes = (15, 4), filter_mask.shape, len(filter_mask), len(filter_mask), 1
    model = text_cnn.TextCnn(*(rng.normal(0, 0.3, shape) for shape in shapes))
    model.filters[~filter_mask] = 0
    row_indices, row_grads, dense_grads = model.gradients(slots, 1, np.zeros((15, 4)))
    embedding_grads = np.zeros((15, 4))
    np.add.at(embedding_grads, row_indices, row_grads)
    for params, gradient in zip(model, [embedding_grads, *dense_grads]):
        perturbation = 1e-7 * rng.normal(size=params.shape) * (params != 0)
        loss_before = -np.log(model.probability(slots))
        params += perturbation
        loss_delta = -np.log(model.probability(slots)) - loss_before
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_detects_toxicity_regardless_of_position_and_text_length(spark):
    rows = [
        (
            i,
            generate_text(i, 80) if i % 5 else make_toxic_text(generate_text(i, 80), i),
            "xx",
        )
        for i in range(700)
    ]
    long_toxic_text = f"{generate_text('long', 250_000)} ({INSULTS[0].upper()}!)"
    docs = documents(spark, [*rows, (900, long_toxic_text), *edge_case_rows()])
    labels = make_labels(
        spark, [(i, int(i % 5 == 0)) for i in [*range(500), 1000, 1001, 1101]]
    )
    model = toxicity.fit_toxicity_model(docs, labels, sample_rows=300, steps=150)
    scores = to_tuples(toxicity.score_toxicity(docs, model), "doc_id", "score")
    assert len(scores) == docs.count() and dict(scores)[1000] == dict(scores)[1001] == 0
    assert {i for i, score in scores if score >= 0.5} == {900, *range(0, 700, 5)}


def test_calibrates_threshold_per_language_with_enough_labels(spark):
    cases = {
        "low": (0.1, 0.305),
        "high": (0.705, 0.9),
        "clear": (0.1, 0.9),
        None: (0.1, 0.305),
    }
    rows = [
        (lang, pair[label], label) for lang, pair in cases.items() for label in (0, 1)
    ]
    rows = list(enumerate(rows * 5 + [("rare", 0.1, 0), ("rare", 0.305, 1)]))
    schema = "doc_id long, lang string, score double"
    scores = create_literal_df(spark, [(i, *row[:2]) for i, row in rows], schema)
    labels = make_labels(spark, [(i, row[2]) for i, row in rows])
    flagged_df = toxicity.flag_toxic(
        scores, toxicity.calibrate_thresholds(scores, labels)
    )
    thresholds = {"low": 0.3, "high": 0.71, "clear": 0.5, "rare": 0.5, None: 0.5}
    assert dict(to_tuples(flagged_df, "lang", "threshold")) == thresholds
    expected_flagged = {("low", 0.305), ("high", 0.9), ("clear", 0.9)}
    assert (
        set(to_tuples(flagged_df.filter("flagged"), "lang", "score"))
        == expected_flagged
    )


def test_without_labels_nothing_is_flagged_or_rejected(spark):
    docs = documents(spark, [(1, generate_text(1, 50))])
    labels = make_labels(spark, [])
    statistics = quality.document_statistics(docs)
    quality_df = quality.score_quality(
        statistics, quality.fit_quality_model(statistics, labels)
    )
    toxicity_df = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, labels)
    )
    assert (
        quality_df.first().score == pytest.approx(0.5)
        and toxicity_df.first().score < 0.1
    )


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.94),
    ],
)
def test_held_out_accuracy(spark, sample_data, query, label, least):
    scores = query(spark, sample_data)
    assert scores.count() == read_input(spark, sample_data, "documents").count()
    held_out_df = scores.filter("held_out").join(
        read_input(spark, sample_data, "labels"), "doc_id"
    )
    is_correct = (col("predicted") == col(label)).cast("double")
    accuracy = dict(held_out_df.rollup(label).agg(avg(is_correct)).collect())
    assert accuracy[None] >= least and min(accuracy.values()) >= 0.6
