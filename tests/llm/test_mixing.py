import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import edge_case_rows, documents
from tests.support import assert_same_rows, session_settings, to_tuples
from tillstone.llm import mixing, queries


def make_document(doc_id, n_words, source):
    return doc_id, "w " * n_words, "en", source


def assert_near_targets(plan):
    by_source = defaultdict(list)
    for row in plan.collect():
        assert 0 <= row.copies <= 3 and row.taken == row.copies * row["size"]
        by_source[row.source].append(row)
    for rows in by_source.values():
        sizes = [row["size"] for row in rows]
        assert {row.source_size for row in rows} == {sum(sizes)}
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(sizes) / 2 + 1e-6
        )
    return {source: rows[0].target for source, rows in by_source.items()}


def test_pivotal_rounding_preserves_total_and_is_unbiased():
    sizes = [10, 1, 7, 0, 30, 4]
    masses = [3, 0.9, 3.5, 0, 6, 4]
    rng = np.random.default_rng(0)
    outcomes = []
    for _ in range(20_000):
        rounded, pivot_index = mixing.pivotal_round(sizes, masses, rng.random(6))
        assert sum(rounded) == pytest.approx(sum(masses))
        assert all(rounded[i] in (0, sizes[i]) for i in range(6) if i != pivot_index)
        outcomes.append(rounded)
    assert np.mean(outcomes, axis=0) == pytest.approx(masses, abs=0.15)


def test_redistributes_excess_budget_from_capped_sources(spark):
    # Weights 1, 2, 3, 1 over 1000 words. "a" is capped at 30; its excess pushes "é" past its 450 cap.
    rows = [
        make_document(1, 500, "Z"),
        make_document(2, 10, "a"),
        make_document(3, 150, "é"),
        make_document(4, 340, None),
    ]
    targets = assert_near_targets(mixing.plan_mix(documents(spark, rows), (1, 2, 3)))
    assert targets == pytest.approx({"Z": 260, "a": 30, "é": 450, None: 260})


def test_multilevel_tree_plan_is_independent_of_partitioning(spark, as_if_large):
    rng = random.Random(0)
    rows = [
        make_document(i, rng.randrange(30), "hot" if i % 4 else f"s{i % 28}")
        for i in range(6000)
    ]
    plan = mixing.plan_mix(documents(spark, rows + edge_case_rows()), (1, 2, 3))
    assert_near_targets(plan)
    assert plan.count() == len(rows + edge_case_rows())
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_plan = mixing.plan_mix(
            documents(spark, edge_case_rows() + rows[::-1]), (1, 2, 3)
        )
    assert_same_rows(repartitioned_plan, plan)


def test_mix_meets_targets_and_matches_plan_with_many_duplicate_rows(spark):
    rows = [make_document(1, 3, "a")] * 2500 + [
        make_document(i, 5, "b") for i in range(2, 500)
    ]
    docs = documents(
        spark, [*rows, make_document(0, 9, "unnamed"), (None, None, None, "a")]
    )
    weights = {"a": 1, "b": 1}
    plan = mixing.plan_mix(docs, weights)
    mixed_df = mixing.mix_documents(docs, weights)
    assert assert_near_targets(plan) == {"a": 4999.5, "b": 4999.5, "unnamed": 0}
    assert mixed_df.columns == docs.columns
    expected = Counter(
        doc_id for doc_id, n in to_tuples(plan, "doc_id", "copies") for _ in range(n)
    )
    assert Counter(doc_id for (doc_id,) in to_tuples(mixed_df, "doc_id")) == expected


def test_source_mix_targets_sum_to_total_word_count(spark, sample_data):
    plan = queries.source_mix(spark, sample_data)
    total_words = sum(size for (size,) in to_tuples(plan, "size"))
    assert sum(assert_near_targets(plan).values()) == pytest.approx(total_words)
