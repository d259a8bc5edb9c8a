import random
import re

import numpy as np
import pytest

from tests.llm.corpus import edge_case_rows, documents, generate_text
from tests.support import assert_same_rows, to_tuples
from tillstone.llm import substrings


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_span_removal(rows, window):
    def enumerate_ngrams(words):
        return enumerate(
            " ".join(words[i : i + window]) for i in range(len(words) - window + 1)
        )

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for _, ngram in enumerate_ngrams(split_words(text)):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        removed = np.zeros(len(words), bool)
        for start, ngram in enumerate_ngrams(words):
            if doc_id is not None and first_doc_ids[ngram] < doc_id:
                removed[start : start + window] = True
        remaining_words = [
            word for word, is_removed in zip(words, removed) if not is_removed
        ]
        yield doc_id, len(words), int(removed.sum()), remaining_words


def assert_removal_matches_reference(spark, rows, window):
    trimmed_df = substrings.cut_repeated_spans(documents(spark, rows), window)
    actual = [(*counts, split_words(text)) for *counts, text in to_tuples(trimmed_df)]
    assert_same_rows(actual, list(reference_span_removal(rows, window)))


def branching_graph_rows():
    """Generate texts from a three-word vocabulary, giving a graph with many branches and cycles."""
    rng = random.Random(1)
    return [(i, " ".join(rng.choices("abc", k=rng.randrange(40)))) for i in range(120)]


def test_removal_handles_shared_passages_duplicates_and_edge_cases(spark, as_if_large):
    rng = random.Random(0)
    passage = generate_text("passage", 300).split()
    rows = []
    for doc_id in rng.sample(range(-50, 500), 90):
        start = rng.randrange(200)
        length = rng.choice([49, 50, 51, 100])
        shared = rng.choice([" ", "\n", " \t"]).join(passage[start : start + length])
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 30)} {shared} {generate_text(-doc_id, rng.randrange(3))}",
            )
        )
    rows += [(600 + i, generate_text("copied", 120)) for i in range(60)]
    rows += [
        (700, "same " * 70),
        (701, "same " * 200),
        (702, f"{generate_text('own', 60)} " * 2),
    ]
    rows += [
        (2000, generate_text("long", 250_000)[500_000:]),
        (2001, generate_text("twice", 80)),
    ]
    assert_removal_matches_reference(spark, rows + edge_case_rows(), 50)


@pytest.mark.parametrize("window", [1, 7])
def test_removal_handles_graph_with_branches_and_cycles(spark, window):
    assert_removal_matches_reference(spark, branching_graph_rows(), window)


def test_non_branching_path_yields_single_span_with_source(spark):
    passage = generate_text("passage", 400)
    rows = [(1, f"x y z {passage} end"), (2, f"p {passage}"), (3, f"{passage} q")]
    spans = substrings.find_repeated_spans(documents(spark, rows))
    assert_same_rows(spans, [(2, 1, 401, 1, 3), (3, 0, 400, 1, 3)])


def test_near_duplicates_yield_few_spans_covering_all_repeated_windows(spark):
    words = generate_text("original", 200).split()
    window = 50
    rows = [
        (i, " ".join([*words[:i], f"edit{i}", *words[i + 1 :]]))
        for i in range(len(words))
    ]
    texts = {doc_id: text.split() for doc_id, text in rows}
    spans = to_tuples(substrings.find_repeated_spans(documents(spark, rows), window))
    assert len(spans) <= 4 * len(rows) * len(words) // window

    covered = {doc_id: set() for doc_id in texts}
    for doc_id, start, stop, source_id, source_start in spans:
        assert source_id < doc_id
        assert (
            texts[doc_id][start:stop] == texts[source_id][source_start:][: stop - start]
        )
        covered[doc_id].update(range(start, stop))
    expected = {
        doc_id: n_removed
        for doc_id, _, n_removed, _ in reference_span_removal(rows, window)
    }
    assert {doc_id: len(positions) for doc_id, positions in covered.items()} == expected


def test_span_reads_are_bounded_for_near_duplicates_and_periodic_texts(
    spark, monkeypatch
):
    words = generate_text("original", 200).split()
    spans_read = spark.sparkContext.accumulator(0)
    rows = [
        (i, " ".join([*words[:i], f"edit{i}", *words[i + 1 :]]))
        for i in range(len(words))
    ]
    rows += [
        (1000 + i, "to and fro " * (40 + i % 25) + "to " * (i % 2)) for i in range(50)
    ]
    original_read_paths = substrings._read_paths

    def read_paths_spy(*args, window):
        columns = original_read_paths(*args, window=window)
        spans_read.add(len(columns[0]))
        return columns

    monkeypatch.setattr(substrings, "_read_paths", read_paths_spy)
    assert_removal_matches_reference(spark, rows, 50)
    assert 0 < spans_read.value <= 5 * len(rows)


def test_hash_collisions_do_not_remove_distinct_spans(spark, monkeypatch):
    monkeypatch.setattr(substrings, "xxh3_64_intdigest", len)
    rows = [(1, "a bb ccc dddd"), (2, "w xx yyy zzzz"), (3, "w xx yyy zzzz")]
    assert_removal_matches_reference(spark, rows, 3)


def test_removal_preserves_other_columns_and_remaining_whitespace(spark):
    docs = documents(
        spark, [(1, "a b c"), (2, "Title\n\na  b\tc\nrest\n"), (3, None), (4, " x ")]
    )
    trimmed_df = substrings.remove_repeated_spans(docs, 3)
    assert trimmed_df.columns == docs.columns
    expected = [(1, "a b c"), (2, "Title\n\nrest\n"), (3, None), (4, " x ")]
    assert_same_rows(to_tuples(trimmed_df, "doc_id", "text"), expected)
