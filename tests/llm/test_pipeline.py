"""End-to-end tests of the pipeline and named queries on synthetic documents with injected defects."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS,
    EMBEDDINGS,
    edge_case_rows,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, losing_shuffle_outputs, sql_table, to_tuples
from tillstone.catalog import equivalent_sql
from tillstone.llm import queries
from tillstone.llm.tokenizer import Tokenizer
from tillstone.sources.scratch import materialize
from tillstone.sources.tables import read_input

LABELS = pa.schema({"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()})
PASSAGE = generate_text("passage", 60)
CLEAN = {i: generate_text(i, 100 + i) for i in range(120)}
JUNK = {
    200 + i: "$$$ ".join(generate_text(-i, 100 + i).upper().split()) for i in range(30)
}
COPIES = {300: CLEAN[1], 301: CLEAN[119] + " ka", 302: CLEAN[2].replace(" ", "  ")}
SHARED_PASSAGE_DOCS = {
    400: f"{generate_text(400, 90)} {PASSAGE} end",
    401: f"start {PASSAGE} {generate_text(401, 90)}",
}


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("planted")
    rows = [
        (i, text, "xx", f"s{i % 3}")
        for i, text in (CLEAN | JUNK | COPIES | SHARED_PASSAGE_DOCS).items()
    ]
    docs = documents(spark, [*rows, rows[5], *edge_case_rows()])
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = [
        {"doc_id": i, "quality": int(i in CLEAN), "toxic": 0} for i in CLEAN | JUNK
    ]
    pq.write_table(pa.Table.from_pylist(labels, LABELS), data_dir / "labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty corpus")
    for name, schema in dict(
        documents=DOCUMENTS, embeddings=EMBEDDINGS, labels=LABELS
    ).items():
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_fixes_its_target_defect_and_preserves_clean_documents(
    spark, planted
):
    results = [read_input(spark, planted, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], planted)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    filtered, deduped, trimmed, mixed = (
        to_tuples(r, "doc_id", "text") for r in results[1:-1]
    )

    assert (CLEAN | COPIES | SHARED_PASSAGE_DOCS).items() <= set(
        filtered
    ) and not JUNK.keys() & dict(filtered).keys()
    assert set(filtered) - set(deduped) >= COPIES.items() and len(deduped) == len(
        set(deduped)
    )
    assert (CLEAN | SHARED_PASSAGE_DOCS).items() <= set(deduped)
    assert set(trimmed) - set(deduped) == {(401, f"start {generate_text(401, 90)}")}
    assert results[3].filter("n_chars != length(text)").isEmpty()
    # The very long text has a null source, and its word count pushes every named source to its cap.
    assert set(mixed) <= set(trimmed) and all(
        mixed.count(row) == 3 for row in CLEAN.items()
    )
    tokenizer = Tokenizer.load(queries.TOKENIZER_FILE)
    expected = [(doc_id, tokenizer.encode(text)) for doc_id, text in mixed]
    assert_same_rows(to_tuples(results[-1], "doc_id", "ids"), expected)

    with losing_shuffle_outputs(spark) as failed_fetches:
        for _ in range(5):
            assert_same_rows(corpus_pipeline.run(spark, planted), results[-1])
            if failed_fetches():
                break


@pytest.mark.parametrize("query", [queries.nearest_vectors, queries.repeated_passages])
def test_query_matches_equivalent_sql(spark, sample_data, query):
    actual = query(spark, sample_data).toArrow()
    expected = sql_table(sample_data, equivalent_sql(query))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.toxicity_scores,
        queries.simhash_groups,
        queries.quality_scores,
        queries.nearest_vectors,
        queries.token_counts,
        queries.encoding_digests,
        queries.repeated_passages,
        queries.embedding_groups,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
