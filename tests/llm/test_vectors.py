import numpy as np
import pytest

from tests.llm.corpus import embeddings, brute_force_component_ids, invalid_vectors
from tests.support import assert_same_rows, to_tuples
from tillstone.llm.embedding_dedup import near_duplicate_vectors
from tillstone.llm.impact_search import ImpactIndex, top_inner_products
from tillstone.llm.multi_index import MultiIndex


def normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def reference_top_k(ids, matrix, query, query_id, k):
    scored = [
        (-int(score), int(i)) for i, score in zip(ids, matrix @ query) if i != query_id
    ]
    return [(i, -neg_score) for neg_score, i in sorted(scored)[:k]]


@pytest.mark.parametrize("spread", [0, 1, 3, 100, 10**8])
def test_impact_index_is_exact_with_ties_negatives_and_large_values(spread):
    rng = np.random.default_rng(spread)
    for n_vectors, n_dims in [(1, 1), (4, 3), (300, 2), (700, 24)]:
        ids = rng.permutation(n_vectors)
        matrix = rng.integers(-spread, spread + 1, (n_vectors, n_dims))
        results = ImpactIndex(ids, matrix).search(matrix[:40], ids[:40], 5)
        top_k = {
            result.query_id: list(zip(result.ids, result.scores)) for result in results
        }
        assert top_k == {
            i: reference_top_k(ids, matrix, row, i, 5)
            for i, row in zip(ids[:40], matrix)
        }


def test_search_terminates_early_without_reading_all_postings():
    matrix = np.floor(
        256 * normalize(np.random.default_rng(0).normal(size=(8000, 64)))
    ).astype(int)
    index = ImpactIndex(np.arange(8000), matrix)
    postings_read = [
        result.postings_read for result in index.search(matrix[:20], np.arange(20), 5)
    ]
    assert np.mean(postings_read) < 0.65 * np.count_nonzero(matrix)


def test_top_inner_products_across_tiles_with_duplicates_and_edge_cases(
    spark, as_if_large
):
    vectors = np.random.default_rng(0).normal(size=(300, 6)).astype(np.float32)
    vectors[100:200], vectors[7], vectors[8, 4:] = vectors[0], 0, 0
    rows = [
        (i, vector[: 4 if i == 8 else 6].tolist()) for i, vector in enumerate(vectors)
    ]
    edge_cases = [rows[3], (None, rows[0][1]), (400, [3e38] * 6), *invalid_vectors(500)]
    df = embeddings(spark, rows + edge_cases)
    result_df = top_inner_products(
        df, df.filter("vec_id % 4 != 1"), tile_shape=(64, 64)
    )
    matrix = np.floor(256 * vectors.astype(float)).astype(int)
    expected = [
        (query_id, rank, *hit)
        for query_id in range(300)
        if query_id % 4 != 1
        for rank, hit in enumerate(
            reference_top_k(range(300), matrix, matrix[query_id], query_id, 5), 1
        )
    ]
    assert_same_rows(result_df, expected)


def test_returns_all_candidates_when_fewer_than_k(spark):
    df = embeddings(spark, [(0, [1.0]), (1, [-0.001]), (2, [])])
    result_df = top_inner_products(df, df.filter("vec_id = 0"))
    assert_same_rows(result_df, [(0, 1, 2, 0), (0, 2, 1, -256)])


def test_nearest_cells_are_sorted_by_distance():
    rng = np.random.default_rng(0)
    points = normalize(rng.normal(size=(200, 9)))
    index = MultiIndex.fit(points, 6, rng)
    centroids = np.array(
        [np.concatenate([a, b]) for a in index.first for b in index.second]
    )
    by_distance = np.linalg.norm(points[:, None] - centroids, axis=2).argsort(axis=1)
    for depth in (1, 4, 36):
        assert (index.nearest_cells(points, depth) == by_distance[:, :depth]).all()


def reference_adjacency(matrix):
    unit_vectors = normalize(matrix.astype(float))
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(matrix), dtype=bool)


def test_dense_clusters_and_edge_cases_match_brute_force(spark, as_if_large):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(200, 32))
    cluster = centroids[0] + rng.normal(0, 0.05, (250, 32))
    scaled = centroids[1:40] * 7
    matrix = np.vstack(
        [centroids, cluster, scaled, np.tile(centroids[1], (150, 1))]
    ).astype(np.float32)
    ids = [*rng.permutation(len(matrix) - 2).tolist(), None, 0]
    singletons = [
        *invalid_vectors(900),
        (910, []),
        (911, [0.0] * 32),
        (912, [-0.0] * 32),
    ]
    df = embeddings(spark, [*zip(ids, matrix.tolist()), *singletons])
    adjacency = reference_adjacency(matrix)
    expected = [
        *zip(
            ids,
            adjacency.sum(axis=1).tolist(),
            brute_force_component_ids(ids, adjacency),
        )
    ]
    result_df = near_duplicate_vectors(df, tile_shape=(64, 200))
    assert_same_rows(result_df, expected + [(i, 0, i) for i, _ in singletons])


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    anchors, orthogonal = normalize(rng.normal(size=(2, 3000, 64)))
    orthogonal = normalize(
        orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    )
    cosines = np.where(np.arange(3000) % 3, 0.9001, 0.8999)[:, None]
    matrix = np.vstack(
        [anchors, cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    df = embeddings(spark, enumerate(matrix.tolist()))
    result_df = near_duplicate_vectors(df, sample_values=2**17)
    n_links = np.array([n for _, n, _ in sorted(to_tuples(result_df))])
    expected_links = reference_adjacency(matrix.astype(np.float32)).sum(axis=1)
    assert (n_links <= expected_links).all()
    assert n_links.sum() >= 0.96 * expected_links.sum() > 0


def test_high_dimensional_recall_when_input_far_exceeds_codebook_sample(spark):
    anchors, orthogonal = normalize(
        np.random.default_rng(2).normal(size=(2, 10_000, 768))
    )
    orthogonal = normalize(
        orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    )
    matrix = np.vstack(
        [anchors, 0.9001 * anchors + np.sqrt(1 - 0.9001**2) * orthogonal]
    )
    result_df = near_duplicate_vectors(embeddings(spark, enumerate(matrix.tolist())))
    ids, n_links, components = np.array(sorted(to_tuples(result_df))).T
    assert ids.tolist() == list(range(20_000))
    # High-dimensional random vectors are nearly orthogonal, so each row has exactly one true match.
    assert n_links.max() == 1
    assert (components == np.where(n_links, ids % 10_000, ids)).all()
    assert n_links.mean() >= 0.97


def test_handles_one_dimensional_and_variable_length_vectors(spark):
    df = embeddings(spark, [(1, [2.0]), (2, [3e38]), (3, [-1.0])])
    assert_same_rows(near_duplicate_vectors(df), [(1, 1, 1), (2, 1, 1), (3, 0, 3)])
    df = embeddings(spark, [(1, [2.0]), (2, [1.0, 0.1, 0.0]), (3, [0.0, 1.0])])
    assert_same_rows(near_duplicate_vectors(df), [(1, 1, 1), (2, 1, 1), (3, 0, 3)])
