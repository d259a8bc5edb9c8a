import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    edge_case_rows,
    documents,
    generate_text,
    brute_force_component_ids,
)
from tests.support import assert_same_rows, to_tuples
from tillstone.llm import queries, simhash
from tillstone.sources.tables import create_literal_df, read_input


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64(" ".join(s), 42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(rows, max_distance=3):
    ids = [row[0] for row in rows]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    return list(zip(ids, fingerprints, brute_force_component_ids(ids, adjacency)))


def near_duplicate_rows():
    rng, texts = random.Random(0), []
    for cluster in range(6):
        words = generate_text(cluster, 400).split()
        for _ in range(150 if cluster == 0 else 12):
            edited = words.copy()
            for _ in range(rng.randrange(4)):
                edited[rng.randrange(400)] = f"edit{rng.random()}"
            texts.append(" ".join(edited))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("max_distance", [3, 4])
def test_groups_match_brute_force_when_skewed_anchors_are_split(
    spark, as_if_large, max_distance
):
    rows = near_duplicate_rows() + edge_case_rows()
    groups_df = simhash.near_duplicate_groups(
        documents(spark, rows), max_distance=max_distance, tile_shape=(16, 16)
    )
    unsigned = [
        (doc_id, value % 2**64, group) for doc_id, value, group in to_tuples(groups_df)
    ]
    assert_same_rows(unsigned, reference_groups(rows, max_distance))


def test_fingerprints_within_hamming_distance_three_share_an_anchor(spark):
    base = 0x5DEECE66D1234567
    masks = {
        (1 << a) ^ (1 << b) ^ (1 << c)
        for a in range(65)
        for b in range(a)
        for c in range(b)
    }
    neighbours = np.array([(base ^ mask) % 2**64 for mask in masks], np.uint64).view(
        np.int64
    )
    index_df = simhash._explode_anchors(
        create_literal_df(spark, [(base,)], "node long"), 1
    )
    probe_df = simhash._explode_anchors(
        create_literal_df(spark, zip(neighbours.tolist()), "node long"), 2
    )
    assert index_df.count() == 2
    assert probe_df.join(index_df, "cell", "left_semi").select(
        "node"
    ).distinct().count() == len(neighbours)
    assert probe_df.groupBy("node").count().filter("count > 32").isEmpty()


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    a, b, c = (generate_text(seed, 60) for seed in "abc")
    rows = [
        (5, a),
        (2, a.upper()),
        (None, a),
        (7, b),
        (7, b),
        (None, c),
        (9, None),
        (8, ""),
    ]
    docs = documents(spark, rows)
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        to_tuples(deduped_df, "doc_id", "text"),
        [(2, a.upper()), (7, b), (None, c), (8, "")],
    )


def test_simhash_groups_query_matches_brute_force(spark, sample_data):
    rows = to_tuples(read_input(spark, sample_data, "documents"), "doc_id", "text")
    expected = [
        (doc_id, f"{value:016x}", group)
        for doc_id, value, group in reference_groups(rows)
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_data), expected)
