"""Detect near-duplicate documents with SimHash, generating candidates with an anchor-point join.

The anchor-point join follows Afrati, Das Sarma, Rajaraman, Rule, Salihoglu and Ullman (2014).
Every bit string lies within the covering radius of some anchor, and is indexed under it. Any string
within a distance threshold of it then lies within radius plus threshold of that anchor. So each
string probes all anchors within that distance, and is compared with the strings indexed there.

Any covering code over all 64 bits would replicate a fingerprint to thousands of anchors. But
fingerprints that differ in at most d bits differ in at most d // 2 bits of one half. Each half is
therefore covered separately: the anchors are the 2^26 codewords of the perfect Hamming code on 31
of its bits, with covering radius 1. For d = 3 a fingerprint probes at most 32 anchors, with no
false negatives.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial, reduce
from operator import add, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    inline,
    isnull,
    lit,
    min_by,
    shiftrightunsigned,
    struct,
)
from xxhash import xxh64_intdigest

from tillstone.llm.frames import document_key, deduplicate_by_key, stored
from tillstone.llm.groups import spanning_links, with_components
from tillstone.llm.tasks import Columns, flat_map
from tillstone.llm.tiles import compare_in_tiles
from tillstone.llm.words import text_bytes, word_blocks
from tillstone.operators.joins import lookup_join
from tillstone.sources.scratch import materialize

_HASH_SEED = 42
_CHECK_BITS = 5
_CODE_BITS = 31
_COVERING_RADIUS = 1
_HALF_SHIFTS = (0, 32)
_TILE_SHAPE = (256, 256)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_shape: tuple[int, int] = _TILE_SHAPE,
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id`.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and
    `component_id` is the smallest id in the connected component. Null and blank texts have
    fingerprint zero, which matches like any other. Duplicate rows are preserved. Rows with a null
    id are matched too, and a component with only null ids has a null `component_id`.
    """
    grouped = _assign_components(documents, shingle_words, max_distance, tile_shape)
    return grouped.select(
        "key.doc_id", col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the row with the smallest id in each of the `near_duplicate_groups`, unchanged."""
    null_ids_last = struct(isnull("key.doc_id"), "key")
    keys_to_keep = materialize(
        _assign_components(documents, shingle_words, max_distance, _TILE_SHAPE)
        .groupBy("group")
        .agg(min_by("key", null_ids_last).alias("key"))
        .select("key")
    )
    return (
        deduplicate_by_key(documents, document_key())
        .join(keys_to_keep, "key", "left_semi")
        .select("row.*")
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the bitwise majority of the shingle hashes as a signed integer. Ties give a 0 bit.

    ASCII letters are lowercased. A text shorter than a shingle is treated as one shingle.
    """
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for block in word_blocks(text.lower()):
        words = words[max(len(words) - shingle_words + 1, 0) :] + block
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
        bit_counts += _bit_counts(shingles)
        n_shingles += len(shingles)
    if words and not n_shingles:
        bit_counts = _bit_counts([b" ".join(words)])
        n_shingles = 1
    return int(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").view("<i8")[0]
    )


def _bit_counts(shingles: list[bytes]) -> np.ndarray:
    hashes = map(xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED))
    hash_bytes = np.fromiter(hashes, "<u8", len(shingles)).view(np.uint8)
    return (
        np.unpackbits(hash_bytes, bitorder="little")
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.int32)
    )


@stored
def _assign_components(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    tile_shape: tuple[int, int],
) -> DataFrame:
    def fingerprint(text: bytes) -> Columns:
        return [[simhash(text, shingle_words)]]

    fingerprints = materialize(
        flat_map(
            documents,
            fingerprint,
            [text_bytes()],
            "node long",
            [document_key().alias("key")],
        )
    )
    # Deduplicate fingerprints so that each is one graph node, however many documents share it.
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("key.doc_id").alias("first_id"))
    )
    indexed = _explode_anchors(nodes, _COVERING_RADIUS)
    probes = _explode_anchors(
        nodes, _COVERING_RADIUS + max_distance // len(_HALF_SHIFTS)
    )
    # Prune probes: most hit an empty cell, and only the lower fingerprint of a pair needs to probe.
    cell_max = materialize(indexed.groupBy("cell").agg(F.max("node").alias("highest")))
    candidates = (
        lookup_join(probes, cell_max, ["cell"], "inner")
        .filter("node < highest")
        .drop("highest")
    )
    find_edges = partial(_link, max_distance=max_distance)
    edges = compare_in_tiles(
        indexed, materialize(candidates), find_edges, "a long, b long", tile_shape
    )
    components = materialize(
        with_components(nodes, materialize(edges)).drop("first_id")
    )
    return lookup_join(fingerprints, components, ["node"])


def _explode_anchors(nodes: DataFrame, radius: int) -> DataFrame:
    """Pair each fingerprint (`node`) with every anchor (`cell`) within `radius` of either half."""
    flip_masks = lit(_flips_by_syndrome(radius)).cast("array<array<long>>")
    halves = [
        struct(
            lit(shift << 32).cast("long").alias("half"),
            shiftrightunsigned("node", shift)
            .bitwiseAND((1 << _CODE_BITS) - 1)
            .alias("word"),
        )
        for shift in _HALF_SHIFTS
    ]
    word = col("word")
    return (
        nodes.select("node", inline(array(*halves)))
        .withColumn("flip", explode(flip_masks[_syndrome(word)]))
        .select("node", (col("half") + word.bitwiseXOR(col("flip"))).alias("cell"))
    )


def _syndrome(word: Column) -> Column:
    """Return the XOR of the 1-based positions of a word's set bits, which is zero for anchors."""

    def parity(bit: int) -> Column:
        parity_mask = sum(1 << pos for pos in range(_CODE_BITS) if (pos + 1) >> bit & 1)
        return bit_count(word.bitwiseAND(parity_mask)) % 2

    return reduce(add, (parity(bit) * (1 << bit) for bit in range(_CHECK_BITS)))


def _flips_by_syndrome(radius: int) -> list[list[int]]:
    """Return, per syndrome, the XOR masks of up to `radius` bits that map its words to anchors."""
    flip_masks: list[list[int]] = [[] for _ in range(1 << _CHECK_BITS)]
    for weight in range(radius + 1):
        for positions in itertools.combinations(range(1, _CODE_BITS + 1), weight):
            flip_masks[reduce(xor, positions, 0)].append(
                sum(1 << (p - 1) for p in positions)
            )
    return flip_masks


def _link(
    residents: pa.Table, visitors: pa.Table, max_distance: int
) -> Iterator[Columns]:
    indexed = residents["node"].to_numpy()
    probes = visitors["node"].to_numpy()
    distance = np.bitwise_count((indexed[:, None] ^ probes).view(np.uint64))
    i, j = np.nonzero((distance > 0) & (distance <= max_distance))
    if len(i):
        yield spanning_links(indexed[i], probes[j])
