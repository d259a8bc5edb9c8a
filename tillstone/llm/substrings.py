"""Find and remove passages duplicated from earlier documents, using De Bruijn graph compaction.

Each window of k words is an edge between its first and its last k - 1 words, so a document is a
walk through the De Bruijn graph, and a repeated passage is a path shared by several documents.

1. Equal windows have the same minimizer (Roberts et al., 2004). Only text segments whose minimizers
   occur in several documents can repeat, so only those are added to the graph, after
   deduplication. The `stretch` column holds the segment id.
2. Edges shared by several documents are joined to their predecessors. Where neither branches, the
   two belong to one path; the unmatched rows of the join are the paths' heads and tails.
3. Every walk that enters such a path follows it to its end, so the path has one source, its
   earliest walk. Among near-duplicates paths are only a few edges long, so consecutive paths with
   the same source are merged. Joining the remaining junctions back to their positions gives spans
   of any length without visiting their inner edges.
4. Edges are only 64-bit hashes and can collide, so each span's words are read again. A span counts
   as repeated only if its SHA-256 matches that of its source, the earliest occurrence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    collect_set,
    floor,
    inline,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from tillstone.llm.frames import document_key, packed, stored
from tillstone.llm.tasks import Columns, flat_map, map_values
from tillstone.llm.words import text_bytes, word_blocks
from tillstone.operators.joins import lookup_join
from tillstone.sources.scratch import materialize

Ranges = Sequence[Sequence[int]]

# Odd multipliers of the SplitMix64 generator.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)
_NO_EDGE = 0
_DIGEST_BYTES = 16
_RANGES_PER_ROW = 10_000


def find_repeated_spans(documents: DataFrame, window: int = 50) -> DataFrame:
    """Find spans of at least `window` words that also occur in a document with a smaller id.

    Returns `doc_id`, the zero-based word range [`start`, `stop`), and its first occurrence as
    `source_doc_id` and `source_start`. Spans may overlap; together they cover exactly the repeated
    windows. Spans of duplicate rows are returned once.
    """
    return _find_spans(documents, window).select(
        "key.doc_id", "start", "stop", "source_doc_id", "source_start"
    )


def cut_repeated_spans(documents: DataFrame, window: int = 50) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `n_removed`, and `text` with repeated spans removed.

    Spans are those of `find_repeated_spans` on the input; the output is not searched again. A null
    text stays null and has zero words. Rows with the same id are not deduplicated against each
    other, and rows with a null id are excluded from matching.
    """
    return _cut(documents.select("doc_id", "text"), window).select(
        "row.doc_id", "cut.*"
    )


def remove_repeated_spans(documents: DataFrame, window: int = 50) -> DataFrame:
    """Deduplicate `text` as in `cut_repeated_spans`, preserving all rows and columns."""
    updated_row = col("row").withField("text", col("cut.text"))
    return _cut(documents, window).select(updated_row.alias("row")).select("row.*")


def _cut(documents: DataFrame, window: int) -> DataFrame:
    ranges = materialize(
        _find_spans(documents, window).groupBy("key").agg(_collect_ranges())
    )
    cut = map_values(
        documents.sparkSession,
        _remove_word_ranges,
        "n_words long, n_removed long, text string",
        col("row.text").cast("binary"),
        "ranges",
    )
    joined = lookup_join(packed(documents, document_key()), ranges, ["key"])
    result = col("cut").withField("text", coalesce("cut.text", "row.text"))
    return joined.withColumn("cut", cut).select("row", result.alias("cut"))


def _collect_ranges() -> Column:
    """Collect a document's distinct word ranges. Their count is bounded by the document length."""
    return collect_set(array("start", "stop")).alias("ranges")


@stored
def _find_spans(documents: DataFrame, window: int) -> DataFrame:
    texts = documents.select("doc_id", "text").filter(col("doc_id").isNotNull())
    occurrences = materialize(_candidate_segments(texts, window))
    segments = materialize(
        occurrences.groupBy("digest")
        .agg(
            F.first("words").alias("words"),
            F.min(struct("key.doc_id", "offset")).alias("first"),
            F.max("key.doc_id").alias("last_doc"),
        )
        .withColumn("stretch", monotonically_increasing_id())
    )
    walks = flat_map(
        segments,
        partial(_count_walk_links, window=window),
        ["words"],
        "at int, edge long, before long, visits int",
        ["stretch", "first", "last_doc"],
    )
    verified = materialize(_verify_spans(segments, _compact_walks(walks), window))
    return (
        lookup_join(
            occurrences.select("key", "offset", "digest").distinct(),
            verified,
            ["digest"],
            "inner",
        )
        .select("key", "offset", inline("spans"))
        .filter(col("source_doc_id") < col("key.doc_id"))
        .withColumns({bound: col("offset") + col(bound) for bound in ("start", "stop")})
        .drop("offset")
    )


def _candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Extract the segments made of windows whose minimizer also occurs in another document."""
    runs = materialize(
        flat_map(
            texts,
            partial(_minimizer_runs, window=window),
            [text_bytes()],
            "start int, stop int, minimizer long",
            ["doc_id"],
        )
    )
    shared = materialize(
        runs.groupBy("minimizer")
        .agg((F.min("doc_id") < F.max("doc_id")).alias("shared"))
        .filter("shared")
    )
    candidate_ranges = materialize(
        lookup_join(runs, shared, ["minimizer"], "left_semi")
        .groupBy("doc_id")
        .agg(_collect_ranges())
    )
    return flat_map(
        lookup_join(texts, candidate_ranges, ["doc_id"], "inner"),
        partial(_extract_segments, window=window),
        [text_bytes(), "ranges"],
        "offset int, words binary, digest binary",
        [document_key().alias("key")],
    )


@stored
def _compact_walks(walks: DataFrame) -> DataFrame:
    """Return each segment's `cuts`: positions where it starts to match a source or stops repeating."""
    position = (col("first.offset") + col("at")).alias("place")
    links = materialize(
        walks.groupBy("edge", "before").agg(
            F.sum("visits").alias("visits"),
            F.min(struct("first.doc_id", position, "stretch")).alias("source"),
            F.max("last_doc").alias("last_doc"),
        )
    )
    junctions = materialize(
        _junctions(links.select("edge", "before"), _path_endpoints(links))
    )
    has_earlier_source = (col("source.doc_id") < col("first.doc_id")).alias("borrowed")
    cut = struct("at", "source.stretch", "source.place", has_earlier_source)
    return (
        lookup_join(walks, junctions, ["edge", "before"], "inner")
        .groupBy("stretch")
        .agg(collect_list(cut).alias("cuts"))
    )


def _path_endpoints(links: DataFrame) -> DataFrame:
    """Return a `head` row and a `tail` row, with the `source`, per non-branching repeated path."""
    predecessor = F.min("before")
    has_one_predecessor = (predecessor == F.max("before")) & (predecessor != _NO_EDGE)
    edges = materialize(
        links.groupBy("edge")
        .agg(
            F.sum("visits").alias("visits"),
            # The bitwise complement matches no edge and, unlike null, doesn't skew the join.
            when(has_one_predecessor, predecessor)
            .otherwise(bitwise_not("edge"))
            .alias("before"),
            F.min("source").alias("source"),
            (F.min("source.doc_id") < F.max("last_doc")).alias("repeated"),
        )
        .filter("repeated")
    )
    # An edge continues every walk through its only predecessor if their visit counts are equal.
    successors = edges.selectExpr(
        "before AS joint", "visits", "edge AS head", "source AS of_head"
    )
    predecessors = edges.selectExpr(
        "edge AS joint", "visits", "edge AS tail", "source AS of_tail"
    )
    return materialize(
        successors.join(predecessors, ["joint", "visits"], "full")
        .filter(isnull("head") | isnull("tail"))
        .select("head", "tail", coalesce("of_head", "of_tail").alias("source"))
    )


def _junctions(links: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return links that enter or leave a path, except between consecutive paths of one source.

    `source` is that of the path entered, and null if the link leads to an edge that doesn't repeat.
    """
    heads = endpoints.filter(isnotnull("head")).selectExpr("head AS edge", "source")
    tails = endpoints.filter(isnotnull("tail")).selectExpr(
        "tail AS before", "source AS so_far"
    )
    incoming = lookup_join(links, heads, ["edge"], "inner")
    outgoing = lookup_join(
        links.filter(col("before") != _NO_EDGE), tails, ["before"], "inner"
    )
    next_in_source = col("so_far").withField("place", col("so_far.place") + 1)
    return (
        incoming.join(outgoing, ["edge", "before"], "full")
        .filter(~col("source").eqNullSafe(next_in_source))
        .drop("so_far")
    )


def _verify_spans(segments: DataFrame, cuts: DataFrame, window: int) -> DataFrame:
    """Return each segment's `spans`, with the earliest location that has the same content digest."""
    spans = materialize(
        flat_map(
            segments.join(cuts, "stretch"),
            partial(_read_paths, window=window),
            ["words", "cuts"],
            "start int, stop int, content binary, source_stretch long, place int",
            ["digest", "stretch", "first", "last_doc"],
        )
    )
    position = (col("first.offset") + col("start")).alias("place")
    passages = spans.select("first.doc_id", position, "content").union(
        _source_passages(segments, spans)
    )
    location = struct(
        col("doc_id").alias("source_doc_id"), col("place").alias("source_start")
    )
    sources = materialize(
        passages.groupBy("content").agg(F.min(location).alias("source"))
    )
    span = struct("start", "stop", "source.source_doc_id", "source.source_start")
    return (
        lookup_join(spans, sources, ["content"], "inner")
        .filter(col("source.source_doc_id") < col("last_doc"))
        .groupBy("digest")
        .agg(collect_list(span).alias("spans"))
    )


def _source_passages(segments: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the `doc_id`, `place` and `content` digest of the spans' candidate source passages."""
    is_own_source = (col("source_stretch") == col("stretch")) & (
        col("place") == col("first.offset") + col("start")
    )
    row_number = F.row_number().over(
        Window.partitionBy("stretch").orderBy("start", "stop")
    )
    source_ranges = (
        spans.filter(~is_own_source)
        .selectExpr(
            "source_stretch AS stretch",
            "place AS start",
            "place + stop - start AS stop",
        )
        .distinct()
        .withColumn("part", floor(row_number / _RANGES_PER_ROW))
        .groupBy("stretch", "part")
        .agg(_collect_ranges())
    )
    return flat_map(
        segments.join(source_ranges, "stretch"),
        _digest_ranges,
        ["words", "first.offset", "ranges"],
        "place int, content binary",
        ["first.doc_id"],
    )


def _minimizer_runs(text: bytes, window: int) -> Columns:
    """Find runs of consecutive windows with the same minimizer (smallest hash of a shorter n-gram)."""
    ngram_size = max(1, 2 * window // 5)
    minimizers = _rolling_reduce(
        _ngram_hashes(text, ngram_size), window - ngram_size + 1, np.minimum
    )
    bounds = _change_indices(
        np.concatenate([~minimizers[:1], minimizers, ~minimizers[-1:]])
    )
    return bounds[:-1], bounds[1:], minimizers[bounds[:-1]]


def _extract_segments(text: bytes, ranges: Ranges, window: int) -> Columns:
    begins, ends = _word_bounds(text)
    starts, stops = _merged(ranges, max(len(begins) - window + 1, 0))
    segments = (
        text[begins[start] : ends[stop + window - 2]]
        for start, stop in zip(starts, stops)
    )
    words = [
        b" ".join(filter(None, map(b" ".join, word_blocks(segment))))
        for segment in segments
    ]
    return starts, words, list(map(_digest, words))


def _walk_links(words: bytes, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each step's edge, its previous edge, and the index of that pair's first occurrence."""
    edges = _ngram_hashes(words, window)
    prev_edges = np.append(_NO_EDGE, edges[:-1])
    links = _combine_hashes(prev_edges.view(np.uint64), edges.view(np.uint64))
    _, first_idx, inverse_idx = np.unique(links, return_index=True, return_inverse=True)
    return edges, prev_edges, first_idx[inverse_idx]


def _count_walk_links(words: bytes, window: int) -> Columns:
    """Return one row per distinct link with its visit count, even if the walk contains cycles."""
    edges, prev_edges, first_idx = _walk_links(words, window)
    positions, visit_counts = np.unique(first_idx, return_counts=True)
    return positions, edges[positions], prev_edges[positions], visit_counts


def _read_paths(words: bytes, cuts: list[dict], window: int) -> Columns:
    """Return the spans from each cut that has a source to the next cut, dropping redundant spans.

    In periodic text, almost every word starts a span. No span is shorter than a window, so of
    those that start in one block of `window` words, the first and the last cover the rest. Only
    spans with a source in an earlier document (`borrowed`) apply to the segment's first document,
    so they are pruned separately from the others.
    """
    (begins, ends), (_, _, first_idx) = _word_bounds(words), _walk_links(words, window)
    cut_at = {cut["at"]: cut for cut in cuts}
    starts = np.flatnonzero(np.isin(first_idx, list(cut_at)))
    stops = np.append(starts[1:] + window - 1, len(ends))
    spans_by_block = {}
    for start, stop, cut in zip(
        starts.tolist(), stops.tolist(), map(cut_at.get, first_idx[starts])
    ):
        if cut["stretch"] is not None:
            block = start // window, cut["borrowed"]
            spans_by_block[block] = [
                *spans_by_block.get(block, [])[:1],
                (start, stop, cut),
            ]
    spans = [
        (
            start,
            stop,
            _digest(words[begins[start] : ends[stop - 1]]),
            cut["stretch"],
            cut["place"],
        )
        for block in spans_by_block.values()
        for start, stop, cut in block
    ]
    return list(zip(*spans))


def _digest_ranges(words: bytes, offset: int, ranges: Ranges) -> Columns:
    (begins, ends), (starts, stops) = _word_bounds(words), np.array(ranges).T
    bounds = zip(begins[starts - offset].tolist(), ends[stops - offset - 1].tolist())
    return starts, [_digest(words[begin:end]) for begin, end in bounds]


def _remove_word_ranges(
    text: bytes | None, ranges: Ranges | None
) -> tuple[int, int, bytes | None]:
    """Remove word ranges and their trailing whitespace from a text.

    Returns the word count, the number removed, and the new text (None if there are no ranges).
    """
    if not ranges:
        return sum(map(len, word_blocks(text or b""))), 0, None
    begins, _ = _word_bounds(text)
    starts, stops = _merged(ranges, len(begins))
    byte_offsets = np.append(begins, len(text))
    kept_ranges = zip([0, *byte_offsets[stops]], [*byte_offsets[starts], len(text)])
    return (
        len(begins),
        int((stops - starts).sum()),
        b"".join(text[a:b] for a, b in kept_ranges),
    )


def _ngram_hashes(text: bytes, ngram_size: int) -> np.ndarray:
    """Hash each sequence of `ngram_size` consecutive words."""
    blocks = [
        np.fromiter(map(xxh3_64_intdigest, block), np.uint64)
        for block in word_blocks(text)
    ]
    hashes = np.concatenate([np.empty(0, np.uint64), *blocks])
    return _rolling_reduce(hashes, ngram_size, _combine_hashes).view(np.int64)


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first * _SPREAD + second) * _SCRAMBLE
    return mixed ^ (mixed >> np.uint64(29))


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values by combining two of at least half the width."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    byte_values = np.frombuffer(text, np.uint8)
    return _runs((byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D)))


def _merged(ranges: Ranges, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge half-open ranges, clipped to `limit`, and return their starts and stops."""
    starts, stops = np.minimum(ranges, limit).T
    deltas = np.bincount(starts, minlength=limit + 1) - np.bincount(
        stops, minlength=limit + 1
    )
    return _runs(np.cumsum(deltas) > 0)


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    changes = _change_indices(np.concatenate([[False], flags, [False]]))
    return changes[::2], changes[1::2]


def _change_indices(values: np.ndarray) -> np.ndarray:
    return (values[1:] != values[:-1]).nonzero()[0]


def _digest(words: bytes) -> bytes:
    return hashlib.sha256(words).digest()[:_DIGEST_BYTES]
