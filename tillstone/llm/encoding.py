"""Encode documents to BPE token ids by tree concatenation, and decode them back to text.

A long text is split recursively at its midpoint. The leaves are encoded in parallel, and sibling
encodings are merged bottom-up. A split may fall inside a word or a BPE merge, so a window around
each boundary is re-encoded. The window doubles in size until its tokens align with those of both
halves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, spark_partition_id, xxhash64

from tillstone.llm.frames import text_or_empty
from tillstone.llm.tasks import Columns, flat_map, map_groups, map_values
from tillstone.llm.tokenizer import ID_TYPE, Tokenizer

_FIRST_WINDOW_CHARS = 128

# Longer than anything the tokenizer matches atomically, such as a special token or a contraction.
_MIN_MATCHING_TOKENS = 16


class Encoded(NamedTuple):
    text: str
    ids: np.ndarray


class _Splice(NamedTuple):
    """The tokens to keep from one half, and the number of window tokens to skip."""

    kept: np.ndarray
    skipped: int


def encode_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    round_trip: bool = False,
    leaf_chars: int = 1 << 15,
) -> DataFrame:
    """Tokenize each row and return its `doc_id`, `n_tokens` and packed `ids`.

    The result is the same as encoding each text without splitting. Null text is treated as empty.
    Rows with duplicate or null ids each get their own result. Texts of up to `leaf_chars` bytes
    are encoded without a shuffle. `round_trip` adds the `text` column of `decode_documents` in the
    same pass, which avoids a second Python worker per task.
    """
    schema = "ids binary, text string" if round_trip else "ids binary"

    def to_output_columns(ids: bytes) -> Columns:
        return [[ids], [tokenizer.decode(ids)]] if round_trip else [[ids]]

    def encode_document(text: str) -> Columns:
        return to_output_columns(tokenizer.encode(text))

    def encode_leaf(text: str) -> Columns:
        return [[tokenizer.encode(text)]]

    def split_text(text: str) -> Columns:
        leaves = _split_into_leaves(text, leaf_chars)
        return np.arange(len(leaves)), leaves

    def merge_leaves(leaves: pa.Table) -> Iterator[Columns]:
        rows = leaves.sort_by("place").to_pylist()
        parts = [
            Encoded(row["leaf"], np.frombuffer(row["ids"], ID_TYPE)) for row in rows
        ]
        result = to_output_columns(concatenate(parts, tokenizer).ids.tobytes())
        for _ in range(rows[0]["count"]):
            yield [rows[0]["doc_id"]], *result

    texts = documents.select("doc_id", text_or_empty().alias("text"))
    is_long = octet_length("text") > leaf_chars
    short_docs = flat_map(
        texts.filter(~is_long), encode_document, ["text"], schema, ["doc_id"]
    )

    # The groupBy shuffles leaves across the cluster and deduplicates them per input partition.
    tree_keys = [
        xxhash64("doc_id", "text").alias("tree"),
        spark_partition_id().alias("split"),
    ]
    raw_leaves = flat_map(
        texts.filter(is_long),
        split_text,
        ["text"],
        "place int, leaf string",
        ["doc_id", *tree_keys],
    )
    leaves = raw_leaves.groupBy(*raw_leaves.columns).count()
    encoded_leaves = flat_map(
        leaves, encode_leaf, ["leaf"], "ids binary", leaves.columns
    )
    long_docs = map_groups(
        encoded_leaves, ["tree", "split"], merge_leaves, short_docs.schema
    )

    n_tokens = (octet_length("ids") / ID_TYPE.itemsize).cast("long")
    return short_docs.unionByName(long_docs).select(
        "doc_id", n_tokens.alias("n_tokens"), *short_docs.columns[1:]
    )


def decode_documents(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode packed `ids` into a `text` column, preserving special tokens and nulls."""

    def decode(ids: bytes | None) -> str | None:
        return None if ids is None else tokenizer.decode(ids)

    return encoded.withColumn(
        "text", map_values(encoded.sparkSession, decode, "string", "ids")
    )


def concatenate(parts: Sequence[Encoded], tokenizer: Tokenizer) -> Encoded:
    """Merge the encodings of consecutive parts into the encoding of the full text."""
    if len(parts) == 1:
        return parts[0]
    middle = len(parts) // 2
    left = concatenate(parts[:middle], tokenizer)
    right = concatenate(parts[middle:], tokenizer)
    return Encoded(left.text + right.text, _merge_encodings(left, right, tokenizer))


def _split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return _split_into_leaves(text[:middle], leaf_chars) + _split_into_leaves(
        text[middle:], leaf_chars
    )


def _merge_encodings(left: Encoded, right: Encoded, tokenizer: Tokenizer) -> np.ndarray:
    def encode(text: str) -> np.ndarray:
        return np.frombuffer(tokenizer.encode(text), ID_TYPE)

    context_chars = _FIRST_WINDOW_CHARS
    while True:
        before = left.text[-context_chars:]
        after = right.text[:context_chars]
        window = encode(before + after)
        left_splice = _find_splice(
            left.ids, encode(before), window, before == left.text
        )
        right_splice = _find_splice(
            right.ids[::-1], encode(after)[::-1], window[::-1], after == right.text
        )
        if (
            left_splice
            and right_splice
            and left_splice.skipped + right_splice.skipped <= len(window)
        ):
            boundary_ids = window[
                left_splice.skipped : len(window) - right_splice.skipped
            ]
            return np.concatenate(
                [left_splice.kept, boundary_ids, right_splice.kept[::-1]]
            )
        context_chars *= 2


def _find_splice(
    half_ids: np.ndarray, overlap_ids: np.ndarray, window: np.ndarray, covers_half: bool
) -> _Splice | None:
    """Find the splice point between one half and the window, or None if they don't align.

    All arrays are ordered towards the boundary. `overlap_ids` encodes only the text shared by the
    half and the window, so its suffix matches `half_ids` and its prefix matches `window`. Where
    those matches overlap, both have the same tokens at the same position. If the window covers the
    entire half (`covers_half`), it replaces it.
    """
    if covers_half:
        return _Splice(half_ids[:0], 0)
    suffix_length = _common_prefix_length(overlap_ids[::-1], half_ids[::-1])
    n_skipped = len(overlap_ids) - suffix_length
    if _common_prefix_length(overlap_ids, window) - n_skipped < _MIN_MATCHING_TOKENS:
        return None
    return _Splice(half_ids[: len(half_ids) - suffix_length], n_skipped)


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    length = min(len(a), len(b))
    return int(np.argmax(np.append(a[:length] != b[:length], True)))
