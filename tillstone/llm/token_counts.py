"""Count tokens per document without materializing token ids.

Merges never cross pre-tokens, so a document's token count is the sum of frequency times piece count
over its distinct pre-tokens. Piece counts are computed once per distinct pre-token in the corpus,
and joined to the per-document frequencies in two steps. The most frequent pre-tokens, which would
be hot keys, are broadcast within a fixed byte budget and aggregated map-side. Only the few
occurrences of the remaining pre-tokens are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    lit,
    log2,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillstone.llm.frames import text_or_empty
from tillstone.llm.tasks import Columns, flat_map, map_values
from tillstone.llm.tokenizer import Tokenizer
from tillstone.sources.scratch import materialize

_BYTES_PER_ROW = 48


def count_tokens(
    documents: DataFrame, tokenizer: Tokenizer, broadcast_bytes: int = 16 << 20
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` per row. Null text is treated as empty.

    Rows with duplicate or null ids each get their own result. `broadcast_bytes` limits the size of
    the broadcast table of common pre-tokens, and has no effect on the counts.
    """

    def count_pre_tokens(text: str) -> Columns:
        counts = Counter(tokenizer.pre_tokens(text))
        return [None, *counts], [1, *counts.values()]

    def count_batch_pre_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(
                chain.from_iterable(map(tokenizer.pre_tokens, batch[0].to_pylist()))
            )
            if counts:
                yield pa.record_batch(
                    {"pre_token": list(counts), "uses": list(counts.values())}
                )

    # Each document emits one sentinel row with a null pre-token. Duplicate documents are aggregated
    # within their input partition, and exploded back into separate rows at the end.
    text = text_or_empty()
    doc_key = {
        "doc_id": col("doc_id"),
        "n_bytes": octet_length(text).cast("long"),
        "text_hash": xxhash64(text),
        "split": spark_partition_id(),
    }
    key_cols = [column.alias(name) for name, column in doc_key.items()]
    freqs_df = flat_map(
        documents, count_pre_tokens, [text], "pre_token string, uses long", key_cols
    )

    pre_token = col("pre_token")
    pieces = col("pieces")
    vocab_df = materialize(
        documents.select(text)
        .mapInArrow(count_batch_pre_tokens, "pre_token string, uses long")
        .groupBy("pre_token")
        .agg(floor(4 * log2(F.sum("uses"))).alias("band"))
        .withColumn(
            "pieces",
            map_values(
                documents.sparkSession, tokenizer.count_pieces, "int", pre_token
            ),
        )
    )
    is_common = col("band").isin(_select_bands_within_budget(vocab_df, broadcast_bytes))
    common_df, rare_df = (
        vocab_df.filter(c).drop("band") for c in (is_common, ~is_common)
    )

    # Resolved rows have a null join key, so salt them with `spread` to avoid a skewed partition.
    partial_sums_df = (
        freqs_df.join(broadcast(common_df), "pre_token", "left")
        .groupBy(*doc_key, when(pieces.isNull(), pre_token).alias("pre_token"))
        .agg(
            count_if(pre_token.isNull()).alias("rows"),
            F.sum(col("uses") * coalesce(pieces, lit(1))).alias("weight"),
        )
        .withColumn("spread", when(pre_token.isNull(), F.hash(*doc_key)).otherwise(0))
    )
    token_count = (col("weight") - col("rows")) * coalesce(pieces, lit(1))
    return (
        partial_sums_df.join(
            rare_df.withColumn("spread", lit(0)), ["pre_token", "spread"], "left"
        )
        .groupBy(*doc_key)
        .agg(F.sum("rows").alias("rows"), F.sum(token_count).alias("tokens"))
        .withColumn("repeat", explode(sequence(lit(1), "rows")))
        .select("doc_id", "n_bytes", expr("tokens DIV rows").alias("n_tokens"))
    )


def _select_bands_within_budget(vocab_df: DataFrame, budget_bytes: int) -> list[int]:
    """Return the frequency bands (at most 256) that fit the budget, most frequent first."""
    size = F.sum(octet_length("pre_token") + _BYTES_PER_ROW)
    bands = []
    for band, band_bytes in sorted(
        vocab_df.groupBy("band").agg(size).collect(), reverse=True
    ):
        if band_bytes <= budget_bytes:
            bands.append(band)
            budget_bytes -= band_bytes
    return bands
