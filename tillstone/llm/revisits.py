"""Resolve a crawl's not-modified revisit records to their original responses.

When a server returns 304, a crawler stores a revisit record without a body. It resolves to the
latest earlier full response for the same canonical URL, provided that the validators show this to
be the version that the server confirmed. As in an HTTP cache (RFC 9111, section 4.3.4), the revisit
then refreshes some of that response's headers.

The as-of join uses only small header fields, and splits frequently captured URLs to handle skew.
Bodies are shuffled once, for the final join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    first,
    isnull,
    least,
    lit,
    lower,
    map_concat,
    map_entries,
    map_filter,
    map_keys,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    trim,
    unix_micros,
    when,
    xxhash64,
)

from tillstone.operators.joins import lookup_join
from tillstone.operators.sequences import with_preceding_extreme
from tillstone.sources.scratch import materialize

# Headers a 304 may update (RFC 9110, section 15.4.5). The rest describe the body or a single fetch.
REFRESHED_HEADERS = (
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

_NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
_URL_PARTS = r"^<?([A-Za-z][A-Za-z0-9+.-]*://[^/?#>]*)?([^?#>]*)\??([^#>]*)"
_DEFAULT_PORT = r"^(http://.*):80$|^(https://.*):443$"
_TRACKING_OR_EMPTY = r"^(utm_[a-z]+|gclid|fbclid)(=|$)|^$"


def canonical_url(url: Column) -> Column:
    """Normalize a URL: lowercase the scheme and host, default the path to "/", and sort the query.

    Drops the default port, the fragment and tracking parameters. A null or blank URL returns null.
    """
    origin, path, query = (
        regexp_extract(trim(url), _URL_PARTS, group) for group in (1, 2, 3)
    )
    parameters = F.filter(
        split(query, "&"), lambda param: ~param.rlike(_TRACKING_OR_EMPTY)
    )
    base_url = concat(
        regexp_replace(lower(origin), _DEFAULT_PORT, "$1$2"),
        regexp_replace(path, "^$", "/"),
    )
    sorted_query = regexp_replace(
        array_join(sort_array(parameters), "&"), "^(?=.)", "?"
    )
    return when(trim(url) != "", concat(base_url, sorted_query))


def resolve_revisits(
    records: DataFrame, refreshed_headers: Sequence[str] = REFRESHED_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit in the parsed `records`, which are evaluated twice.

    Each row has the revisit's `record_id`, canonical `url` and `captured_at`, the `response_id` and
    `response_at` of the latest strictly earlier full response, and an `outcome`:

    - `resolved`: at least one validator (ETag, Last-Modified or payload digest) matches and none
      differs. Only these rows have the merged `headers` and the `body`.
    - `validator_mismatch`: a validator differs, so the confirmed version isn't the stored one.
    - `no_validator`: no validator is present in both records.
    - `no_earlier_response`: there is no such response, or the revisit has no URL or timestamp.

    A full response has status 200 and is neither truncated nor corrupt. Ties on capture time are
    broken by the highest record id. Duplicate revisits are preserved.
    """
    record_type = col("record_type")
    headers = col("headers")
    is_revisit = (record_type == "revisit") & col("profile").endswith(
        _NOT_MODIFIED_PROFILE
    )
    is_full = (record_type == "response") & (col("status") == 200) & isnull("truncated")
    is_full &= col("url").isNotNull() & col("captured_at").isNotNull()
    valid_records = records.filter(isnull("error")).withColumn(
        "url", canonical_url(col("url"))
    )
    validators = struct(
        regexp_replace(headers["etag"], "^W/", "").alias("etag"),
        headers["last-modified"].alias("last_modified"),
        "payload_digest",
    )
    version = xxhash64("body", map_entries(headers)).alias("version")
    capture = struct(
        "captured_at", "record_id", version, validators.alias("validators")
    )

    captures = materialize(
        valid_records.filter(is_revisit | is_full).select(
            "url",
            coalesce(unix_micros("captured_at"), lit(-(1 << 62))).alias("time"),
            (record_type == "response").alias("is_response"),
            capture.alias("own"),
            when(
                is_revisit, _filter_headers(headers, lit(list(refreshed_headers)))
            ).alias("fresh"),
        )
    )
    response = when(col("is_response"), col("own"))
    revisits = materialize(
        with_preceding_extreme(
            captures, "response", F.max, response, ["url"], ["time"], ["is_response"]
        )
        .filter(~col("is_response"))
        .select(
            struct("url", "response").alias("page"),
            "own",
            "fresh",
            _resolution_outcome(),
        )
    )
    pages = (
        valid_records.filter(is_full)
        .groupBy(struct("url", capture.alias("response")).alias("page"))
        .agg(first(struct("headers", "body")).alias("stored"))
    )

    is_resolved = col("outcome") == "resolved"
    new = col("fresh")
    old = col("stored.headers")
    merged = map_concat(
        _filter_headers(old, array_except(map_keys(old), map_keys(new))), new
    )
    return lookup_join(revisits, pages, ["page"]).select(
        "own.record_id",
        "page.url",
        "own.captured_at",
        col("page.response.record_id").alias("response_id"),
        col("page.response.captured_at").alias("response_at"),
        "outcome",
        when(is_resolved, merged).alias("headers"),
        when(is_resolved, col("stored.body")).alias("body"),
    )


def _filter_headers(headers: Column, names: Column) -> Column:
    headers_or_empty = coalesce(headers, create_map().cast("map<string, string>"))
    return map_filter(headers_or_empty, lambda name, _: array_contains(names, name))


def _resolution_outcome() -> Column:
    validators_match = least(
        *(
            col(f"own.validators.{name}") == col(f"response.validators.{name}")
            for name in ("etag", "last_modified", "payload_digest")
        )
    )
    return (
        when(isnull("response"), "no_earlier_response")
        .when(validators_match.isNull(), "no_validator")
        .when(validators_match, "resolved")
        .otherwise("validator_mismatch")
        .alias("outcome")
    )
