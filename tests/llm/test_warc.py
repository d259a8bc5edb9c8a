"""WARC tests. All archives, URLs and pages are synthetic, and some are intentionally malformed."""

import gzip
import random

from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows, to_tuples
from tillstone.llm.revisits import canonical_url, resolve_revisits
from tillstone.llm.warc import parse_archives, read_archives, iter_records
from tillstone.sources.tables import create_literal_df

URL = "http://example.org/page"
PROFILES = "http://netpreserve.org/warc/1.1/revisit/"


def record(record_id, record_type, url, second, block, *fields):
    date = (
        f"2026-01-01T00:{second // 60:02}:{second % 60:02}Z"
        if second is not None
        else "soon"
    )
    lines = [
        "WARC/1.1",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Type: {record_type}",
        f"WARC-Date: {date}",
    ]
    lines += [
        *fields,
        *[f"WARC-Target-URI: {url}"] * bool(url),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def http(status, headers, body=b""):
    return "\r\n".join([f"HTTP/1.1 {status} Text", *headers, "", ""]).encode() + body


def response(record_id, second, *headers, url=URL, status=200, body=None, fields=()):
    block = http(status, headers, record_id.encode() if body is None else body)
    return record(record_id, "response", url, second, block, *fields)


def revisit(
    record_id, second, *headers, url=URL, profile="server-not-modified", fields=()
):
    block = http(304, headers) if headers else b""
    fields = [f"WARC-Profile: {PROFILES}{profile}", *fields]
    return record(record_id, "revisit", url, second, block, *fields)


def resolved(spark, *archives):
    records_df = parse_archives(
        create_literal_df(spark, zip(archives), "content binary")
    )
    colliding_cols = dict.fromkeys(
        ["own", "page", "time", "response", "outcome"], lit("extra")
    )
    return resolve_revisits(records_df.withColumns(colliding_cols))


def test_reads_plain_and_gzipped_archives_losslessly(spark, tmp_path):
    adversarial_body = b"\xff\x00\r\n\r\nWARC/1.1\r\n" * 300_000
    first_record = response("a", 1, "Vary: x", "vary: y,", " z", body=adversarial_body)
    (tmp_path / "plain.warc").write_bytes(
        first_record + record("b", "warcinfo", None, 2, b"about")
    )
    (tmp_path / "more").mkdir()
    members = [response("c", 3, body=b""), response("d", 4, status=404)]
    (tmp_path / "more" / "packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, members))
    )
    assert_same_rows(
        to_tuples(
            read_archives(spark, str(tmp_path)),
            "record_id",
            "status",
            "headers",
            "body",
        ),
        [
            ("a", 200, [("vary", "x, y, z")], adversarial_body),
            ("b", None, None, b"about"),
            ("c", 200, [], b""),
            ("d", 404, [], b"d"),
        ],
    )


def test_parser_reports_malformed_records_and_continues():
    def get_errors(archive):
        return [parsed.get("error") for parsed in iter_records(archive)]

    valid = response("a", 1)
    assert get_errors(b"junk\nmore junk\n" + valid) == ["not a record", None]
    assert get_errors(valid.replace(b"Content-Length", b"Length") + valid) == [
        "no length",
        None,
    ]
    assert get_errors(valid + valid[:-9]) == [None, "cut short"]
    assert get_errors(valid.replace(b"Length: ", b"Length: 999999999999")) == [
        "cut short"
    ]
    assert get_errors(gzip.compress(valid) + gzip.compress(valid)[:30]) == [
        None,
        "broken compression",
    ]


def test_canonical_urls(spark):
    cases = {
        "HTTP://Example.ORG:80": "http://example.org/",
        "<https://example.org:443/A/b#top>": "https://example.org/A/b",
        "https://example.org:80/?b=2&utm_source=x&&a=1": "https://example.org:80/?a=1&b=2",
        "http://example.org/p?gclid=1": "http://example.org/p",
        "dns:example.org": "dns:example.org",
        " ": None,
        None: None,
    }
    df = create_literal_df(spark, zip(cases), "url string")
    assert (
        dict(to_tuples(df.select("url", canonical_url(col("url")).alias("canonical"))))
        == cases
    )


def test_revisit_resolution_outcomes(spark):
    etag_1 = 'ETag: "1"'
    etag_2 = 'ETag: "2"'
    last_modified = "Last-Modified: Monday"
    digest = ["WARC-Payload-Digest: sha1:AAAA"]
    result_df = resolved(
        spark,
        None,
        b"",
        response("old", 10, etag_1, last_modified, fields=digest) * 2,
        response("tie a", 30, etag_2) + response("tie b", 30, etag_2),
        response("error", 40, etag_1, status=500),
        response("partial", 41, etag_1, fields=["WARC-Truncated: length"]),
        response("undated", None, etag_1) + response("nowhere", 1, etag_1, url=None),
        revisit("too early", 5, etag_1),
        revisit("same instant", 10, etag_1),
        revisit("weak", 11, 'ETag: W/"1"', url="HTTP://EXAMPLE.org:80/page#x") * 2,
        revisit("by date", 12, last_modified),
        revisit("by digest", 13, fields=digest),
        revisit("one differs", 14, etag_1, "Last-Modified: Friday"),
        revisit("bare", 15),
        revisit("overtaken", 31, etag_1),
        revisit("latest", 50, etag_2),
        revisit("no date", None, etag_1) + revisit("no url", 50, etag_1, url=None),
        revisit("other kind", 50, etag_2, profile="identical-payload-digest"),
    )
    resolved_ids = ["weak", "weak", "by date", "by digest"]
    unmatched_ids = ["too early", "same instant", "no date", "no url"]
    assert_same_rows(
        to_tuples(result_df, "record_id", "outcome", "response_id", "body"),
        [
            *(
                (record_id, "no_earlier_response", None, None)
                for record_id in unmatched_ids
            ),
            *((record_id, "resolved", "old", b"old") for record_id in resolved_ids),
            ("one differs", "validator_mismatch", "old", None),
            ("bare", "no_validator", "old", None),
            ("overtaken", "validator_mismatch", "tie b", None),
            ("latest", "resolved", "tie b", b"tie b"),
        ],
    )


def test_revisit_updates_only_allowlisted_headers(spark):
    old_headers = [
        "ETag: 1",
        "Content-Type: text/html",
        "Content-Length: 3",
        "Expires: Monday",
    ]
    new_headers = [
        "ETag: 1",
        "Content-Length: 0",
        "Expires: Friday",
        "Vary: *",
        "Set-Cookie: a=b",
    ]
    (row,) = resolved(
        spark, response("old", 1, *old_headers), revisit("new", 2, *new_headers)
    ).collect()
    assert row.headers == {
        "etag": "1",
        "content-type": "text/html",
        "content-length": "3",
        "expires": "Friday",
        "vary": "*",
    }


def test_skewed_url_resolution_matches_brute_force(spark, as_if_large):
    rng = random.Random(0)
    urls = [URL] * 20 + [f"{URL}/{i}" for i in range(20)]
    responses, revisits = (
        [(rng.randrange(300), f"{prefix}{i}", rng.choice(urls)) for i in range(400)]
        for prefix in "fr"
    )
    archives = [
        response(record_id, second, "ETag: 1", url=url)
        for second, record_id, url in responses
    ]
    archives += [
        revisit(record_id, second, "ETag: 1", url=url)
        for second, record_id, url in revisits
    ]
    expected = [
        (
            record_id,
            max(
                (r for r in responses if r[2] == url and r[0] < second),
                default=[0, None],
            )[1],
        )
        for second, record_id, url in revisits
    ]
    assert_same_rows(
        to_tuples(resolved(spark, *archives), "record_id", "response_id"), expected
    )


def test_empty_input_returns_no_revisits(spark):
    assert resolved(spark).collect() == []
