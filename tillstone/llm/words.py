"""Split and count words delimited by ASCII whitespace, matching `bytes.split`."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count

from tillstone.llm.frames import text_or_empty

_SPACE = re.compile(rb"\s|\Z")
_BLOCK_BYTES = 1 << 20


def text_bytes() -> Column:
    """Return the document text as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def word_count() -> Column:
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """Yield the words of a text in order, in chunks that stay small regardless of text length."""
    start = 0
    while start < len(text):
        stop = _SPACE.search(text, start + _BLOCK_BYTES).end()
        yield text[start:stop].split()
        start = stop
