import hashlib
import json
import os
import random
from pathlib import Path

import numpy as np
import pytest
import tokenizers

from tests.llm.corpus import EDGE_CASE_TEXTS, edge_case_rows, documents, generate_text
from tests.support import assert_same_rows, to_tuples
from tillstone.llm import encoding, queries
from tillstone.llm.token_counts import count_tokens
from tillstone.llm.tokenizer import _UNCOMMON, ID_TYPE, Tokenizer
from tillstone.sources.tables import read_input


class ReferenceTokenizer:
    """Reference implementation that encodes full texts with the tokenizers library."""

    def __init__(self, definition):
        self._library = tokenizers.Tokenizer.from_str(definition)

    def ids(self, text):
        return self._library.encode(text or "", add_special_tokens=False).ids

    def round_trip(self, text):
        ids = self.ids(text)
        decoded = self._library.decode(ids, skip_special_tokens=False)
        return len(ids), np.array(ids, ID_TYPE).tobytes(), decoded


def read_tokenizer_definition(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request):
    return Tokenizer.load(request.param), ReferenceTokenizer(
        read_tokenizer_definition(request.param)
    )


def adversarial_texts():
    """Yield synthetic texts that split within character runs, combining marks and special tokens."""
    rng = random.Random(0)
    fragments = [
        *filter(None, EDGE_CASE_TEXTS[:-1]),
        "'",
        "s",
        " ",
        "\n",
        "!",
        "ab",
        "7",
        "̣",
    ]
    for _ in range(150):
        yield "".join(
            rng.choice(fragments) * rng.choice([1, 1, 2, 40]) for _ in range(12)
        )
    yield from ("a" * 3001, " " * 900 + "x", "o" + "́" * 700 + "̣", "ab" * 999)
    yield generate_text(0, 600).replace(" ", "")


def test_encoding_and_pre_token_counts_match_reference(pair):
    tokenizer, reference = pair
    for text in adversarial_texts():
        expected_ids = reference.ids(text)
        assert np.frombuffer(tokenizer.encode(text), ID_TYPE).tolist() == expected_ids
        assert sum(map(tokenizer.count_pieces, tokenizer.pre_tokens(text))) == len(
            expected_ids
        )


def test_encoding_matches_reference_for_all_common_characters(pair):
    (tokenizer, reference), rng = pair, random.Random(2)
    common_chars = [c for c in map(chr, range(0x3000)) if not _UNCOMMON.match(c)]
    texts = [f"{c} a{c}b !{c}? 1{c}2 '{c}e {c}{c}'s" for c in common_chars]
    texts += [
        "".join(rng.choices([*common_chars, *"'sTrevmld " * 30], k=60))
        for _ in range(500)
    ]
    for text in texts:
        assert np.frombuffer(tokenizer.encode(text), ID_TYPE).tolist() == reference.ids(
            text
        )


def test_concatenate_matches_reference_for_random_split_points(pair):
    (tokenizer, reference), rng = pair, random.Random(1)
    for text in adversarial_texts():
        offsets = [
            0,
            *sorted(rng.choices(range(len(text)), k=rng.randrange(1, 6))),
            len(text),
        ]
        chunks = [text[start:stop] for start, stop in zip(offsets, offsets[1:])]
        parts = [
            encoding.Encoded(t, np.frombuffer(tokenizer.encode(t), ID_TYPE))
            for t in chunks
        ]
        assert encoding.concatenate(parts, tokenizer).ids.tolist() == reference.ids(
            text
        )


def test_concatenate_reencodes_only_small_window_for_typical_text(pair, monkeypatch):
    (tokenizer, _), text, lengths = pair, generate_text(0, 20_000), []
    encode = tokenizer.encode
    halves = text[:50_001], text[50_001:]
    parts = [
        encoding.Encoded(half, np.frombuffer(encode(half), ID_TYPE)) for half in halves
    ]
    monkeypatch.setattr(
        tokenizer, "encode", lambda part: lengths.append(len(part)) or encode(part)
    )
    assert encoding.concatenate(parts, tokenizer).ids.tobytes() == encode(text)
    assert sum(lengths) <= 2048


def test_text_is_not_split_when_tokenizer_merges_across_spaces():
    config = json.loads(read_tokenizer_definition("byte_bpe_50k.json"))
    config["pre_tokenizer"]["use_regex"] = False
    tokenizer = Tokenizer.from_json(json.dumps(config))
    reference = ReferenceTokenizer(json.dumps(config))
    text = "wait . . . . and  see"
    assert np.frombuffer(tokenizer.encode(text), ID_TYPE).tolist() == reference.ids(
        text
    )
    assert len(list(tokenizer.pre_tokens(text))) == 1


def test_document_round_trip_matches_reference(spark, as_if_large, pair):
    (tokenizer, reference), rows = (
        pair,
        edge_case_rows() + [(7, generate_text(7, 300))] * 9,
    )
    encoded_df = encoding.encode_documents(
        documents(spark, rows), tokenizer, leaf_chars=300
    )
    actual = to_tuples(encoding.decode_documents(encoded_df, tokenizer))
    assert_same_rows(
        actual, [(doc_id, *reference.round_trip(text)) for doc_id, text in rows]
    )


def test_byte_level_round_trip_is_lossless():
    tokenizer = Tokenizer.load("byte_bpe_50k.json")
    assert all(
        tokenizer.decode(tokenizer.encode(text)) == text for text in adversarial_texts()
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 5000])
def test_token_counts_match_reference_regardless_of_broadcast_size(
    spark, pair, broadcast_bytes
):
    (tokenizer, reference), rows = (
        pair,
        edge_case_rows() + [(7, generate_text(7, 30))] * 9,
    )
    expected = [
        (i, len((text or "").encode()), len(reference.ids(text))) for i, text in rows
    ]
    assert_same_rows(
        count_tokens(documents(spark, rows), tokenizer, broadcast_bytes), expected
    )


def test_token_queries_match_reference(spark, sample_data):
    reference = ReferenceTokenizer(read_tokenizer_definition(queries.TOKENIZER_FILE))
    counts = []
    digests = []
    for doc_id, text in to_tuples(
        read_input(spark, sample_data, "documents"), "doc_id", "text"
    ):
        n_tokens, ids, decoded = reference.round_trip(text)
        counts.append((doc_id, len(text.encode()), n_tokens, n_tokens > 2048))
        hashes = (
            hashlib.sha256(content).hexdigest() for content in (ids, decoded.encode())
        )
        digests.append((doc_id, n_tokens, *hashes))
    assert_same_rows(queries.token_counts(spark, sample_data), counts)
    assert_same_rows(queries.encoding_digests(spark, sample_data), digests)
