"""A published BPE tokenizer in the JSON format of the `tokenizers` library, for use in tasks.

A text is cut into pre-tokens, which merges never cross. They recur, so a task has the library merge
each only once. The library also does the cutting, word by word where a tokenizer never looks across
a space. Only in text of a few common alphabets, where a tokenizer's rules come down to lower-casing
and one pattern, does that pattern take its place.
"""

from __future__ import annotations

import codecs
import gc
import itertools
import json
import os
import re
import struct
from collections.abc import Iterable
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import tokenizers

from tillstone.llm.tasks import BoundedCache

ID_TYPE = np.dtype("<u4")

# Among pre-tokens, this noncharacter marks a special string.
_SPECIAL = "￿"
_SPACE_AFTER_WORD = re.compile(r" (?<=\S )")

# The steps of a tokenizer of lower-case words, and the first step of a plain byte-level one.
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)
_WORD_SPLITTERS = (
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
)
_BYTE_SPLITTER = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}

# Latin and Cyrillic letters, and the signs that go with them. No Unicode version treats any of
# these differently, none combines with its neighbour, and each has one lower case.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ſЀ-џ"
_SIGNS = r"!-/:-@\[-`{-~¡-©«°»¿×÷‐-‧€"
_UNCOMMON = re.compile(rf"[^\t-\r 0-9{_LETTERS}{_SIGNS}]")
_COMMON_PRE_TOKEN = re.compile(f"[{_LETTERS}]+|'(?:s|t|re|ve|m|ll|d)|[0-9]|[{_SIGNS}]+")


class TokenizerSpec(NamedTuple):
    """A tokenizer's definition, and what it allows."""

    definition: str
    special_ids: dict[str, int]
    by_word: bool
    by_pattern: bool


class Tokenizer:
    """Encodes without added special tokens, truncation or padding.

    Special strings inside a text become their own ids. Ids are packed as little-endian unsigned
    32-bit integers, the layout of training shards.
    """

    def __init__(self, rules: TokenizerSpec) -> None:
        # A worker makes a tokenizer for each task. Python doesn't see how large the earlier ones
        # are, and would let them pile up.
        gc.collect()
        self._rules = rules
        self._library = tokenizers.Tokenizer.from_str(rules.definition)
        longest_first = sorted(rules.special_ids, key=len, reverse=True)
        specials = re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")
        cut = partial(
            _cut, specials, self._library.normalizer, self._library.pre_tokenizer
        )
        self._cut = cut
        self._after_space = BoundedCache(lambda word: cut(" " + word))
        self._merge = partial(_merge, self._library.model, rules.special_ids)
        self._merged = BoundedCache(self._merge)
        self._alphabet = _byte_alphabet()

    def __reduce__(self) -> tuple:
        return type(self), (self._rules,)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Tokenizer:
        """Read a tokenizer from a folder of the submitting machine, by default TOKENIZER_DIR."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls.from_json(path.read_text(encoding="utf-8"))

    @classmethod
    def from_json(cls, definition: str) -> Tokenizer:
        return cls(_build_spec(definition))

    def encode(self, text: str) -> bytes:
        return b"".join(map(self._merged.__getitem__, self.pre_tokens(text)))

    def decode(self, ids: bytes) -> str:
        return self._library.decode(
            np.frombuffer(ids, ID_TYPE).tolist(), skip_special_tokens=False
        )

    def pre_tokens(self, text: str) -> Iterable[str]:
        has_special = any(special in text for special in self._rules.special_ids)
        if self._rules.by_pattern and not has_special and not _UNCOMMON.search(text):
            found = _COMMON_PRE_TOKEN.findall(text.lower())
            if text.isascii():
                return found
            return codecs.charmap_decode(
                " ".join(found).encode(), None, self._alphabet
            )[0].split()
        first, *words = _SPACE_AFTER_WORD.split(text) if self._rules.by_word else [text]
        return itertools.chain(
            self._cut(first), *map(self._after_space.__getitem__, words)
        )

    def count_pieces(self, pre_token: str) -> int:
        return len(self._merge(pre_token)) // ID_TYPE.itemsize


def _cut(
    specials: re.Pattern,
    normalizer: tokenizers.normalizers.Normalizer | None,
    splitter: tokenizers.pre_tokenizers.PreTokenizer,
    text: str,
) -> tuple[str, ...]:
    found = []
    for place, part in enumerate(specials.split(text)):
        if place % 2:
            found.append(_SPECIAL + part)
        elif part:
            normal = part if normalizer is None else normalizer.normalize_str(part)
            found += [pre_token for pre_token, _ in splitter.pre_tokenize_str(normal)]
    return tuple(found)


def _merge(
    model: tokenizers.models.Model, special_ids: dict[str, int], pre_token: str
) -> bytes:
    if pre_token[0] == _SPECIAL:
        return struct.pack("<I", special_ids[pre_token[1:]])
    ids = [piece.id for piece in model.tokenize(pre_token)]
    return struct.pack(f"<{len(ids)}I", *ids)


def _byte_alphabet() -> str:
    """The character by which byte-level vocabularies write each byte, but with the space kept."""
    stand_ins = map(chr, itertools.count(256))
    letters = [
        c if c.isprintable() and c != " " else next(stand_ins)
        for c in map(chr, range(256))
    ]
    letters[ord(" ")] = " "
    return "".join(letters)


def _build_spec(definition: str) -> TokenizerSpec:
    settings = json.loads(definition)

    def steps(stage: str, members: str) -> list[dict]:
        found = (
            settings[stage].get(members, [settings[stage]]) if settings[stage] else []
        )
        return [
            {k: v for k, v in step.items() if k != "trim_offsets"} for step in found
        ]

    normalizers = steps("normalizer", "normalizers")
    added = settings["added_tokens"]
    splitters = steps("pre_tokenizer", "pretokenizers")
    if not any(step["type"] == "ByteLevel" for step in splitters):
        raise ValueError("only tokenizers with a byte-level vocabulary are supported")
    if any(
        t[flag]
        for t in added
        for flag in ("single_word", "lstrip", "rstrip", "normalized")
    ):
        raise ValueError("only added tokens that are matched literally are supported")
    special_ids = {token["content"]: token["id"] for token in added}
    by_word = (
        splitters[0] in (_WORD_SPLITTERS[0], _BYTE_SPLITTER)
        and all(step in _WORD_NORMALIZERS for step in normalizers)
        and not any(" " in special for special in special_ids)
    )
    by_pattern = (*normalizers, *splitters) == (*_WORD_NORMALIZERS, *_WORD_SPLITTERS)
    return TokenizerSpec(definition, special_ids, by_word, by_pattern)
