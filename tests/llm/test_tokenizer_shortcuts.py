"""Tests that per-word encoding produces the same token IDs as tokenizing the full text."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from waybill.llm.tokenizer import TextEncoder, get_tokenizer_path


def assert_same_ids(tokenizer_json, texts):
    ids, offsets = TextEncoder(tokenizer_json, end_id=0).encode(pa.array(texts))
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for text, actual in zip(texts, np.split(ids, offsets[1:-1]), strict=True):
        assert actual.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            0,
        ], text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encodes_characters_standalone_and_within_words(name):
    characters = list(map(chr, range(0x600)))
    rng = random.Random(0)
    templated_texts = [f"{c} {c}{c} a{c} {c}b Σ{c}Σ" for c in characters]
    random_texts = [
        "".join(rng.choices(characters + [" "] * 400, k=40)) for _ in range(500)
    ]
    assert_same_ids(
        Path(get_tokenizer_path(name)).read_text(encoding="utf-8"),
        templated_texts + random_texts,
    )


def test_encodes_multiword_and_subword_added_tokens():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.add_tokens(["post office", "arce"])
    assert_same_ids(tokenizer.to_str(), ["the post office holds parcels", ""])


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("byte_bpe_50k.json", [505, 220, 50256, 734]),
        ("word_bpe_49k.json", [637, 49407, 1237]),
    ],
)
def test_special_token_literal_encodes_to_its_id(name, expected):
    encoder = TextEncoder(
        Path(get_tokenizer_path(name)).read_text(encoding="utf-8"), end_id=0
    )
    assert encoder.encode(pa.array(["one <|endoftext|> two"]))[0].tolist() == [
        *expected,
        0,
    ]
