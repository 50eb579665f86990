"""Tests that batched word splitting and tokenization match per-text results."""

from __future__ import annotations

import platform
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import split_words
from waybill.llm.texts import WordSpans, split_batches, window_hashes
from waybill.llm.tokenizer import TextEncoder, get_tokenizer_path

TEXT_FRAGMENTS = [*" \t\n\r\x0b\x00\x1c\x85\xa0   　́aZs1'.,!éΣİ🙂", "'re", "  "]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|EndOfText|>", "<|"]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
)
FAST_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=150
)


@FAST_SETTINGS
@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = WordSpans.split(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word.encode() for text in texts for word in split_words(text)]
    assert words.values.to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


@pytest.mark.parametrize("width", [1, 2, 5, 8])
def test_window_hashes_match_only_for_equal_windows(width):
    values = np.random.default_rng(0).integers(2**32, size=3, dtype=np.uint64)
    sequence = values[np.random.default_rng(1).integers(3, size=3000)]
    windows = [tuple(sequence[i : i + width]) for i in range(len(sequence) - width + 1)]
    hashes = window_hashes(sequence, width).tolist()
    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )


def test_split_batches_keeps_texts_intact():
    batch = pa.record_batch({"text": ["aaa", None, "bb", "c" * 20, "d"]})
    chunks = [chunk["text"].to_pylist() for chunk in split_batches([batch], 5)]
    assert chunks == [["aaa", None, "bb"], ["c" * 20], ["d"]]


def resident_mb():
    return (
        int(Path("/proc/self/status").read_text().partition("RssAnon:")[2].split()[0])
        / 1024
    )


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="other C libraries cannot be asked"
)
def test_releases_freed_memory_to_os_after_last_chunk():
    for _ in split_batches([pa.record_batch({"text": ["a"]})]):
        # Fragment the heap: 2 MB of live arrays are interleaved with 98 MB of freed ones.
        live_arrays = [np.ones(2**16, np.uint8) for _ in range(1600)][49::50]
        rss_before_trim = resident_mb()
    assert len(live_arrays) == 32 and resident_mb() < rss_before_trim - 60


@cache
def tokenizer_and_encoder(name, joins_words):
    tokenizer = Tokenizer.from_str(
        Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    )
    if joins_words:
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=True, use_regex=False
        )
    return tokenizer, TextEncoder(tokenizer.to_str(), end_id=2)


@pytest.mark.parametrize(
    "kind",
    [
        ("byte_bpe_50k.json", False),
        ("word_bpe_49k.json", False),
        ("byte_bpe_50k.json", True),
    ],
)
@FAST_SETTINGS
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(kind, texts):
    tokenizer, encoder = tokenizer_and_encoder(*kind)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
