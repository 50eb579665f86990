"""Encode texts with the ``tokenizers`` library, caching the token ids of each distinct word."""

from __future__ import annotations

import json
import os
import re
import string
from functools import cached_property
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from waybill.errors import ConfigurationError
from waybill.llm.texts import (
    to_binary_array,
    is_space,
    lengths_to_offsets,
    run_indices,
    text_bytes,
)
from waybill.sources.files import HadoopPath

ID_TYPE = np.dtype("<u4")

# Larger than the default chunk size, because the fraction of distinct words falls as a chunk grows.
_CHUNK_BYTES = 2**22

# The split pattern of the CLIP family of tokenizers.
_CLIP_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_MAX_CACHED_CHUNKS = 5
_WORDS_PER_CALL = 512

# End of the Latin, Greek and Cyrillic code points. Normalization never merges two of their letters.
_ALPHABETS_END = 0x500


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError("name a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts as token ids, appending ``end_id`` to each text.

    The ids match those from tokenizing the whole text without special tokens. Most tokenizers never
    merge across word boundaries. When that is known to hold, texts are split into words and each
    word's ids are cached. A text that contains an added token is always encoded whole.

    Callers should pass ``chunk_bytes`` of text at a time, and the word cache holds a small multiple
    of that size. A smaller value reduces task memory at the cost of speed.
    """

    def __init__(
        self, definition: str, end_id: int, chunk_bytes: int | None = None
    ) -> None:
        self.definition = definition
        self.end_id = end_id
        self.chunk_bytes = chunk_bytes or _CHUNK_BYTES
        config = json.loads(definition)
        self._by_words = _splits_at_word_boundaries(config)
        self._added = "|".join(
            re.escape(token["content"]) for token in _added_tokens(config)
        )
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids, self._sizes = np.empty(0, ID_TYPE), np.empty(0, np.int32)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _plain_words(self) -> tuple[re.Pattern, dict[int, str]]:
        """A regex for words the pre-tokenizer never splits, and a mapping to the model's alphabet.

        These words consist of letters with an optional leading space. Normalizing and
        pre-tokenizing one takes twice as long as computing its ids, so both steps are precomputed
        per letter instead.
        """
        if not self._by_words:
            return re.compile("(?!)"), {}
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter_map = {}
        for letter in filter(str.isalpha, map(chr, range(_ALPHABETS_END))):
            normalized = (
                letter if normalizer is None else normalizer.normalize_str(letter)
            )
            if len(pre_tokenizer.pre_tokenize_str(f"a{normalized}a")) == 1:
                letter_map[letter] = pre_tokenizer.pre_tokenize_str(normalized)[0][0]
        space = pre_tokenizer.pre_tokenize_str(" a")[0][0].removesuffix("a")
        return re.compile(f" ?[{''.join(letter_map)}]+"), str.maketrans(
            letter_map | {" ": space}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = text_bytes(texts)
        is_boundary = (
            _word_boundaries(data) if self._by_words else np.zeros(len(data) + 1, bool)
        )
        if self._by_words and self._added:
            has_added_token = pc.match_substring_regex(texts, self._added).fill_null(
                False
            )
            for row in np.flatnonzero(has_added_token):
                is_boundary[text_offsets[row] : text_offsets[row + 1]] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = to_binary_array(data, boundaries).dictionary_encode()
        cache_indices = self._remember(words.dictionary)
        codes = words.indices.to_numpy()
        starts = lengths_to_offsets(self._sizes)[cache_indices].take(codes)
        sizes = self._sizes[cache_indices].take(codes)
        ids = self._ids.take(run_indices(starts, sizes))

        offsets = lengths_to_offsets(sizes)[np.searchsorted(boundaries, text_offsets)]
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _remember(self, distinct_words: pa.Array) -> np.ndarray:
        """Tokenize and cache any uncached words, and return each word's cache index."""
        if self._words.nbytes > _MAX_CACHED_CHUNKS * self.chunk_bytes:
            self._forget()
        input_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        raw_words = distinct_words.take(misses).to_numpy(zero_copy_only=False)
        words = np.array([word.decode(errors="replace") for word in raw_words], object)
        is_plain = np.array(list(map(self._plain_words[0].fullmatch, words)), bool)
        misses = np.concatenate([misses[is_plain], misses[~is_plain]])
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        non_plain_words = words[~is_plain]
        batches = np.array_split(
            non_plain_words, len(non_plain_words) // _WORDS_PER_CALL + 1
        )
        results = [self._tokenize_plain(words[is_plain]), *map(self._tokenize, batches)]
        self._words = pa.concat_arrays([self._words, distinct_words.take(misses)])
        self._ids = np.concatenate([self._ids, *(ids for ids, _ in results)])
        self._sizes = np.concatenate([self._sizes, *(sizes for _, sizes in results)])
        return cache_indices

    def _tokenize_plain(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize plain words directly with the model, as a fast path for :meth:`_tokenize`."""
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._plain_words[1]
        ids, offsets = [], [0]
        for word in words:
            ids += [token.id for token in tokenize(word.translate(translation_table))]
            offsets.append(len(ids))
        return np.array(ids, ID_TYPE), np.diff(offsets).astype(np.int32)

    def _tokenize(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the words and the token count of each word."""
        word_list = words.tolist()
        encoding = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
        return np.array(encoding.ids, ID_TYPE), sizes.astype(np.int32)


def load_encoder(
    spark: SparkSession, path: str, end_id: int, chunk_bytes: int | None = None
) -> TextEncoder:
    """Load a tokenizer from a local path or a URI. Executors do not need access to the file."""
    if urlsplit(path).scheme:
        return TextEncoder(HadoopPath(spark, path).read_text(), end_id, chunk_bytes)
    return TextEncoder(Path(path).read_text(encoding="utf-8"), end_id, chunk_bytes)


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets that are guaranteed to be word boundaries.

    A boundary precedes whitespace that follows non-whitespace, or sentence punctuation that follows
    a letter. In UTF-8, non-ASCII whitespace starts with C2, E1, E2 or E3. A missed boundary affects
    only performance.
    """
    is_letter, is_punct = np.zeros((2, 256), bool)
    is_letter[list(string.ascii_letters.encode())] = is_punct[list(b".,;:!?")] = True
    space_mask = is_space(data)
    maybe_space = data <= 0x20
    maybe_space[1:] |= data[:-1] == 0xC2
    maybe_space[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = space_mask[1:] & ~maybe_space[:-1]
    punct_indices = np.flatnonzero(is_punct.take(data[1:])) + 1
    is_boundary[punct_indices] = is_letter[data[punct_indices - 1]]
    return is_boundary


def _added_tokens(config: dict) -> list[dict]:
    return config.get("added_tokens") or []


def _splits_at_word_boundaries(config: dict) -> bool:
    """Check whether the tokenizer splits at every word boundary and encodes words independently."""

    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        step = config.get(stage)
        return [] if step is None else step.get(sequence_key, [step])

    def is_word_local(step: dict) -> bool:
        collapse_whitespace = {
            "type": "Replace",
            "pattern": {"Regex": r"\s+"},
            "content": " ",
        }
        return step["type"] in ("NFC", "Lowercase") or step == collapse_whitespace

    def is_byte_level(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    def splits_words(step: dict) -> bool:
        if step["type"] == "Split":
            keeps_matches = step["behavior"] == "Removed" and step["invert"]
            return step["pattern"] == {"Regex": _CLIP_PATTERN} and keeps_matches
        return is_byte_level(step) and step.get("use_regex", True)

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        all(map(is_word_local, get_steps("normalizer", "normalizers")))
        and not any(token["normalized"] for token in _added_tokens(config))
        and bool(pre_tokenizers)
        and splits_words(pre_tokenizers[0])
        and all(map(is_byte_level, pre_tokenizers[1:]))
    )
