"""Quality rules that detect repetition within a document using a word-level suffix array.

Sorting the suffixes groups the occurrences of each repeated phrase into an interval of the array
whose longest common prefix (LCP) is that phrase. The deepest interval containing a word position
gives the longest repeat starting there. Repeats that cannot be extended to the left are maximal.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, size, split, struct

from waybill.llm.documents import doc_id, doc_text
from waybill.llm.texts import WordSpans, lengths_to_offsets, run_sums, make_text_udf

SYMBOLS = b"#*$%&|<>"

_METRICS_DDL = (
    "n_words bigint, word_chars bigint, n_symbols bigint, "
    "n_repeat_words bigint, covered_chars bigint, longest_repeat bigint"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Per-document repetition thresholds. Repeats are measured in words and may self-overlap.

    The base rules require at least ``min_words`` words, with at most ``max_window_percent`` of them
    in repeats of at least ``window_words``. In addition, maximal repeats of at least
    ``min_repeat_words`` may cover at most ``max_covered_fraction`` of the word characters, and no
    repeat may exceed ``max_repeat_words``.
    """

    min_words: int = 20
    window_words: int = 8
    max_window_percent: int = 30
    min_repeat_words: int = 4
    max_covered_fraction: float = 0.35
    max_repeat_words: int = 200


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP length between each suffix and the next.

    The last symbol must be unique. Uses prefix doubling, where each pass sorts only the suffixes
    that are still tied. The LCP lengths are then derived from the ranks saved in each pass.
    """
    suffix_array = np.argsort(symbols)
    keys = symbols[suffix_array]
    tied = np.arange(len(symbols))
    rank = np.empty(len(symbols), np.int32)
    ranks_by_pass = []
    while len(tied):
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[suffix_array[tied]] = np.maximum.accumulate(
            np.where(is_group_start, tied, 0)
        )
        ranks_by_pass.append(rank.copy())
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        suffixes = suffix_array[tied]
        sorted_length = 2 ** (len(ranks_by_pass) - 1)
        keys = rank[suffixes].astype(np.int64) << 32 | rank[suffixes + sorted_length]
        key_order = np.argsort(keys)
        suffix_array[tied], keys = suffixes[key_order], keys[key_order]

    lcp = np.zeros(len(symbols), np.int64)
    candidates = np.flatnonzero(np.diff(symbols[suffix_array]) == 0)
    left = suffix_array[candidates]
    right = suffix_array[candidates + 1]
    for power, rank in reversed(list(enumerate(ranks_by_pass))):
        matches = np.flatnonzero(rank[left] == rank[right])
        left[matches] += 2**power
        right[matches] += 2**power
    lcp[candidates] = left - suffix_array[candidates]
    return suffix_array, lcp


def find_maximal_repeats(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word index and length of each maximal repeat occurrence within each text."""
    n_texts = len(words.counts)
    text_indices = words.text_numbers()
    encoded = words.values.dictionary_encode()
    # Give each text a disjoint alphabet, with the lowest symbol as its end-of-text sentinel.
    alphabet_size = len(encoded.dictionary) + 1
    symbols = text_indices * alphabet_size + encoded.indices.to_numpy() + 1
    symbols = np.insert(symbols, words.offsets[1:], np.arange(n_texts) * alphabet_size)

    suffix_array, lcp = build_suffix_array(symbols)
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, 1))
    repeat_lengths = repeat_lengths[np.arange(len(text_indices)) + text_indices]
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    return starts, repeat_lengths[starts]


def _compute_metrics(texts: pa.Array, rules: RepetitionRules) -> pa.StructArray:
    words = WordSpans.split(texts)
    starts, lengths = find_maximal_repeats(words)

    def build_repeat_mask(min_length: int) -> np.ndarray:
        repeat_ends = np.zeros(len(words.starts), np.int64)
        repeat_ends[starts] = np.where(lengths >= min_length, starts + lengths, 0)
        return np.maximum.accumulate(repeat_ends) > np.arange(len(repeat_ends))

    char_offsets = lengths_to_offsets(words.data & 0xC0 != 0x80)
    word_lengths = char_offsets[words.ends] - char_offsets[words.starts]
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, words.text_numbers()[starts], lengths)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    metrics = {
        "n_words": words.counts,
        "word_chars": run_sums(word_lengths, words.offsets),
        "n_symbols": run_sums(is_symbol.take(words.data), words.byte_offsets),
        "n_repeat_words": run_sums(
            build_repeat_mask(rules.window_words), words.offsets
        ),
        "covered_chars": run_sums(
            word_lengths * build_repeat_mask(rules.min_repeat_words), words.offsets
        ),
        "longest_repeat": longest_repeat,
    }
    return pa.record_batch(metrics).to_struct_array()


def _apply_rules(
    docs: DataFrame, rules: RepetitionRules, *passthrough_cols: Column
) -> DataFrame:
    metrics_udf = make_text_udf(partial(_compute_metrics, rules=rules), _METRICS_DDL)
    metrics = docs.select(*passthrough_cols, metrics_udf(doc_text()).alias("measures"))
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_window_percent * n_words
    within_limits = (
        col("covered_chars") <= rules.max_covered_fraction * col("word_chars")
    ) & (col("longest_repeat") <= rules.max_repeat_words)
    return (
        metrics.select(*metrics.columns[:-1], "measures.*")
        .withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
        .withColumn("kept", ~col("base_failed") & within_limits)
    )


def repetition_report(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return repetition metrics and the ``base_failed`` and ``kept`` flags for each input row.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. Null or empty text scores
    0 on every metric and fails. Rows are evaluated independently, so IDs and duplicate rows have no
    effect, and long texts are never truncated. No shuffle is required.
    """
    lines = F.filter(
        split(doc_text(), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    n_dup_lines = (size(lines) - size(array_distinct(lines))).cast("bigint")
    report = _apply_rules(docs, rules, doc_id(), n_dup_lines.alias("n_dup_lines"))
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    return report.select(
        "doc_id", *base_cols, "kept", "covered_chars", "longest_repeat"
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`repetition_report` flags as ``kept``, unchanged."""
    return (
        _apply_rules(docs, rules, struct("*").alias("row"))
        .filter("kept")
        .select("row.*")
    )
