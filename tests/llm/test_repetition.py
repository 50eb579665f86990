"""Tests that suffix array repetition metrics match brute-force n-gram counts."""

from __future__ import annotations

import random
from collections import Counter
from itertools import count
from os.path import commonprefix

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    collect_row_counts,
    documents,
    generate_unique_text,
    text,
    split_words,
)
from waybill.llm import repetition


def find_repeated_positions(words, width):
    ngrams = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
    counts = Counter(ngrams)
    return {
        i + k
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(width)
    }


def brute_force_metrics(doc_id, value):
    words = split_words(value)
    lines = [line for line in (value or "").split("\n") if split_words(line)]
    n_chars = sum(map(len, words))
    n_repeated = len(find_repeated_positions(words, 8))
    n_repeated_chars = sum(len(words[i]) for i in find_repeated_positions(words, 4))
    longest_repeat = (
        next(width for width in count(1) if not find_repeated_positions(words, width))
        - 1
    )
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    passes_filters = (
        not failed and n_repeated_chars <= 0.35 * n_chars and longest_repeat <= 200
    )
    n_symbols = sum(map((value or "").count, "#*$%&|<>"))
    base_metrics = (
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )
    return doc_id, *base_metrics, passes_filters, n_repeated_chars, longest_repeat


@pytest.mark.parametrize("seed", range(20))
def test_suffix_and_lcp_arrays_match_brute_force(seed):
    symbols = [*random.Random(seed).choices(range(1, 2 + seed % 3), k=5 * seed), 0]
    suffix_array, lcp = repetition.build_suffix_array(np.array(symbols))
    suffixes = [symbols[i:] for i in suffix_array]
    assert suffixes == sorted(symbols[i:] for i in range(len(symbols)))
    assert lcp[:-1].tolist() == [
        len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]


def test_metrics_match_brute_force(strained_spark):
    rng = random.Random(0)
    alphabets = (
        ["a ", "é "],
        ["x\n", "y\n", " \n", "#| "],
        ["A ", "a ", "b\r\n", "<c>\t"],
    )
    rows = [
        (n, "".join(rng.choices(alphabets[n % 3], k=2 * n))) for n in range(60)
    ] + EDGE_CASE_ROWS
    report = repetition.repetition_report(documents(strained_spark, rows))
    assert collect_row_counts(report) == Counter(
        brute_force_metrics(*row) for row in rows
    )


def test_drops_documents_just_past_each_threshold(spark):
    def make_repeated_text(n_repeated, n_unique):
        return text(
            generate_unique_text("again", n_repeated),
            generate_unique_text("fresh", n_unique),
            generate_unique_text("again", n_repeated),
        )

    repeated_4grams = text(
        *([word, "la", "lala", "lalala", "lalalala"] for word in map(str, range(30)))
    )
    valid = {
        1: text(generate_unique_text(1, 20)),
        2: make_repeated_text(15, 70),
        3: make_repeated_text(200, 2000),
        4: text(generate_unique_text(4, 10**5)),
    }
    invalid = {
        5: text(generate_unique_text(1, 19)),
        6: make_repeated_text(15, 69),
        7: make_repeated_text(201, 2000),
        8: repeated_4grams,
    }
    rows = [*valid.items(), *invalid.items(), (9, "ha " * 800_000), *EDGE_CASE_ROWS]
    result = repetition.drop_repetitive(documents(spark, rows)).cache()
    assert collect_row_counts(result, "doc_id", "text") == Counter(valid.items())
    assert_columns_preserved(result)


def test_empty_input_produces_empty_report(spark):
    assert repetition.repetition_report(documents(spark, [])).collect() == []
