"""Tests that the GRU has correct gradients and probabilities and outperforms a unigram baseline."""

from __future__ import annotations

import zlib
from collections import Counter
from math import log, log10

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_unique_text,
    text,
    split_words,
)
from waybill.llm import exponentials, jobs, language_model
from waybill.llm.exponentials import LIMIT, close_exp, rough_exp
from waybill.llm.gru import GruModel, Trainer
from waybill.llm.language_model import (
    ModelSettings,
    is_held_out,
    score_documents,
    train_model,
)

END_SYMBOL = 2


@pytest.fixture
def network():
    model = GruModel(
        np.array([40, 20, 9, 8, 5, 3, 2, 1, 1]), END_SYMBOL, hidden=3, classes=3, seed=0
    )
    model.weights = np.random.default_rng(0).normal(size=len(model.weights))
    return model


def score_texts(model, *texts):
    symbols = np.concatenate([[*seq, END_SYMBOL] for seq in texts]).astype(np.int32)
    return model.log10_likelihoods(
        symbols, np.cumsum([0, *(len(seq) + 1 for seq in texts)])
    )


def test_gradients_match_finite_differences(network):
    texts = [[0, 5, 8], [], [1, 3], [4, 4, 7, 6, 0]]
    targets = np.array(
        [
            [0, 5, 8, END_SYMBOL, END_SYMBOL, 1, 3, END_SYMBOL],
            [4, 4, 7, 6, 0, END_SYMBOL, -1, -1],
        ]
    ).T
    inputs = np.vstack([[END_SYMBOL, END_SYMBOL], targets[:-1].clip(0)])
    gradient, _ = network.gradient(inputs, targets, np.zeros((3, 2)))
    initial_score = score_texts(network, *texts).sum()
    for i in range(len(gradient)):
        network.weights[i] += 1e-6
        numerical_gradient = (
            (initial_score - score_texts(network, *texts).sum()) * log(10) / 1e-6
        )
        network.weights[i] -= 1e-6
        assert gradient[i] == pytest.approx(numerical_gradient, abs=1e-3)


def test_exp_approximations_stay_within_error_bounds():
    values = np.linspace(-LIMIT, LIMIT, 200_001, dtype=np.float32)
    exact = np.exp(values.astype(np.float64))
    assert np.abs(close_exp(values) / exact - 1).max() < 1e-5
    assert (
        1 - 1e-5
        < (rough_exp(values) / exact).min()
        < (rough_exp(values) / exact).max()
        < 1.062
    )


@pytest.mark.parametrize(
    "loops, expected",
    [
        ({"exp": {"ff": {"current": "AVX2"}}}, np.exp),
        ({"exp": {"ff": {"current": "baseline(NEON ASIMD)"}}}, close_exp),
        ({}, close_exp),
    ],
)
def test_selects_numpy_exp_only_when_vectorized(monkeypatch, loops, expected):
    monkeypatch.setattr(exponentials, "opt_func_info", lambda *_: loops)
    assert exponentials.select_exp_function() is expected


@pytest.mark.parametrize("output_scale", [1, 100])
def test_float32_matches_float64_regardless_of_logit_scale(network, output_scale):
    network.layers(network.weights).output[:] *= output_scale
    symbols = np.random.default_rng(2).choice([0, 1, 3, 4, 5, 8], (9, 300))

    def compute_gradient_and_scores(dtype, exp):
        network.weights = network.weights.astype(dtype)
        state = np.zeros((3, 300), dtype)
        gradient, _ = network.gradient(symbols[:-1], symbols[1:], state, exp)
        return gradient, score_texts(network, *symbols)

    ref_gradient, ref_scores = compute_gradient_and_scores(np.float64, np.exp)
    for exp, tolerance in ((close_exp, 1e-4), (rough_exp, 0.02)):
        gradient, scores = compute_gradient_and_scores(np.float32, exp)
        assert scores == pytest.approx(ref_scores, rel=1e-5)
        assert np.linalg.norm(gradient - ref_gradient) < tolerance * np.linalg.norm(
            ref_gradient
        )


def test_scores_are_independent_of_windowing_and_other_documents(network):
    rng = np.random.default_rng(1)
    texts = [rng.choice([0, 1, 3, 4, 8], size) for size in (0, 9000, 17, 3000, 3000)]
    assert score_texts(network, *texts) == pytest.approx(
        [score_texts(network, seq)[0] for seq in texts]
    )


def test_document_probabilities_sum_to_one():
    model = GruModel(np.array([4, 3, 2, 1]), END_SYMBOL, hidden=2, classes=2, seed=0)
    model.weights = np.random.default_rng(0).normal(0, 0.3, len(model.weights))
    model.layers(model.weights).output[[END_SYMBOL, -1], -1] += 3
    texts = prefixes = [[]]
    for _ in range(7):
        prefixes = [[*prefix, symbol] for prefix in prefixes for symbol in (0, 1, 3)]
        texts = texts + prefixes
    assert (10 ** score_texts(model, *texts)).sum() == pytest.approx(1, abs=1e-4)


def test_training_learns_to_recall_an_earlier_symbol():
    model = GruModel(np.array([3, 1, 1, 1]), END_SYMBOL, hidden=8, classes=2, seed=0)
    first_symbols = np.random.default_rng(0).choice([1, 3], 8000)
    symbols = np.ravel([[first, 0, 0, 0, first, END_SYMBOL] for first in first_symbols])
    Trainer(model, 0.03, lanes=16, window=12).learn(symbols)
    match_prob, mismatch_prob = 10 ** score_texts(
        model, [1, 0, 0, 0, 1], [1, 0, 0, 0, 3]
    )
    assert match_prob > 0.35 and mismatch_prob < 0.02


def test_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    result = jobs.score_with_language_model(spark, sample_dir).toPandas()
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 7 == 2 for n in result.doc_id
    ]
    assert set(result.train_tokens) == {result.n_tokens[~result.held_out].sum()}
    held_out = result[result.held_out]
    assert (
        held_out.score.sum() - held_out.base_score.sum()
    ) / held_out.n_tokens.sum() > 0.1


def test_training_is_independent_of_partitioning(spark, sample_dir):
    docs = jobs.read(spark, sample_dir)
    settings = ModelSettings(shard_tokens=2**18)
    gains = []
    for n_partitions in (1, 4, 16):
        model = train_model(
            docs.where(~is_held_out()).repartition(n_partitions), settings
        )
        held_out = score_documents(docs.where(is_held_out()), model)
        gains.append(
            held_out.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        )
    assert gains[0] > 0.1 and gains == pytest.approx([gains[0]] * 3, abs=1e-4)


def reference_log10_likelihood(network, frequencies, symbols):
    """Compute the log10 likelihood symbol by symbol from the textbook GRU equations, in float64."""

    def softsign(values):
        return values / (1 + np.abs(values))

    def log_softmax(logits, index):
        return logits[index] - np.logaddexp.reduce(logits)

    layers = network.layers(network.weights.astype(float))
    n = network.hidden
    sqrt_freqs = np.sqrt(frequencies)
    bins = (
        (np.cumsum(sqrt_freqs) - sqrt_freqs)
        * ModelSettings().classes
        // sqrt_freqs.sum()
    )
    classes = np.unique(bins, return_inverse=True)[1]
    state = np.zeros(n)
    previous = network.end
    total = 0.0
    for symbol in symbols:
        x_proj = layers.input @ [*layers.embedding[previous], 1]
        h_proj = layers.recurrent @ state
        reset, update = np.split(
            0.5 + softsign(x_proj[: 2 * n] + h_proj[: 2 * n]) / 2, 2
        )
        state = update * state + (1 - update) * softsign(
            x_proj[2 * n :] + reset * h_proj[2 * n :]
        )
        symbol_logits, class_logits = np.split(
            layers.output @ [*state, 1], [len(classes)]
        )
        masked_logits = np.where(classes == classes[symbol], symbol_logits, -np.inf)
        total += log_softmax(class_logits, classes[symbol]) + log_softmax(
            masked_logits, symbol
        )
        previous = symbol
    return total / log(10)


def test_trained_model_scores_match_reference_implementation(spark):
    train_rows = [
        (n, text(generate_unique_text(n % 7, 60), generate_unique_text(n, 20)))
        for n in range(1000)
    ]
    rows = [
        train_rows[0],
        (300, text(generate_unique_text(3, 60), generate_unique_text("unseen", 3000))),
        *EDGE_CASE_ROWS[:4],
    ]
    settings = ModelSettings(
        predicted_words=150, shared_words=600, lanes=8, shard_tokens=30_000
    )
    model = train_model(documents(spark, train_rows), settings)

    counts = Counter(
        word.encode() for _, value in train_rows for word in split_words(value)
    )
    top_words = sorted(counts, key=lambda word: (-counts[word], word))[:150]
    freqs = {word: counts[word] + 1 for word in top_words} | dict.fromkeys(
        range(256), 1
    )
    for word in set(counts) - set(top_words):
        freqs[word[-1]] += counts[word] + 1
    freqs[None] = len(train_rows) + 1
    vocabulary = sorted(freqs, key=lambda token: -freqs[token])

    expected = []
    for _, value in rows:
        words = [word.encode() for word in split_words(ascii_lower(value))]
        symbols = [vocabulary.index(w if w in freqs else w[-1]) for w in [*words, None]]
        oov_log_prob = sum(
            log10((counts[w] + 1) / freqs[w[-1]]) for w in words if w not in freqs
        )
        expected.append(
            reference_log10_likelihood(
                model.network, list(map(freqs.get, vocabulary)), symbols
            )
            + oov_log_prob
        )
    scored = sorted(score_documents(documents(spark, rows), model).collect())
    assert [row.score for row in scored] == pytest.approx(expected, rel=1e-4)
    assert scored[0].score > scored[0].base_score + 10


def test_word_counts_are_exact_whether_broadcast_or_joined(strained_spark):
    def tokenize(value):
        return [*split_words(ascii_lower(value)), None]

    train_rows = [
        (n, text(generate_unique_text(n, 9 * n), ["The", "the"])) for n in range(25)
    ] + EDGE_CASE_ROWS
    rows = [*train_rows, (50, text(generate_unique_text("unseen", 20_000)))]
    settings = ModelSettings(predicted_words=5, shared_words=40, rates=())
    model = train_model(documents(strained_spark, train_rows), settings)
    result = score_documents(documents(strained_spark, rows), model).collect()

    counts = Counter(token for _, value in train_rows for token in tokenize(value))
    total = counts.total() + len(counts) + 1
    expected = Counter()
    for doc_id, value in rows:
        freqs = [counts[token] for token in tokenize(value)]
        base_score = sum(log10((count + 1) / total) for count in freqs)
        expected[doc_id, len(freqs), np.count_nonzero(freqs), round(base_score, 4)] += 1
    assert Counter((*row[:3], round(row.base_score, 4)) for row in result) == expected
    # The untrained model is an add-one smoothed unigram model with one unseen word in each of
    # its 256 out-of-vocabulary buckets.
    for row in result:
        untrained_score = row.base_score + row.n_tokens * log10(total / (total + 255))
        assert row.score == pytest.approx(untrained_score, rel=1e-5)


def test_scores_are_independent_of_chunk_size(spark, monkeypatch):
    docs = documents(
        spark,
        [(n, text(generate_unique_text(n % 20, 3 * (n % 20)))) for n in range(90)],
    )
    model = train_model(docs, ModelSettings(predicted_words=50, lanes=4))
    expected = sorted(score_documents(docs, model).collect())
    monkeypatch.setattr(language_model, "_CHUNK_BYTES", 300)
    np.testing.assert_allclose(
        sorted(score_documents(docs, model).collect()), expected, rtol=1e-5
    )


def test_empty_input_trains_uniform_model(spark):
    empty_docs = documents(spark, [])
    model = train_model(empty_docs)
    assert score_documents(empty_docs, model).count() == 0
    scored = score_documents(documents(spark, EDGE_CASE_ROWS), model)
    per_token = scored.select(
        "n_known", "base_score", F.round(expr("score / n_tokens"), 4)
    )
    assert set(per_token.collect()) == {(0, 0.0, round(-log10(257), 4))}
