"""Tests that importance resampling favors target-like documents and samples by weight."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise
from math import log

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    generate_unique_text,
    text,
    split_words,
    write_table,
)
from waybill.llm import importance, jobs


def test_predicts_held_out_labels(spark, sample_dir):
    docs = jobs.read(spark, sample_dir)
    labels = jobs.read(spark, sample_dir, "labels")
    is_held_out = col("doc_id") % 4 == 0
    target = importance.filter_by_ids(
        docs, labels.where(~is_held_out & (col("quality") == 1))
    )
    resampled = importance.resample(
        docs, importance.fit_log_ratios(target, docs), fraction=0.85
    )
    held_out = resampled.join(labels.where(is_held_out), "doc_id").toPandas()
    positives, negatives = (held_out[held_out.quality == quality] for quality in (1, 0))
    assert (
        np.mean(positives.score.to_numpy()[:, None] > negatives.score.to_numpy()) > 0.85
    )
    assert np.mean(held_out.kept == held_out.quality) > 0.85


def test_log_weights_sum_over_ngrams_regardless_of_partitioning(spark, strained_spark):
    rows = (
        [(n, text(generate_unique_text(n, n))) for n in range(1, 29)]
        + [(99, text(generate_unique_text(0, 10**5)))]
        + EDGE_CASE_ROWS
    )
    log_ratios = np.random.default_rng(0).normal(size=64)
    resampled = importance.resample(documents(spark, rows), log_ratios, fraction=0.5)
    reordered = importance.resample(
        documents(strained_spark, rows[::-1]), log_ratios, fraction=0.5
    )
    assert collect_row_counts(
        resampled, "doc_id", "draw", "kept"
    ) == collect_row_counts(reordered, "doc_id", "draw", "kept")

    result = sorted(resampled.collect(), key=lambda row: row.draw)
    assert [row.kept for row in result] == [True] * 20 + [False] * 20
    assert [(row.n_ngrams, row.log_weight) for row in result[-4:]] == [(0, None)] * 4
    by_id = {row.doc_id: row for row in result}
    for doc_id, value in rows[:29]:
        ngrams, _ = importance.hash_ngrams(pa.array([value]), 64)
        assert by_id[doc_id].n_ngrams == 2 * len(split_words(value)) - 1
        assert by_id[doc_id].log_weight == pytest.approx(log_ratios[ngrams].sum())


def test_weights_and_sample_ranks_match_reference_ngram_model(spark):
    def extract_ngrams(value):
        return [*split_words(value), *map(" ".join, pairwise(split_words(value)))]

    rng, buckets = random.Random(0), 2**20
    rows = [
        (n, text(rng.choices("abcd", [1 + n % 2 * 5, 1, 1, 1], k=12)))
        for n in range(60)
    ]
    raw, target = (
        Counter(g for _, t in corpus for g in extract_ngrams(t))
        for corpus in (rows, rows[1::2])
    )
    raw_probs = {ngram: (n + 1) / (raw.total() + buckets) for ngram, n in raw.items()}

    def target_prob(ngram, prior, left_out=0):
        smoothed = target[ngram] - left_out + prior * raw_probs[ngram]
        return smoothed / (target.total() - left_out + prior)

    prior = max(
        (2**power for power in range(13)),
        key=lambda prior: sum(
            n * log(target_prob(g, prior, 1)) for g, n in target.items()
        ),
    )
    weights = [
        sum(log(target_prob(g, prior) / raw_probs[g]) for g in extract_ngrams(t))
        for _, t in rows
    ]

    docs = documents(spark, rows)
    log_ratios = importance.fit_log_ratios(docs.where("doc_id % 2 = 1"), docs, buckets)
    result = sorted(
        importance.resample(docs, log_ratios, fraction=0.25, seed=3).collect()
    )
    assert [row.log_weight for row in result] == pytest.approx(weights)
    hashes = dict(
        docs.selectExpr("doc_id", "xxhash64(3, doc_id, xxhash64(text))").collect()
    )
    gumbel_keys = [
        weight - log(-log(hashes[n] % 2**64 / 2**64))
        for n, weight in enumerate(weights)
    ]
    ranks = [sum(other >= key for other in gumbel_keys) for key in gumbel_keys]
    assert [(row.draw, row.kept) for row in result] == [
        (rank, rank <= 15) for rank in ranks
    ]


def test_triple_weight_documents_are_sampled_three_times_as_often(spark):
    docs = spark.range(20_000).selectExpr(
        "id doc_id", "if(id % 2 = 0, 'heavy', 'light') text"
    )
    log_ratios = np.zeros(1024)
    log_ratios[importance.hash_ngrams(pa.array(["heavy"]), 1024)[0]] = np.log(3)
    sampled = importance.resample(docs, log_ratios, fraction=0.05).where("kept")
    assert sampled.where("doc_id % 2 = 0").count() == pytest.approx(745, abs=45)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_keeps_all_documents_when_no_labels_are_usable(spark, tmp_path, rows):
    labels = spark.createDataFrame(
        [(None, None), (904, None)], "doc_id bigint, quality int"
    )
    write_table(labels, tmp_path, "labels")
    result = jobs.select_by_quality(
        spark, write_table(documents(spark, rows), tmp_path)
    ).collect()
    assert [(row.kept, row.log_weight or 0) for row in result] == [(True, 0)] * len(
        rows
    )
