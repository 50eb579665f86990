"""Select documents that resemble a target corpus using importance resampling.

Based on Xie, Santurkar, Ma and Liang, "Data Selection for Language Models via Importance
Resampling" (2023). Unigrams and bigrams are hashed into buckets, and a bucket distribution is fit
to each of the target and raw corpora. A document's weight is its likelihood ratio under the two.
Taking the top k by log weight plus Gumbel noise gives a weighted sample without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    log,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from waybill.llm.cluster import broadcast_model
from waybill.llm.documents import (
    KEY,
    broadcast_if_small,
    doc_id,
    doc_key,
    doc_text,
    id_from_key,
)
from waybill.llm.texts import WordSpans, split_batches, make_text_udf, window_hashes
from waybill.operators.keys import assign_ids
from waybill.sources.scratch import materialize

# Same as the paper. Many more buckets would overfit a small target corpus.
BUCKETS = 10_000


def hash_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every word unigram and bigram."""
    words = WordSpans.split(texts)
    hashes = words.hashes()
    text_indices = words.text_numbers()
    same_text = text_indices[:-1] == text_indices[1:]
    ngrams = np.concatenate([hashes, window_hashes(hashes, 2)[same_text]])
    return (ngrams % n_buckets).view(np.int64), np.concatenate(
        [text_indices, text_indices[1:][same_text]]
    )


def count_ngrams(docs: DataFrame, n_buckets: int = BUCKETS) -> np.ndarray:
    """Count the n-grams in each bucket across all of ``docs``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for chunk in split_batches(batches):
            counts += np.bincount(
                hash_ngrams(chunk["text"], n_buckets)[0], minlength=n_buckets
            )
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": counts[nonempty_buckets]}
        )

    partial_counts = docs.select(doc_text()).mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, n_buckets: int = BUCKETS
) -> np.ndarray:
    """Return the natural log of each bucket's ``target`` to ``raw`` probability ratio.

    The target model is smoothed towards the raw model, so an empty target gives all zeros.
    """
    raw_counts = count_ngrams(raw, n_buckets) + 1
    target_counts = count_ngrams(target, n_buckets)
    raw_probs = raw_counts / raw_counts.sum()
    prior_weight = _fit_prior_weight(target_counts, raw_probs)
    return np.log(
        (target_counts / raw_probs + prior_weight)
        / (target_counts.sum() + prior_weight)
    )


def _fit_prior_weight(counts: np.ndarray, prior: np.ndarray) -> float:
    """Choose the prior's total pseudocount by maximizing the leave-one-out likelihood.

    Too little smoothing would make every document outside a small target corpus look dissimilar.
    """
    observed = counts > 0

    def leave_one_out_log_likelihood(weight: float) -> float:
        probs = (counts[observed] - 1 + weight * prior[observed]) / (
            counts.sum() - 1 + weight
        )
        return counts[observed] @ np.log(probs)

    return max(
        2.0 ** np.arange(int(counts.sum()).bit_length() + 3),
        key=leave_one_out_log_likelihood,
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` appears in ``ids``. Null IDs never match."""
    selected_ids = broadcast_if_small(ids.select(doc_id()))
    return docs.select(doc_id(), doc_text()).join(selected_ids, "doc_id", "left_semi")


def gumbel_noise(seed: int) -> Column:
    """Return standard Gumbel noise that is deterministic for a given seed and document key."""
    uniform = (shiftrightunsigned(xxhash64(lit(seed), *KEY), 12) + 0.5) / 2**52
    return -log(-log(uniform))


def resample(
    docs: DataFrame, log_ratios: np.ndarray, fraction: float, seed: int = 0
) -> DataFrame:
    """Score every document and flag a weighted sample of the given ``fraction``.

    Returns ``doc_id``, ``n_ngrams``, ``log_weight``, ``score`` (log weight per n-gram), ``draw``
    (1-based sampling rank) and ``kept`` (whether it is in the sample) for each input row.

    Null or empty texts have no n-grams and weight 0: their log weight and score are null, and they
    rank last. Texts are never truncated. Duplicate rows get the same noise and consecutive ranks.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must be from 0 to 1")
    broadcast_ratios = broadcast_model(docs.sparkSession, log_ratios)

    def compute_log_weights(texts: pa.Array) -> pa.Array:
        buckets, text_indices = hash_ngrams(texts, len(broadcast_ratios.value))
        counts = np.bincount(text_indices, minlength=len(texts))
        log_weights = np.bincount(
            text_indices, broadcast_ratios.value[buckets], len(texts)
        ).astype(float)
        columns = {
            "n_ngrams": counts,
            "log_weight": pa.array(log_weights, mask=counts == 0),
        }
        return pa.record_batch(columns).to_struct_array()

    weight_udf = make_text_udf(
        compute_log_weights, "n_ngrams bigint, log_weight double"
    )
    weighted_docs = docs.select(
        *doc_key(), weight_udf(doc_text()).alias("weight")
    ).select(*KEY, "weight.*")
    sort_key = coalesce(-(col("log_weight") + gumbel_noise(seed)), lit(float("inf")))
    weighted_docs = materialize(weighted_docs.withColumn("lateness", sort_key))
    n_docs = weighted_docs.count()
    return assign_ids(
        weighted_docs, ["lateness", *KEY], after=0, column="draw", size=n_docs
    ).select(
        id_from_key(col("key_id")).alias("doc_id"),
        "n_ngrams",
        "log_weight",
        try_divide("log_weight", "n_ngrams").alias("score"),
        "draw",
        (col("draw") <= round(fraction * n_docs)).alias("kept"),
    )
