"""Tests that top-k search over sorted lists exactly matches brute-force scoring."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import write_table
from waybill.llm import jobs
from waybill.llm.top_k import (
    ScanState,
    SortedLists,
    _search_block,
    top_k_inner_products,
)


def embeddings(spark, rows, element_type="bigint"):
    """Build a (vec_id, embedding) DataFrame with extra columns that clash with internal names."""
    ddl = f"vec_id bigint, embedding array<{element_type}>, score int, block int, row_hash int"
    return spark.createDataFrame([(*row, 1, 2, 3) for row in rows], ddl).coalesce(3)


def brute_force_top_k(queries, candidates, k, exclude_self=True):
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if not (exclude_self and vec_id == query_id)
        ]
        results += [
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(results)


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("seed", range(30))
def test_bounds_hold_at_every_depth_and_top_k_is_selected(seed):
    rng = np.random.default_rng(seed)
    size = rng.integers(1, 200)
    dim = rng.integers(1, 9)
    max_abs = rng.choice([1, 3, 500])
    vectors, queries = (
        rng.integers(-max_abs, max_abs + 1, (n, dim)) for n in (size, 12)
    )
    sorted_lists = SortedLists(vectors)
    scores = queries @ vectors.T
    for state in sorted_lists.read():
        lower, upper = state.bounds(queries, np.arange(size))
        assert (lower <= 2 * scores).all() and (2 * scores <= upper).all()
        assert ((~state.unread).sum(axis=0) == state.depth).all()
    assert (lower == upper).all()

    eligible = rng.random(scores.shape) < 0.9
    selected, _ = sorted_lists.best(queries, eligible, 4)
    for query_scores, eligible_mask, selected_mask in zip(scores, eligible, selected):
        ranked = sorted(
            np.flatnonzero(eligible_mask), key=lambda row: (-query_scores[row], row)
        )
        assert set(np.flatnonzero(selected_mask)) == set(ranked[:4])


def test_scan_terminates_early_with_dominant_candidates():
    vectors = np.random.default_rng(0).integers(-10, 10, (2000, 16))
    vectors[[7, 70, 700]] += 500
    selected, depth = SortedLists(vectors).best(
        np.ones((1, 16), int), np.ones((1, 2000), bool), 3
    )
    assert np.flatnonzero(selected).tolist() == [7, 70, 700] and depth < 200


def test_bound_evaluations_stay_low_without_dominant_candidates(monkeypatch):
    rng = np.random.default_rng(2)
    original_bounds = ScanState.bounds
    pair_counts = []
    vectors, queries = (rng.integers(-100, 100, (n, 48)) for n in (3000, 300))

    def spy_bounds(state, query_batch, rows):
        pair_counts.append(len(query_batch) * len(rows))
        return original_bounds(state, query_batch, rows)

    monkeypatch.setattr(ScanState, "bounds", spy_bounds)
    selected, _ = SortedLists(vectors).best(queries, np.ones((300, 3000), bool), 5)
    expected = np.argsort(-queries @ vectors.T, axis=1, kind="stable")[:, :5]
    assert (np.nonzero(selected)[1].reshape(300, 5) == np.sort(expected)).all()
    assert sum(pair_counts) < 3 * selected.size


@pytest.mark.parametrize(
    "size, kind", [(0, "float32"), (255, "float32"), (2**12, "float64")]
)
def test_bounds_use_narrowest_exact_dtype_and_ties_break_by_lowest_id(
    monkeypatch, size, kind
):
    vectors = size - np.random.default_rng(4).integers(0, 2, (400, 64))
    vectors[::5] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    original_bounds = ScanState.bounds
    dtypes = set()
    block = pa.table(
        {"vec_id": range(400), "row_hash": range(400), "embedding": vectors.tolist()}
    )

    def spy_bounds(state, query_batch, candidate_rows):
        lower, upper = original_bounds(state, query_batch, candidate_rows)
        dtypes.add(lower.dtype.name)
        return lower, upper

    monkeypatch.setattr(ScanState, "bounds", spy_bounds)
    actual = _search_block(block.slice(0, 30), block, 5, skip_own=True).drop_columns(
        "query_hash"
    )
    expected = [
        (query, id, score)
        for query, _, id, score in brute_force_top_k(rows[:30], rows, 5)
    ]
    assert sorted(zip(*actual.to_pydict().values())) == sorted(expected)
    assert dtypes == {kind}


def test_many_queries_with_ties_duplicate_ids_and_invalid_rows_match_brute_force(spark):
    vectors = np.random.default_rng(3).integers(-2, 3, (700, 4)).tolist()
    rows = [(n // 2, [*vector, n % 2]) for n, vector in enumerate(vectors)] + [
        (900, [])
    ]
    df = embeddings(
        spark, [*rows, *rows[:9], (None, [9]), (901, None), (902, [1, None])]
    )
    assert collect_sorted(top_k_inner_products(df, df, 3)) == brute_force_top_k(
        rows, rows, 3
    )


@pytest.mark.parametrize("skip_own", [True, False])
def test_many_blocks_with_skewed_vectors_match_brute_force(scattered_spark, skip_own):
    vectors = np.random.default_rng(1).integers(-3, 4, (300, 6))
    vectors[::3] = 3
    rows = list(zip(range(-50, 250), vectors.tolist()))
    input_dfs = (embeddings(scattered_spark, subset) for subset in (rows[::2], rows))
    result_df = top_k_inner_products(*input_dfs, k=7, skip_own=skip_own, block_rows=40)
    assert collect_sorted(result_df) == brute_force_top_k(rows[::2], rows, 7, skip_own)


@pytest.mark.parametrize("size", [2**25, 2**30])
def test_scores_stay_exact_beyond_double_precision(spark, size):
    rows = [(n, [size, size, n % 5, 1]) for n in range(20)]
    df = embeddings(spark, rows)
    assert collect_sorted(top_k_inner_products(df, df, 3)) == brute_force_top_k(
        rows, rows, 3
    )


def test_search_handles_invalid_duplicate_and_ragged_embeddings(
    strained_spark, tmp_path
):
    valid_rows = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (2, []),
        (50, [1.0, 1.0, 9.0]),
        (50, [-1.0, 0.0]),
    ]
    invalid_rows = [
        (100, None),
        (3, [1.0, None]),
        (4, [math.nan]),
        (150, [-math.inf]),
        (None, [9.0]),
    ]
    df = embeddings(strained_spark, valid_rows + valid_rows[:2] + invalid_rows, "float")
    result_df = jobs.search_embeddings(
        strained_spark, write_table(df, tmp_path, "embeddings")
    )
    quantized = [
        (0, [256, -1]),
        (1, [128]),
        (2, []),
        (50, [256, 256, 2304]),
        (50, [-256, 0]),
    ]
    assert collect_sorted(result_df) == brute_force_top_k(
        [quantized[0], *quantized[3:]], quantized, 5
    )


def test_returns_no_rows_without_queries_or_candidates(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1])])
    for queries_df, candidates_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        result_df = top_k_inner_products(queries_df, candidates_df, 5)
        assert (
            result_df.columns == ["query_id", "rank", "vec_id", "score"]
            and not result_df.collect()
        )
    with pytest.raises(TypeError, match="quantize"):
        top_k_inner_products(single_row_df, embeddings(spark, [], "float"), 5)


def test_search_on_sample_table_matches_brute_force(spark, sample_dir):
    records = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    rows = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in records
    ]
    queries = [row for row in rows if row[0] % 50 == 0]
    assert collect_sorted(
        jobs.search_embeddings(spark, sample_dir)
    ) == brute_force_top_k(queries, rows, 5)
