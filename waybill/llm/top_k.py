"""Exact top-k inner product search using the No Random Access (NRA) algorithm.

See Fagin, Lotem and Naor (2001). Candidates are stored as one sorted list per dimension, and the
lists are only scanned sequentially. Query components can have either sign, so each list is scanned
inwards from both ends. An unread component lies between the values at its list's two cursors, which
gives a lower and an upper bound on every candidate's score. A query terminates early once no other
candidate's upper bound reaches the lower bounds of its top ``k``. Exact scores are then computed
only for those ``k``.

Queries and candidates are each hash-partitioned into blocks of bounded size, and every pair of
query block and candidate block is searched within a task. Nothing is broadcast or collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from waybill.llm.cluster import workspace
from waybill.llm.vectors import as_matrix, filter_valid_vectors, max_dimension

BLOCK_ROWS = 4096

# Number of queries that share one scan of the sorted lists.
_QUERIES_PER_SCAN = 512
# Number of queries whose bounds are computed together. Smaller batches have fewer active rows.
_QUERY_BATCH_SIZE = 64
# Fraction of a list that the first step scans from each end.
_INITIAL_SCAN_FRACTION = 1 / 32
# Fraction of the unread entries left after each later step. Steps are large because an entry is
# read once for all queries, whereas each step recomputes bounds for every active (query, row) pair.
_MAX_REMAINING_FRACTION = 1 / 8
# Dtypes, fastest first, each with the magnitude below which it represents every integer exactly.
_EXACT_INTEGER_LIMITS = {np.float32: 2**24, np.float64: 2**53, np.int64: 2**63}


class ScanState(NamedTuple):
    """State of the scan after reading ``depth`` entries of each list.

    Each matrix has one row per candidate. Twice a component's value lies within ``spread`` of
    ``middle``, and is known exactly unless ``unread`` is set.
    """

    depth: int
    unread: np.ndarray
    middle: np.ndarray
    spread: np.ndarray

    def bounds(
        self, queries: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper score bounds, both doubled, for each (query, row) pair."""
        midpoint = queries @ self.middle[rows].T
        radius = np.abs(queries) @ self.spread[rows].T
        return midpoint - radius, np.add(midpoint, radius, out=midpoint)

    def contenders(
        self, queries: np.ndarray, active_pairs: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a mask of active pairs that can still reach the query's ``k``-th best score."""
        rows = np.flatnonzero(active_pairs.any(axis=0))
        is_active = active_pairs.take(rows, axis=1)
        lower, upper = self.bounds(queries, rows)
        np.putmask(lower, ~is_active, lower.min())
        lower.partition(-k, axis=1)
        threshold = lower[:, [-k]]
        is_active &= upper >= threshold
        if self.depth == len(self.unread):
            # The bounds are now exact, so any rows beyond k are ties. Break them by row order.
            tied = is_active & (upper == threshold)
            remaining_slots = k - (is_active & ~tied).sum(axis=1, keepdims=True)
            is_active &= ~tied | (tied.cumsum(axis=1) <= remaining_slots)
        if len(rows) == len(self.unread):
            return is_active
        remaining_pairs = np.zeros_like(active_pairs)
        remaining_pairs[:, rows] = is_active
        return remaining_pairs


class SortedLists:
    """A block of candidates stored as one (row, value) list per dimension, by ascending value."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._rows = np.argsort(vectors, axis=0)
        self._values = np.take_along_axis(vectors, self._rows, axis=0)

    def read(self) -> Iterator[ScanState]:
        """Advance the cursors inwards until they meet, yielding the state after each step.

        The arrays are reused, so each state overwrites the previous one.
        """
        n_rows, n_dims = self._values.shape
        midpoint = np.zeros_like(self._values)
        radius = np.zeros_like(self._values)
        unread = np.ones((n_rows, n_dims), bool)
        low = 0
        high = n_rows
        step = max(1, int(n_rows * _INITIAL_SCAN_FRACTION))
        while low < high:
            positions = np.r_[low : low + step, high - step : high]
            indices = self._rows[positions], np.arange(n_dims)
            midpoint[indices], unread[indices] = 2 * self._values[positions], False
            low, high = low + step, high - step
            lower = self._values[low - 1]
            upper = self._values[high]
            np.copyto(midpoint, lower + upper, where=unread)
            np.multiply(unread, upper - lower, out=radius)
            yield ScanState(min(2 * low, n_rows), unread, midpoint, radius)
            step = max(1, int((high - low) * (1 - _MAX_REMAINING_FRACTION) / 2))

    def best(
        self, queries: np.ndarray, eligible: np.ndarray, k: int
    ) -> tuple[np.ndarray, int]:
        """Return a mask of each query's top ``k`` ``eligible`` rows, and the scan depth reached.

        Ties go to the earlier row. Pruned rows are not evaluated again.
        """
        active_pairs, depth = eligible.copy(), 0
        states = self.read()
        while (
            pending := np.flatnonzero(active_pairs.sum(axis=1, dtype=np.int32) > k)
        ).size:
            state = next(states)
            for batch in _split_batches(pending, _QUERY_BATCH_SIZE):
                active_pairs[batch] = state.contenders(
                    queries[batch], active_pairs[batch], k
                )
            depth = state.depth
        return active_pairs, depth


def _split_batches(indices: np.ndarray, batch_size: int) -> list[np.ndarray]:
    return np.split(indices, range(batch_size, len(indices), batch_size))


def _select_exact_dtype(queries: np.ndarray, candidates: np.ndarray) -> type:
    """Return the fastest dtype that represents every score bound without rounding."""
    max_magnitude = 4 * candidates.shape[1]
    for matrix in (queries, candidates):
        max_magnitude *= max(int(matrix.max(initial=1)), -int(matrix.min(initial=0)))
    return next(
        (
            dtype
            for dtype, limit in _EXACT_INTEGER_LIMITS.items()
            if max_magnitude < limit
        ),
        object,
    )


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own: bool
) -> pa.Table:
    """Return each query's top ``k`` candidates within one block, with their scores."""
    candidates = candidates.sort_by("vec_id")
    n_dims = max(
        max_dimension(queries["embedding"]), max_dimension(candidates["embedding"])
    )
    matrices = [
        as_matrix(table["embedding"], n_dims, np.int64)
        for table in (queries, candidates)
    ]
    query_vectors, candidate_vectors = (
        matrix.astype(_select_exact_dtype(*matrices)) for matrix in matrices
    )
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()

    sorted_lists = SortedLists(candidate_vectors)
    results = []
    for batch in _split_batches(np.arange(len(query_vectors)), _QUERIES_PER_SCAN):
        eligible = (query_ids[batch, None] != candidate_ids) | (not skip_own)
        top_k_mask, _ = sorted_lists.best(query_vectors[batch], eligible, k)
        query_rows, candidate_rows = np.unravel_index(
            np.flatnonzero(top_k_mask), top_k_mask.shape
        )
        scores = (
            query_vectors[batch[query_rows]] * candidate_vectors[candidate_rows]
        ).sum(axis=1)
        results.append([batch[query_rows], candidate_rows, scores.astype(np.int64)])
    query_rows, candidate_rows, scores = np.hstack(results)
    return pa.table(
        {
            "query_id": query_ids[query_rows],
            "query_hash": queries["row_hash"].take(query_rows),
            "vec_id": candidate_ids[candidate_rows],
            "score": scores,
        }
    )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    element_type = vectors.schema["embedding"].dataType.elementType.simpleString()
    if not element_type.endswith("int"):
        raise TypeError(
            f"exact scores need integer components, not {element_type}; quantize them"
        )
    deduplicated = (
        filter_valid_vectors(vectors).filter(col("vec_id").isNotNull()).distinct()
    )
    return deduplicated.withColumn("row_hash", xxhash64("vec_id", "embedding"))


def _block_columns(vectors: DataFrame, block_rows: int) -> tuple[Column, Column]:
    """Return a column with each row's block id, and a column that explodes to all block ids."""
    n_blocks = vectors.count() // block_rows + 1
    all_blocks = explode(sequence(lit(0), lit(n_blocks - 1)))
    return pmod("row_hash", lit(n_blocks)).cast("int"), all_blocks


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs must contain integer vectors, such as from :func:`waybill.llm.vectors.quantize`.
    Ties go to the smaller ``vec_id``. ``skip_own`` excludes candidates with the query's own id. A
    query with fewer than ``k`` candidates returns all of them, so a query with none produces no
    rows, as does an empty input.

    Rows with a null id, vector or component are dropped. Short or empty vectors are zero-padded.
    Rows are deduplicated on id and vector; rows that share only an id are treated as separate
    queries or candidates. Other columns are ignored. Scores are exact, and a score that overflows
    64 bits raises an error.
    """
    if k < 1 or block_rows < 1:
        raise ValueError("k and block_rows must be positive")
    with workspace(candidates.sparkSession) as persist:
        queries, candidates = persist(_deduplicate_vectors(queries)), persist(
            _deduplicate_vectors(candidates)
        )
    query_block, all_query_blocks = _block_columns(queries, block_rows)
    candidate_block, all_candidate_blocks = _block_columns(candidates, block_rows)
    tiled_queries = queries.select(
        "*", query_block.alias("batch"), all_candidate_blocks.alias("block")
    )
    tiled_candidates = candidates.select(
        "*", all_query_blocks.alias("batch"), candidate_block.alias("block")
    )

    tiles = tiled_queries.groupBy("batch", "block").cogroup(
        tiled_candidates.groupBy("batch", "block")
    )
    local_top_k = tiles.applyInArrow(
        lambda query_table, candidate_table: _search_block(
            query_table, candidate_table, k, skip_own
        ),
        "query_id bigint, query_hash bigint, vec_id bigint, score bigint",
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        desc("score"), "vec_id"
    )
    ranked = local_top_k.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")
