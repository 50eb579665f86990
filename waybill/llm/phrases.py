"""Find phrases shared between documents, using a seed at every word position.

A seed is the hash of a word n-gram. Most seeds are unique, and most of the rest belong to sequences
that are identical wherever they occur. Such a sequence is a phrase: it ends where its occurrences
branch into different words. One row per phrase occurrence carries the same information as one row
per seed, so a duplicate of a long document takes a single row.

There are too many seeds to store one per row. Instead, each block of documents sends its distinct
seeds as packed binary runs to their hash groups, which report the shared seeds and where they
branch. This limits skew: even a seed found in a third of the corpus reaches its group at most twice
per block. The runs are twice the size of the encoded documents, so the groups are queried in
multiple passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from waybill.llm.chaining import PassageRules
from waybill.llm.cluster import workspace
from waybill.llm.documents import KEY
from waybill.llm.passes import KeyPartition, PassPlanner, column_bytes
from waybill.llm.texts import (
    WordSpans,
    to_binary_array,
    split_batches,
    lengths_to_offsets,
    run_sums,
    mix64,
    text_bytes,
    window_hashes,
)
from waybill.sources.scratch import materialize

CODE_DTYPE = np.dtype("<u4")

_KEY_DDL = ", ".join(f"{name} bigint" for name in KEY)
_RUNS_DDL = "block bigint, group bigint, seeds binary"
_SEEDS_PER_GROUP = 2**19

# A seed has a 30-bit ID within its group. The two low bits flag the sides on which it branches.
_FORKS_BEFORE, _FORKS_AFTER = 2, 1
_SEED_ID_MASK = 2**32 - 4


def encode_documents(texts: DataFrame, rules: PassageRules) -> DataFrame:
    """Encode documents as one hash per word, deduplicate them and materialize them in blocks.

    Documents too short to share a passage are dropped.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, chunk in enumerate(
            split_batches(batches), TaskContext.get().partitionId() << 32
        ):
            words = WordSpans.split(chunk["text"])
            codes = to_binary_array(words.hashes().astype(CODE_DTYPE), words.offsets)
            columns = [
                *chunk.select(KEY).columns,
                np.full(len(codes), block_id),
                words.counts,
                codes,
            ]
            yield pa.record_batch(columns, [*KEY, "block", "n_words", "codes"])

    encoded = texts.mapInArrow(
        encode_batches, f"{_KEY_DDL}, block bigint, n_words bigint, codes binary"
    )
    encoded = encoded.filter(col("n_words") >= rules.shortest_source)
    # Check the IDs first: they are much cheaper to read and usually rule out duplicates.
    if not (_has_duplicate_keys(texts, KEY[:1]) and _has_duplicate_keys(texts, KEY)):
        return materialize(encoded)
    with workspace(texts.sparkSession) as persist:
        encoded = materialize(encoded.withColumn("row", monotonically_increasing_id()))
        first_row_ids = materialize(
            encoded.groupBy(*KEY).agg(F.min("row").alias("row")).select("row")
        )
        planner = PassPlanner(texts.sparkSession, code_bytes(encoded))

        def deduplicate(partition: KeyPartition) -> DataFrame:
            deduplicated = (
                partition.of(encoded, "block")
                .join(first_row_ids, "row", "left_semi")
                .drop("row")
            )
            return deduplicated.repartition("block").sortWithinPartitions("block")

        return planner.store(2 * planner.corpus_bytes, deduplicate, persist)


def _has_duplicate_keys(df: DataFrame, key: list[str]) -> bool:
    return df.groupBy(*key).count().filter("count > 1").count() > 0


def code_bytes(encoded: DataFrame) -> int:
    """Return the total size in bytes of the word codes produced by :func:`encode_documents`."""
    return (encoded.agg(F.sum("n_words")).first()[0] or 0) * CODE_DTYPE.itemsize


class _Seeds:
    """The seeds of a batch of encoded documents. ``at`` holds each seed's word offset in the batch,
    and ``keys`` packs its group into the high 32 bits and its ID within that group into the low 32.
    """

    def __init__(self, encoded: pa.Array, seed_words: int, n_groups: int) -> None:
        data, byte_offsets = text_bytes(encoded)
        self._codes = data.view(CODE_DTYPE)
        self._width = seed_words
        self.offsets = byte_offsets // CODE_DTYPE.itemsize
        doc_indices = np.repeat(
            np.arange(len(encoded), dtype=np.int32), np.diff(self.offsets)
        )
        hashes = window_hashes(mix64(self._codes.astype(np.uint64)), seed_words)
        self.at = np.flatnonzero(
            doc_indices[: len(hashes)] == doc_indices[seed_words - 1 :]
        )
        self.rows, self.hashes = doc_indices[self.at], hashes[self.at]
        self.keys = (
            self.hashes >> 32
        ) * n_groups >> 32 << 32 | self.hashes & _SEED_ID_MASK

    def neighbours(self, indices: np.ndarray) -> np.ndarray:
        """Pack 16-bit hashes of the words before and after each selected seed (0 if absent)."""
        short_codes = self._codes & 0xFFFF
        starts = self.at[indices]
        before = np.roll(short_codes, 1)
        after = np.append(short_codes, short_codes[:1])
        before[self.offsets[:-1]] = after[self.offsets[1:]] = 0
        return before[starts] << 16 | after[starts + self._width]


def _run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def _differing_bits(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduceat(values, starts) ^ np.bitwise_and.reduceat(
        values, starts
    )


def _find_branching_sides(neighbours: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each seed, flag the sides on which neighbouring words differ across its occurrences."""
    diff_bits = _differing_bits(neighbours, starts)
    branch_flags = (diff_bits > 0xFFFF) * _FORKS_BEFORE | (
        diff_bits & 0xFFFF > 0
    ) * _FORKS_AFTER
    return branch_flags.astype(np.uint32)


def _build_seed_queries(
    docs: pa.RecordBatch, seed_words: int, n_groups: int, partition: KeyPartition
) -> Iterator[pa.RecordBatch]:
    """Yield a block's distinct seeds for the groups in ``partition``.

    Each entry packs the seed ID and branch flags into the high 32 bits and the neighbours into the
    low 32. A seed that occurs in multiple documents is emitted twice.
    """
    seeds = _Seeds(docs["codes"], seed_words, n_groups)
    low, high = (
        n_groups * n // partition.total << 32
        for n in (partition.number, partition.number + 1)
    )
    selected = np.flatnonzero((low <= seeds.keys) & (seeds.keys < high))
    if not len(selected):
        return
    order = selected[np.argsort(seeds.keys[selected])]
    keys = seeds.keys[order]
    neighbours = seeds.neighbours(order)
    starts = _run_bounds(keys)[:-1]
    entries = (
        keys[starts] | _find_branching_sides(neighbours, starts)
    ) << 32 | neighbours[starts]
    n_copies = 1 + (_differing_bits(seeds.rows[order], starts) != 0)
    groups = (keys[starts] >> 32).view(np.int64)
    bounds = _run_bounds(groups)
    runs = to_binary_array(
        np.repeat(entries, n_copies), lengths_to_offsets(n_copies)[bounds]
    )
    block_ids = pa.repeat(docs["block"][0], len(runs))
    yield pa.record_batch(
        {"block": block_ids, "group": groups[bounds[:-1]], "seeds": runs}
    )


def _find_duplicate_seeds(runs: pa.Table) -> pa.Table:
    """For each run, return the IDs and branch flags of its seeds that are duplicated in the group."""
    data, byte_offsets = text_bytes(runs["seeds"].combine_chunks())
    entries = data.view("<u8")
    order = np.argsort(entries)
    neighbours, flagged_ids = entries[order].view("<u4").reshape(-1, 2).T
    bounds = _run_bounds(flagged_ids & _SEED_ID_MASK)
    starts, counts = bounds[:-1], np.diff(bounds)
    merged = np.bitwise_or.reduceat(flagged_ids, starts) | _find_branching_sides(
        neighbours, starts
    )

    results = np.empty(len(entries), "<u4")
    is_shared = np.empty(len(entries), bool)
    results[order], is_shared[order] = np.repeat(merged, counts), np.repeat(
        counts > 1, counts
    )
    sizes = run_sums(is_shared, byte_offsets // entries.itemsize)
    shared_seeds = to_binary_array(results[is_shared], lengths_to_offsets(sizes))
    return (
        runs.drop_columns("seeds")
        .append_column("seeds", shared_seeds)
        .filter(sizes > 0)
    )


def _extract_phrases(
    docs: pa.Table, shared_seeds: pa.Table, rules: PassageRules, n_groups: int
) -> pa.Table:
    """Extract the phrases and passage-length seeds of one block."""
    seed_words = rules.seed_words
    span = rules.min_words - rules.seed_words + 1
    seeds = _Seeds(docs["codes"].combine_chunks(), seed_words, n_groups)
    data, byte_offsets = text_bytes(shared_seeds["seeds"].combine_chunks())
    groups = np.repeat(
        shared_seeds["group"].to_numpy(), np.diff(byte_offsets) // 4
    ).astype(np.uint64)
    flagged_keys = groups << 32 | data.view("<u4")
    matches = pc.index_in(seeds.keys, pa.array(flagged_keys >> 2 << 2))
    shared_indices = np.flatnonzero(matches.is_valid())
    branch_flags = flagged_keys[matches.drop_null().to_numpy()]

    doc_indices = seeds.rows[shared_indices].astype(np.int64)
    hashes = seeds.hashes[shared_indices]
    positions = seeds.at[shared_indices] - seeds.offsets[doc_indices]
    position_keys = (doc_indices << 32) + positions
    gaps = np.diff(position_keys, prepend=-(2**32))
    is_phrase_start = (gaps > 1) | (
        branch_flags & _FORKS_BEFORE | np.roll(branch_flags, 1) & _FORKS_AFTER > 0
    )
    bounds = np.append(np.flatnonzero(is_phrase_start), len(shared_indices))
    first_seeds = bounds[:-1]
    last_seeds = bounds[1:] - 1

    cum_coverage = lengths_to_offsets(np.minimum(gaps, seed_words))
    context_bounds = (
        position_keys[first_seeds] - rules.min_words,
        position_keys[last_seeds] + rules.min_words,
    )
    is_dense = (
        np.diff(cum_coverage[position_keys.searchsorted(context_bounds)], axis=0)[0]
        >= rules.least_cover
    )

    long_hashes = window_hashes(hashes, span)
    windows = np.flatnonzero(
        position_keys[span - 1 :] - position_keys[: len(long_hashes)] == span - 1
    )
    long_starts = np.flatnonzero(
        is_phrase_start[windows] | is_phrase_start[windows + span - 1]
    )
    long_first_seeds = windows[long_starts]
    n_windows = np.diff(long_starts, append=len(windows))
    dedup_keys = (
        long_hashes[long_first_seeds].view(np.int64) + doc_indices[long_first_seeds]
    )
    is_first = np.zeros(len(long_first_seeds), bool)
    is_first[np.unique(dedup_keys, return_index=True)[1]] = True

    # A seed is redundant if every window containing it occurred earlier in the same document.
    repeated_windows = windows[np.repeat(~is_first, n_windows)]
    indices = np.arange(len(shared_indices))
    n_repeated = repeated_windows.searchsorted(
        indices, "right"
    ) - repeated_windows.searchsorted(indices - span, "right")
    last_window = np.minimum(
        positions, np.diff(seeds.offsets)[doc_indices] - rules.min_words
    )
    is_redundant = n_repeated > np.maximum(
        last_window - np.maximum(positions - span + 1, 0), 0
    )
    is_candidate = is_dense & (run_sums(~is_redundant, bounds) > 0)

    selected = np.append(first_seeds[is_candidate], long_first_seeds[is_first])
    lengths = (
        np.diff(bounds)[is_candidate] + seed_words - 1,
        n_windows[is_first] + rules.min_words - 1,
    )
    seed_hashes = np.append(
        hashes[first_seeds[is_candidate]], long_hashes[long_first_seeds[is_first]]
    ).view(np.int64)
    columns = [
        positions[selected],
        np.append(*lengths),
        seed_hashes,
        np.arange(len(selected)) >= is_candidate.sum(),
    ]
    doc_keys = docs.select(KEY).take(doc_indices[selected]).columns
    return pa.table(
        [*doc_keys, *columns], [*KEY, "position", "words", "seed", "is_long"]
    )


def find_shared_phrases(
    encoded: DataFrame, rules: PassageRules, planner: PassPlanner
) -> DataFrame:
    """Find and materialize the shared phrases in the output of :func:`encode_documents`.

    Each phrase has a ``position``, ``words`` and ``seed``. Phrases with too few shared seeds nearby
    to form a passage are dropped. Rows flagged ``is_long`` hold the same fields for passage-length
    seeds. Text of that length repeated within a document is reported only at its first occurrence.
    """
    n_groups = planner.corpus_bytes // CODE_DTYPE.itemsize // _SEEDS_PER_GROUP + 1

    def find_shared_seeds(partition: KeyPartition) -> DataFrame:
        def build_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, end in pairwise(_run_bounds(batch["block"].to_numpy())):
                    yield from _build_seed_queries(
                        batch[start:end], rules.seed_words, n_groups, partition
                    )

        return (
            encoded.mapInArrow(build_queries, _RUNS_DDL)
            .groupBy("group")
            .applyInArrow(_find_duplicate_seeds, _RUNS_DDL)
        )

    def extract_partition_phrases(partition: KeyPartition) -> DataFrame:
        docs_by_block, seeds_by_block = (
            partition.of(df, "block").groupBy("block") for df in (encoded, shared_seeds)
        )
        return docs_by_block.cogroup(seeds_by_block).applyInArrow(
            lambda docs, block_seeds: _extract_phrases(
                docs, block_seeds, rules, n_groups
            ),
            f"{_KEY_DDL}, position bigint, words bigint, seed bigint, is_long boolean",
        )

    with workspace(encoded.sparkSession) as persist:
        shared_seeds = planner.store(2 * planner.corpus_bytes, find_shared_seeds)
        return planner.store(
            planner.corpus_bytes + column_bytes(shared_seeds, "seeds"),
            extract_partition_phrases,
            persist,
        )
