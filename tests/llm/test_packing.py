"""Tests that sequence packing preserves all tokens, respects capacity and is near-optimal."""

from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    generate_unique_text,
    text,
)
from waybill.llm import bin_packing, jobs, packing
from waybill.llm.tokenizer import load_encoder, get_tokenizer_path


def count_gapless_bins(bins, offsets, lengths, capacity):
    loads = Counter()
    for bin_id, offset, length in sorted(zip(bins, offsets, lengths)):
        assert offset == loads[bin_id]
        loads[bin_id] += length
    assert max(loads.values()) <= capacity and sorted(loads) == list(range(len(loads)))
    return len(loads)


def count_planned_bins(lengths, capacity, large_fraction, groups):
    counts = np.bincount(lengths, minlength=capacity + 1)
    bins, offsets = bin_packing.plan_packing(counts, large_fraction, groups).locate(
        np.arange(len(lengths))
    )
    return count_gapless_bins(bins, offsets, sorted(lengths, reverse=True), capacity)


@pytest.mark.parametrize("seed", range(30))
def test_packs_random_lengths_without_gaps_or_overflow(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(1, 80))
    lengths = rng.integers(1, capacity + 1, size=rng.integers(1, 500))
    count_planned_bins(
        lengths, capacity, rng.choice([0.1, 0.25, 1 / 3]), int(rng.integers(1, 20))
    )


def optimal_bin_count(lengths, capacity):
    """Return the minimum number of bins, using dynamic programming over item subsets.

    Each subset stores its minimum bin count and the load of its last bin.
    """
    best = [(1, 0)]
    for subset in range(1, 2 ** len(lengths)):
        candidates = (
            (best[subset ^ 1 << i], n) for i, n in enumerate(lengths) if subset >> i & 1
        )
        best.append(
            min(
                (b, x + n) if x + n <= capacity else (b + 1, n)
                for (b, x), n in candidates
            )
        )
    return best[-1][0]


def test_small_inputs_pack_within_one_bin_of_optimal():
    cases = np.random.default_rng(0).integers(1, 81, (100, 11))
    extra_bins = Counter(
        count_planned_bins(c, 100, 1 / 3, 256) - optimal_bin_count(c.tolist(), 100)
        for c in cases
    )
    assert set(extra_bins) <= {0, 1} and extra_bins[0] >= 90


def test_large_input_packs_within_half_a_percent_of_lower_bound():
    lengths = (
        np.random.default_rng(0).lognormal(6.4, 0.9, 50_000).astype(int) % 2048 + 1
    )
    assert count_planned_bins(lengths, 2048, 1 / 3, 128) <= 1.005 * lengths.sum() / 2048


def test_configurations_beat_best_fit_decreasing_on_its_worst_case():
    # Best-fit decreasing alone needs 1,100 bins here; the optimal packing uses 900.
    lengths = [510] * 600 + [270] * 600 + [260] * 600 + [230] * 1200
    assert count_planned_bins(lengths, 1000, large_fraction=0.2, groups=5) <= 902


@pytest.mark.parametrize("seed", range(10))
def test_best_configuration_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(21, 90, 5)
    values = rng.uniform(-0.1, 1, 5)
    best_value = max(
        values @ n for n in product(range(5), repeat=5) if sizes @ n <= 100
    )
    configuration = bin_packing.find_best_configuration(sizes, values, 100)
    assert sizes @ configuration <= 100 and values @ configuration == pytest.approx(
        best_value
    )


def test_plan_size_does_not_grow_with_item_count():
    counts = np.random.default_rng(0).integers(10**9, size=257) * (np.arange(257) > 0)
    assert len(bin_packing.plan_packing(counts, 1 / 3, 32).length) < 2000


def test_packed_sequences_preserve_all_tokens(scattered_spark):
    spark = scattered_spark
    capacity = 64
    path = get_tokenizer_path("word_bpe_49k.json")
    rows = [
        (n, text(generate_unique_text(n, n % 25))) for n in range(80)
    ] + EDGE_CASE_ROWS
    rows += [
        (100, text(generate_unique_text("long", 9000))),
        (101, "a " * 63),
        (102, "a " * 64),
    ]
    pieces = packing.split_into_pieces(
        documents(spark, rows), load_encoder(spark, path, 0), capacity
    )
    placements = packing.place_pieces(pieces, capacity, groups=4)

    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, value in rows:
        ids = np.array(
            [*tokenizer.encode(value or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            expected[
                doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes()
            ] += 1
    assert (
        collect_row_counts(placements, "doc_id", "piece", "start", "length", "ids")
        == expected
    )

    layout = sorted(
        placements.select("sequence_id", "offset", "length", "ids").collect()
    )
    n_sequences = count_gapless_bins(*list(zip(*layout))[:3], capacity)
    sequences = sorted(packing.assemble_sequences(placements).collect())
    assert (
        len(sequences)
        == n_sequences
        <= sum(row.length for row in layout) / capacity + 4
    )
    assert b"".join(row.ids for row in sequences) == b"".join(row.ids for row in layout)


def test_empty_input_produces_no_sequences(spark):
    assert jobs.compute_packing_layout(documents(spark, [])).count() == 0


def test_rejects_piece_exceeding_capacity(spark):
    pieces = spark.createDataFrame(
        [(1, 0, 9)], "doc_id bigint, piece int, length bigint"
    )
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        packing.place_pieces(pieces, 8)
