"""Tests that SimHash near-duplicate groups match an all-pairs fingerprint comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    generate_unique_text,
    text,
)
from waybill.llm import golay, jobs, simhash


def reference_simhash(doc_text):
    words = corpus.split_words(corpus.ascii_lower(doc_text))
    shingle_starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("radius", [1, 2])
def test_words_within_hamming_radius_share_a_key(radius):
    # The Golay code is linear, so testing one word per syndrome covers all words.
    words = np.arange(2**11) | 0b101100111010 << 11

    def pack_row_keys(values):
        row_indices, keys = golay.fuzzy_keys(values, radius)
        return row_indices << golay.KEY_BITS | keys

    for bits in combinations(range(golay.WORD_BITS), radius):
        flipped_words = words ^ sum(1 << bit for bit in bits)
        shared_keys = np.intersect1d(pack_row_keys(words), pack_row_keys(flipped_words))
        assert len(set(shared_keys >> golay.KEY_BITS)) == len(words)


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(2, 512), (4, 512), (4, 3), (5, 9), (8, 20)]
)
def test_similarity_graph_components_match_brute_force(
    strained_spark, distance, bucket_rows
):
    rng = random.Random(distance)
    fingerprints = {0, -1, -(2**63)}
    for cluster_size in [80] + [4] * 60:
        center = rng.getrandbits(64)
        for _ in range(cluster_size):
            flipped_bits = rng.sample(
                range(64), rng.randint(distance // 2, distance // 2 + 2)
            )
            fingerprints.add((center ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    df = strained_spark.createDataFrame(
        [(value,) for value in fingerprints], "value bigint"
    )
    edges = simhash.build_similarity_edges(
        df.coalesce(2), distance, bucket_rows
    ).collect()
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(
    scattered_spark, tmp_path
):
    base = generate_unique_text("base", 400)
    rows = [
        (n, text(base[: 13 * n], [f"new{n}"], base[13 * n + 1 :])) for n in range(30)
    ]
    rows += [(100 + n, text(generate_unique_text("copied", 30))) for n in range(40)]
    rows += [
        (200, text(generate_unique_text("copied", 30)).replace("k", "K")),
        (201, text(generate_unique_text(1, 20_000))),
    ]
    rows += EDGE_CASE_ROWS
    docs_df = documents(scattered_spark, rows)
    fingerprints = [reference_simhash(doc_text) for _, doc_text in rows]
    components = connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints), 4)
    )

    def get_min_doc_id(fingerprint):
        member_ids = (
            row[0]
            for row, fp in zip(rows, fingerprints)
            if fp in components[fingerprint]
        )
        return min(
            (doc_id for doc_id in member_ids if doc_id is not None), default=None
        )

    result_df = jobs.group_near_duplicates(
        scattered_spark, corpus.write_table(docs_df, tmp_path)
    )
    expected = [
        (row[0], f"{fp:016x}", get_min_doc_id(fp))
        for row, fp in zip(rows, fingerprints)
    ]
    assert collect_row_counts(result_df) == Counter(expected)
    assert len(components[fingerprints[0]]) > 5

    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    actual = [
        (row.doc_id, components[reference_simhash(row.text)])
        for row in deduplicated_df.collect()
    ]
    assert Counter(actual) == Counter(
        {(get_min_doc_id(fp), components[fp]) for fp in fingerprints}
    )
    corpus.assert_columns_preserved(deduplicated_df)


def test_empty_table_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []
