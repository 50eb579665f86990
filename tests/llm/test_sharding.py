"""Tests that resharding preserves all rows, matches target weights and minimizes data movement."""

from __future__ import annotations

import time
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    generate_unique_text,
    text,
    write_table,
)
from waybill.llm import jobs, sharding
from waybill.llm.flow import min_cost_flow


@pytest.mark.parametrize("seed", range(50))
def test_min_cost_flow_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    sources = rng.integers(4, size=5)
    sinks = rng.integers(4, size=6)
    costs = rng.integers(9, size=(4, 4))
    supplies = np.bincount(sources, minlength=4)
    capacities = np.bincount(sinks, minlength=4)
    default_cost = None if seed % 2 else 4
    costs, flow = costs.clip(0, default_cost), np.zeros((4, 4), int)
    edge_costs = {
        edge: cost for edge, cost in np.ndenumerate(costs) if cost != default_cost
    }
    for edge, amount in min_cost_flow(
        supplies, capacities, edge_costs, default_cost
    ).items():
        flow[edge] = amount
    assert (
        flow.min() >= 0
        and (flow.sum(1) == supplies).all()
        and (flow.sum(0) <= capacities).all()
    )
    assert (flow * costs).sum() == min(
        costs[sources, targets].sum() for targets in permutations(sinks, 5)
    )


def test_min_cost_flow_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="do not fit"):
        min_cost_flow([3], [2], {(0, 0): 0})


def test_plan_for_10k_shards_is_fast_and_moves_only_surplus():
    sizes = np.random.default_rng(0).integers(1, 2 * 10**10, 10_000).tolist()
    files = [
        sharding.ShardFile(n, f"file {n}", 1, size) for n, size in enumerate(sizes)
    ]
    start_time = time.process_time()
    blocks = sharding.plan_blocks(files, sharding.plan_transfers(files, [1] * 12_000))
    assert time.process_time() - start_time < 10 and len(blocks) < 3 * 12_000
    moved_bytes = sum(
        end - start for file, start, end, target in blocks if file != f"file {target}"
    )
    capacity = -(-sum(sizes) // 12_000)
    assert moved_bytes == sum(max(0, size - capacity) for size in sizes)


def test_adding_and_removing_shards_moves_only_surplus(spark, tmp_path):
    docs_df = spark.range(0, 1200, numPartitions=12).selectExpr(
        "id AS doc_id", "space(84) AS text"
    )
    initial = sharding.shards_from_table(
        spark, f"{write_table(docs_df, tmp_path)}/documents.parquet", 3
    )
    expanded = sharding.load_shards(
        spark, sharding.reshard(spark, initial, [1, 1, 1, 1])
    )
    weighted = sharding.load_shards(spark, sharding.reshard(spark, expanded, [1, 0, 3]))
    rerun = sharding.load_shards(spark, sharding.reshard(spark, weighted, [1, 0, 3]))
    assignments = [
        dict(
            sharding.read_shards(spark, shards).select("row.doc_id", "shard").collect()
        )
        for shards in (initial, expanded, weighted)
    ]

    def count_moves(before, after):
        return Counter(
            (before[n], after[n]) for n in range(1200) if before[n] != after[n]
        )

    assert count_moves(*assignments[:2]) == {(0, 3): 100, (1, 3): 100, (2, 3): 100}
    assert count_moves(*assignments[1:]) == {(1, 2): 300, (3, 2): 300}
    assert len(set(initial.files) & set(expanded.files)) == 9
    assert rerun == weighted


def test_assigns_every_row_a_slot_in_balanced_shards(scattered_spark, tmp_path):
    spark = scattered_spark
    output_dir = str(tmp_path / "new shards")
    rows = [
        (n, text(generate_unique_text(n % 40, n % 23))) for n in range(400)
    ] + EDGE_CASE_ROWS
    docs_df = documents(spark, rows)
    source_dir = write_table(docs_df, tmp_path / "old 100% full")
    result_df = jobs.reshard_documents(
        spark, source_dir, output_dir=output_dir, n_shards=7
    )
    encoded = [(doc_id, (value or "").encode()) for doc_id, value in rows]
    assert collect_row_counts(
        result_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == Counter(
        (doc_id, len(value) + 16, zlib.crc32(value), "bytes", None)
        for doc_id, value in encoded
    )
    result_pdf = result_df.toPandas()
    for shard in range(7):
        shard_pdf = result_pdf[result_pdf.shard == shard]
        assert sorted(shard_pdf.slot) == list(range(len(shard_pdf)))
        assert (
            abs(shard_pdf["size"].sum() - result_pdf["size"].sum() / 7)
            <= result_pdf["size"].max()
        )
    stored_df = sharding.read_shards(spark, sharding.load_shards(spark, output_dir))
    assert collect_row_counts(stored_df, "row.*") == collect_row_counts(docs_df)


@pytest.mark.parametrize("rows", [[], [(1, "x" * 3_000_000), (2, None)]])
def test_handles_fewer_documents_than_shards(spark, tmp_path, rows):
    result_df = jobs.reshard_documents(
        spark, write_table(documents(spark, rows), tmp_path)
    )
    assert collect_row_counts(result_df, "doc_id", "slot") == Counter(
        (row[0], 0) for row in rows
    )
