"""Tests that running aggregates and ID assignment are exact when groups span many partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, when

from tests.rows import index_by_key, to_tuples, values
from waybill.operators import keys, ordered
from waybill.sources.scratch import materialize


@pytest.fixture(scope="module")
def readings():
    rng = random.Random(7)
    return [
        (
            id,
            "hot" if id % 3 else f"cold{id % 50}",
            rng.randrange(5),
            rng.choice([None, id]),
        )
        for id in rng.sample(range(900), 900)
    ]


@pytest.fixture(scope="module")
def table(scattered_spark, readings):
    schema = "id long, key string, time long, amount long"
    return materialize(scattered_spark.createDataFrame(readings, schema))


def test_only_hot_key_is_split_into_small_ordered_slices(table):
    sliced = ordered.slice_groups(table, ["key"], ["time", "id"])
    rows = sorted(to_tuples(sliced.rows, "key", "time", "id", ordered.SLICE))
    hot_slice_ids = [slice_id for key, _, _, slice_id in rows if key == "hot"]

    assert len(rows) == 900
    assert {slice_id for key, _, _, slice_id in rows if key != "hot"} == {0}
    assert hot_slice_ids == sorted(hot_slice_ids)
    assert set(hot_slice_ids) == set(range(max(hot_slice_ids) + 1))
    assert (
        max(hot_slice_ids.count(slice_id) for slice_id in hot_slice_ids)
        < len(hot_slice_ids) / 4
    )


def test_running_aggregates_match_sequential_computation(table, readings):
    amount = col("amount")
    result = ordered.with_running_aggregates(
        table,
        ["key"],
        ["time", "id"],
        total=ordered.sum_before(amount),
        last=ordered.last_before(amount),
        rare=ordered.last_before(when(col("id") == 1, "seen")),
        following=ordered.next_row("id"),
    )

    expected = {}
    for key in {row[1] for row in readings}:
        group = sorted(
            (time, id, amount)
            for id, row_key, time, amount in readings
            if row_key == key
        )
        total, last, rare = 0, None, None
        for (_, id, amount), next_id in zip(
            group, [row[1] for row in group[1:]] + [None]
        ):
            expected[id] = (total, last, rare, next_id)
            total = total + (amount or 0)
            last = last if amount is None else amount
            rare = "seen" if id == 1 else rare
    assert (
        index_by_key(result, "id", "total", "last", "rare", "following.id") == expected
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_assigns_consecutive_ids_in_order_to_matching_rows_only(
    table, readings, partitions
):
    id_offset = 2**40
    numbered_df = keys.assign_ids(
        table.repartition(partitions),
        ["time", "id"],
        id_offset,
        "new_id",
        col("amount").isNotNull(),
    )
    eligible_rows = sorted(
        (time, id) for id, _, time, amount in readings if amount is not None
    )
    expected = {id: id_offset + rank for rank, (_, id) in enumerate(eligible_rows, 1)}
    assert index_by_key(numbered_df, "id", "new_id") == {
        id: expected.get(id) for id in range(900)
    }


def test_natural_key_resolves_only_on_unique_match(spark):
    source_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, "c"), (4, None)], "line long, zip string"
    )
    lookup_df = spark.createDataFrame(
        [(10, "a"), (11, "b"), (12, "b")], "id long, code string"
    )
    resolved_df = keys.resolve_keys(
        source_df, lookup_df, on="zip", key="code", take="site"
    )
    assert index_by_key(resolved_df, "line", "site", "site_matches") == {
        1: (10, 1),
        2: (None, 2),
        3: (None, 0),
        4: (None, 0),
    }


def test_unseen_returns_new_keys_below_and_above_existing_range(spark):
    assert values(keys.unseen(spark.range(3, 9), spark.range(4, 8), "id"), "id") == [
        3,
        8,
    ]
    assert values(keys.unseen(spark.range(0), spark.range(4, 8), "id"), "id") == []
