"""Tests that interdependent registrations resolve in few passes and match sequential processing."""

from __future__ import annotations

import random

import pytest

from tests import seed
from tests.rows import index_by_key, client, parcel, registration, tracking
from waybill.operators import introductions
from waybill.sources.scratch import materialize


def client_without_address(id):
    return client(id, address=None)


@pytest.fixture
def calls_of(monkeypatch):
    def spy_on(module, name):
        calls, original = [], getattr(module, name)
        monkeypatch.setattr(
            module,
            name,
            lambda *args, **kwargs: calls.append(name) or original(*args, **kwargs),
        )
        return calls

    return spy_on


def test_components_are_traversed_independently_and_large_ones_in_chunks(
    scattered_spark, calls_of
):
    traversal_calls = calls_of(introductions, "_walked")
    rng = random.Random(0)
    edges = [
        (f"{c} {n}", f"{c} {n - 1}" if n else None)
        for n in range(40)
        for c in range(30)
    ]
    edges += [(f"long {n}", f"long {n - 1}" if n else "0 0") for n in range(70)]
    edges += [(f"fan {n}", "long 69") for n in range(1500)]
    edges += [
        (f"web {rng.randrange(30)}", f"web {rng.randrange(30)}") for _ in range(50)
    ]
    candidates = [
        (-1, "web 0", None),
        *((seq_no, *edge) for seq_no, edge in enumerate(edges)),
    ]

    expected = {}
    for seq_no, person, dependency in candidates:
        if dependency is None or dependency in expected:
            expected.setdefault(person, seq_no)
    candidates_df = materialize(
        scattered_spark.createDataFrame(
            candidates, introductions.OFFER_COLUMNS
        ).coalesce(2)
    )
    result = introductions.first_introductions(candidates_df, links_per_walk=60)
    assert (
        index_by_key(result, "person", "introduced") == expected
        and len(traversal_calls) == 2
    )
