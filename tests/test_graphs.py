"""Tests for connected components and shortest paths on graphs that need many iterations."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest

from tests.rows import index_by_key, create_df, leg, parcel
from waybill.operators.components import connected_components
from waybill.operators.transit import fastest_route_times


def test_finds_connected_components_spanning_multiple_partitions(scattered_spark):
    rng = random.Random(3)
    nodes = rng.sample(range(-(2**50), 2**50), 400)
    chain = nodes[:250]
    star = nodes[250:380]
    ring = nodes[380:398]
    pair = nodes[398:]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        *pairwise([*ring, ring[0]]),
        *[tuple(pair)] * 50,
        (7, 7),
    ]
    rng.shuffle(edges)

    edges_df = scattered_spark.createDataFrame(edges, "one bigint, other bigint")
    labels = index_by_key(
        connected_components(edges_df, edges_per_chunk=10), "node", "component"
    )
    components = {
        frozenset(n for n in labels if labels[n] == label) for label in labels.values()
    }
    assert components == {
        frozenset(component) for component in (chain, star, ring, pair)
    }


@pytest.mark.parametrize(
    "max_broadcast_links", [100, 0], ids=["small network", "large network"]
)
def test_fastest_route_minimises_duration_then_leg_count(spark, max_broadcast_links):
    edges = [
        (1, 2, 10),
        (1, 2, 99),
        (2, 3, 10),
        (1, 3, 20),
        (3, 4, 0),
        (4, 3, 0),
        (4, 5, 1),
    ]
    edges += [(1, 5, 50), (1, 6, None), (1, 6, -1), (6, 1, 5)]
    legs = create_df(
        spark, "route_segments", [leg(id, *edge) for id, edge in enumerate(edges)]
    )
    parcels = create_df(
        spark, "parcels", [parcel(id, arrival=id) for id in range(1, 8)]
    )

    routes = fastest_route_times(parcels, legs, max_broadcast_links)
    assert routes.dtypes[-2:] == [("minutes", "bigint"), ("legs", "int")]
    assert index_by_key(routes, "arrival_department_id", "minutes", "legs") == {
        1: (0, 0),
        2: (10, 1),
        3: (20, 1),
        4: (20, 2),
        5: (21, 3),
        6: (None, None),
        7: (None, None),
    }
