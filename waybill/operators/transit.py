"""Shortest paths by transit time through the leg network, for each route used by parcels."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from waybill.operators.keys import first_per_key
from waybill.operators.workers import register_pickle_by_value
from waybill.sources.catalog import ROUTE_COLUMNS
from waybill.sources.scratch import materialize

register_pickle_by_value(__name__)

# Graphs with up to this many edges (a few megabytes) are broadcast to the executors.
MAX_BROADCAST_EDGES = 200_000

_AdjacencyList = dict[int, list[tuple[int, int]]]


def fastest_route_times(
    parcels: DataFrame, legs: DataFrame, max_broadcast_edges: int = MAX_BROADCAST_EDGES
) -> DataFrame:
    """Return each used route's minimum total ``minutes`` and the fewest ``legs`` that achieve it.

    Both are null if no path exists. Legs with a null or negative duration are ignored.
    """
    routes = parcels.groupBy(*ROUTE_COLUMNS).agg(count("*").alias("parcels_count"))
    edges = materialize(
        legs.filter(col("expected_minutes") >= 0)
        .groupBy(*ROUTE_COLUMNS)
        .agg(F.min("expected_minutes").cast("bigint"))
        .toDF("via", "onward", "leg_minutes")
    )
    if edges.count() <= max_broadcast_edges:
        return _shortest_paths_broadcast(routes, edges)
    return routes.join(_shortest_paths_by_joins(routes, edges), ROUTE_COLUMNS, "left")


def _shortest_paths_broadcast(routes: DataFrame, edges: DataFrame) -> DataFrame:
    """Broadcast the graph and run Dijkstra once per departure in each range partition of routes."""
    adjacency: _AdjacencyList = defaultdict(list)
    for src, dst, minutes in edges.collect():
        adjacency[src].append((dst, minutes))
    broadcast_graph = routes.sparkSession.sparkContext.broadcast(dict(adjacency))

    def add_transit_times(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        get_path_costs = lru_cache(maxsize=1)(
            lambda source: _dijkstra(broadcast_graph.value, source)
        )
        for batch in batches:
            endpoints = zip(*(batch[name].to_pylist() for name in ROUTE_COLUMNS))
            costs = [
                get_path_costs(source).get(target, (None, None))
                for source, target in endpoints
            ]
            minutes = pa.array([minutes for minutes, _ in costs], pa.int64())
            leg_counts = pa.array([leg_count for _, leg_count in costs], pa.int32())
            yield batch.append_column("minutes", minutes).append_column(
                "legs", leg_counts
            )

    sorted_routes = routes.repartitionByRange(*ROUTE_COLUMNS).sortWithinPartitions(
        *ROUTE_COLUMNS
    )
    return sorted_routes.mapInArrow(
        add_transit_times, f"{routes.schema.toDDL()}, minutes bigint, legs int"
    )


def _dijkstra(graph: _AdjacencyList, source: int) -> dict[int, tuple[int, int]]:
    """Return the minimum (minutes, legs) cost to every department reachable from ``source``."""
    costs: dict[int, tuple[int, int]] = {}
    queue = [(0, 0, source)]
    while queue:
        minutes, leg_count, department = heapq.heappop(queue)
        if department not in costs:
            costs[department] = (minutes, leg_count)
            for neighbour, leg_minutes in graph.get(department, ()):
                heapq.heappush(queue, (minutes + leg_minutes, leg_count + 1, neighbour))
    return costs


def _shortest_paths_by_joins(routes: DataFrame, edges: DataFrame) -> DataFrame:
    """Find shortest paths without a broadcast by relaxing edges with joins until no path improves."""
    departure_col, arrival_col = ROUTE_COLUMNS
    best_paths = (
        routes.select(departure_col)
        .distinct()
        .withColumns(
            {
                arrival_col: col(departure_col),
                "minutes": lit(0).cast("bigint"),
                "legs": lit(0),
                "is_new": lit(True),
            }
        )
    )
    while not (frontier := best_paths.filter("is_new")).isEmpty():
        extended_paths = frontier.join(edges, col(arrival_col) == col("via")).select(
            departure_col,
            col("onward").alias(arrival_col),
            (col("minutes") + col("leg_minutes")).alias("minutes"),
            (col("legs") + 1).alias("legs"),
            "is_new",
        )
        candidates = best_paths.withColumn("is_new", lit(False)).unionByName(
            extended_paths
        )
        best_paths = materialize(
            first_per_key(candidates, ROUTE_COLUMNS, ["minutes", "legs", "is_new"])
        )
    return best_paths.drop("is_new")
