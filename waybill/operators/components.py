"""Distributed connected components, and the two client groupings built on them.

The algorithm is randomised contraction (Boegeholz, Brand and Todor, ICDE 2020). In each iteration
every node merges into the neighbour with the lowest random priority. This shrinks the graph by a
constant factor regardless of topology, so even long chains need only O(log n) iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from waybill.functions.money import TOTAL
from waybill.operators.keys import join_aggregate
from waybill.operators.workers import register_pickle_by_value
from waybill.sources.catalog import PARTY_COLUMNS
from waybill.sources.scratch import materialize

register_pickle_by_value(__name__)

# A task simplifies about this many edges at a time, which bounds its memory.
EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the id of a representative node.

    ``edges`` has two ``bigint`` columns. Direction, duplicate edges and self-loops are ignored.
    """
    edges = edges.toDF("a", "b").filter(col("a") != col("b"))
    mappings: list[DataFrame] = []
    while True:
        seed = len(mappings)
        star_edges = materialize(_simplify_edges_locally(edges, seed, edges_per_chunk))
        mappings.append(materialize(_merge_targets(star_edges, seed)))
        edges = materialize(_contract_edges(star_edges, mappings[-1]))
        if edges.isEmpty():
            break

    # Later iterations have fewer nodes, so composing the mappings in reverse keeps each join small.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = materialize(labels).toDF("component", "_final")
        labels = mapping.join(final_labels, "component", "left").select(
            "node", coalesce("_final", "component").alias("component")
        )
    return labels


def _priority(node: str, seed: int) -> Column:
    """Return a random node priority. Hashing one 64-bit value is one-to-one, so it has no ties."""
    return xxhash64(lit(seed), node)


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = when(
        _priority("a", seed) < _priority("b", seed), col("a")
    ).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("winner")
    )
    target = min_by("winner", _priority("winner", seed))
    return candidates.groupBy("node").agg(target.alias("component"))


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    # Column b holds the star centres. Their leaves mostly merge into the same few nodes, so
    # deduplicating first avoids skew in the join on b, even for a very large star.
    partly_contracted = (
        edges.join(targets.toDF("a", "_a"), "a").select("_a", "b").distinct()
    )
    return (
        partly_contracted.join(targets.toDF("b", "_b"), "b")
        .filter(col("_a") != col("_b"))
        .select(least("_a", "_b").alias("a"), greatest("_a", "_b").alias("b"))
        .distinct()
    )


def _simplify_edges_locally(
    edges: DataFrame, seed: int, edges_per_chunk: int
) -> DataFrame:
    """Rewrite each partition's edges as star graphs with the same connectivity before shuffling."""

    def simplify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            num_edges += batch.num_rows
            if num_edges >= edges_per_chunk:
                yield _to_star_edges(pa.Table.from_batches(chunk))
                chunk, num_edges = [], 0
        if chunk:
            yield _to_star_edges(pa.Table.from_batches(chunk))

    with_priorities = edges.select("a", "b", _priority("a", seed), _priority("b", seed))
    return with_priorities.mapInArrow(simplify_partition, "a bigint, b bigint")


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Link every node directly to the lowest-priority node in its local connected component."""
    a, b, a_priority, b_priority = (column.to_numpy() for column in edges.columns)
    priorities = np.concatenate([a_priority, b_priority])
    _, first_indices, ranks = np.unique(
        priorities, return_index=True, return_inverse=True
    )
    nodes = np.concatenate([a, b])[first_indices]
    root = merge_roots(np.arange(len(nodes)), *np.split(ranks, 2))
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch({"a": nodes[leaves], "b": nodes[root[leaves]]})


def merge_roots(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find over the index pairs. ``root`` maps each index to its set's lowest member."""
    while (is_disjoint := root[left] != root[right]).any():
        left = root[left[is_disjoint]]
        right = root[right[is_disjoint]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, compressed := root[root]):
            root = compressed
    return root


def _with_component(members: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add ``component`` to each member. Members without edges form singleton components."""
    labels = connected_components(edges).withColumnRenamed("node", key)
    labelled = members.join(labels, key, "left")
    return materialize(labelled.withColumn("component", coalesce("component", key)))


def duplicate_client_clusters(clients: DataFrame) -> DataFrame:
    """Transitively cluster clients that have the same name and share a phone or an address."""
    phone_edges, address_edges = (
        _edges_by_contact(clients, contact) for contact in ("phone", "address")
    )
    members = _with_component(
        clients.select("id"), "id", phone_edges.union(address_edges)
    )
    clusters = members.groupBy("component").agg(
        F.min("id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return join_aggregate(members, clusters, "component").drop("component")


def _edges_by_contact(clients: DataFrame, contact_column: str) -> DataFrame:
    """Link each client to the lowest id with the same name and contact, not to every match."""
    match_key = ["last_name", "first_name", contact_column]
    with_contact = clients.filter(col(contact_column) != "").select("id", *match_key)
    groups = with_contact.groupBy(*match_key).agg(
        F.min("id").alias("lowest"), count("*").alias("size")
    )
    duplicate_groups = groups.filter(col("size") > 1)
    return join_aggregate(with_contact, duplicate_groups, match_key, "inner").select(
        "id", "lowest"
    )


def correspondence_groups(parcels: DataFrame) -> DataFrame:
    """Group clients connected by parcels, and add each group's size and revenue."""
    sender, recipient = (col(name).alias("client_id") for name in PARTY_COLUMNS)
    value = col("declared_value")
    party_revenues = array(
        struct(sender, value.alias("revenue")),
        struct(recipient, lit(0).alias("revenue")),
    )
    clients = parcels.select(inline(party_revenues)).groupBy("client_id")
    members = _with_component(
        clients.agg(F.sum("revenue").alias("revenue")),
        "client_id",
        parcels.select(*PARTY_COLUMNS),
    )
    groups = members.groupBy("component").agg(
        F.min("client_id").alias("group_id"),
        count("*").alias("group_size"),
        F.sum("revenue").cast(TOTAL).alias("group_revenue"),
    )
    return join_aggregate(members, groups, "component").drop("component", "revenue")
