"""Resolve when each new person becomes a client, given requests that depend on one another.

A request that includes a person's address is an *offer* to create that client. If it omits the
address of the other party, who is not an existing client either, it succeeds only if an earlier
request has created that ``required`` person. Such an offer is an *edge* between two people in a
dependency graph, through which client creation propagates forwards in time.

Edges whose required person is known to have been created earlier (``is_grounded``) are resolved
directly with a join. The rest are traversed in time order, each connected component within a single
task, so longer chains need no extra iterations. Another iteration is needed only when a component
exceeds the edge limit per traversal.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, xxhash64

from waybill.functions.logic import is_true
from waybill.operators.components import connected_components
from waybill.operators.keys import join_aggregate
from waybill.operators.ordered import count_before, with_running_aggregates
from waybill.operators.workers import register_pickle_by_value
from waybill.sources.scratch import materialize

register_pickle_by_value(__name__)

# Maximum edges traversed per component in one iteration, which bounds task memory.
MAX_EDGES_PER_TRAVERSAL = 200_000

OFFER_COLUMNS = ["turn", "person", "required"]


def first_introductions(
    offers: DataFrame, links_per_walk: int = MAX_EDGES_PER_TRAVERSAL
) -> DataFrame:
    """Return the turn at which each ``person`` first becomes a client, as ``introduced``.

    ``offers`` should be a stored or materialized table with ``OFFER_COLUMNS``.
    """
    offers = offers.select(OFFER_COLUMNS)
    accepted = offers.filter("required IS NULL")
    edges = offers.filter("required IS NOT NULL")
    while not edges.isEmpty():
        edges = materialize(_pending_edges(edges, _earliest_per_person(accepted)))
        edge_count, resolved_count = edges.agg(
            count("*"), count_if("is_grounded")
        ).first()
        accepted = accepted.union(edges.filter("is_grounded").select(OFFER_COLUMNS))
        if resolved_count in (0, edge_count):
            break
        ranked = _rank_within_component(edges, edge_count, links_per_walk)
        is_within_limit = col("rank") < links_per_walk
        accepted = materialize(accepted.union(_walked(ranked.filter(is_within_limit))))
        edges = ranked.filter(~is_within_limit & ~col("is_grounded")).select(
            OFFER_COLUMNS
        )
    return _earliest_per_person(accepted)


def is_introduced_before_turn() -> Column:
    """Check whether the joined person was ``introduced`` before the row's ``turn``."""
    return is_true(col("introduced") < col("turn"))


def _earliest_per_person(accepted: DataFrame) -> DataFrame:
    return accepted.groupBy("person").agg(F.min("turn").alias("introduced"))


def _pending_edges(edges: DataFrame, known_clients: DataFrame) -> DataFrame:
    """Return the edges that could create their client earlier, flagged with ``is_grounded``."""
    candidates = (
        join_aggregate(edges, known_clients, "person")
        .filter(~is_introduced_before_turn())
        .select(OFFER_COLUMNS)
    )
    joined = join_aggregate(
        candidates, known_clients.withColumnRenamed("person", "required"), "required"
    )
    return joined.select(
        *OFFER_COLUMNS, is_introduced_before_turn().alias("is_grounded")
    )


def _rank_within_component(
    edges: DataFrame, edge_count: int, links_per_walk: int
) -> DataFrame:
    """Add each edge's ``component`` and its ``rank`` within it. Small inputs are not split."""
    if edge_count <= links_per_walk:
        return edges.withColumns({"component": lit(0), "rank": lit(0)})
    # A hash collision is harmless: it only merges two components into the same traversal.
    labels = connected_components(
        edges.select(xxhash64("person"), xxhash64("required"))
    )
    labelled = edges.withColumn("node", xxhash64("person")).join(labels, "node", "left")
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    return materialize(
        with_running_aggregates(
            labelled, ["component"], ["turn"], rank=count_before(lit(True))
        )
    )


def _walked(edges: DataFrame) -> DataFrame:
    """Traverse each component's earliest edges and return those whose dependency is satisfied.

    Later edges cannot affect the result.
    """

    def traverse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_component, created_clients = None, set()
        for batch in batches:
            columns = batch.select(
                ["component", "person", "required", "is_grounded"]
            ).to_pydict()
            accepted_mask = []
            for component, person, required, is_grounded in zip(*columns.values()):
                if component != current_component:
                    current_component = component
                    created_clients = set()
                accepted_mask.append(is_grounded or required in created_clients)
                if accepted_mask[-1]:
                    created_clients.add(person)
            yield batch.filter(pa.array(accepted_mask, pa.bool_()))

    sorted_edges = edges.repartition("component").sortWithinPartitions(
        "component", "turn"
    )
    return sorted_edges.mapInArrow(traverse_partition, edges.schema).select(
        OFFER_COLUMNS
    )
