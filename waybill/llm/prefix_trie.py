"""Build a trie of conversation prefixes and count the words that prefix sharing would save.

A conversation may be a branch, whose first turns are replaced by the first turns of a base
conversation. Branch text is never expanded. Each turn is stored and hashed once, and the
fingerprint of a branch's prefix is the product of the fingerprints of the inherited turns and of
its own turns (:mod:`waybill.llm.fingerprints`). Prefixes with equal fingerprints form a node.

Fingerprints can collide, so each prefix also references its last stored turn. When prefixes in the
same node reference different turns, those turns are compared. If the parents and last turns match
in every node, the full prefixes match by induction.

No step iterates over depths or collects all members of a node or all turns of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from waybill.llm.cluster import workspace
from waybill.llm.fingerprints import PRIME, SequenceHasher, sequence_length
from waybill.operators.keys import first_per_key, join_aggregate
from waybill.operators.ordered import count_before, with_running_aggregates, sum_before
from waybill.sources.readers import create_empty_table
from waybill.sources.scratch import materialize

BRANCH_DDL = "conv_id bigint, base_id bigint, head_turns bigint"

_WORD = r"[^\x20\x09-\x0D]+"
_TURN_KEY = ["turn_conv_id", "position"]

# Ties on turn number are broken by this many leading characters of role and text, then by a hash.
_ORDERING_CHARS = 256
# IDs are bucketed into ranges of size 2**_ID_RANGE_BITS before hashing.
_ID_RANGE_BITS = 16
_DIGESTS_PER_BATCH = 8192


def _index_turns(conversations: DataFrame) -> DataFrame:
    """Key each turn by its conversation ID and zero-based ``position`` in that conversation."""
    text_cols = [
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    ]
    sort_prefixes = (column.substr(1, _ORDERING_CHARS) for column in text_cols)
    sort_key = struct("turn", *sort_prefixes, xxhash64(*text_cols))
    turns = conversations.filter(col("conv_id").isNotNull())
    turns = turns.select(col("conv_id").cast("bigint"), sort_key, *text_cols)
    turns = turns.toDF("turn_conv_id", "order", "role", "text")
    indexed = with_running_aggregates(
        turns, ["turn_conv_id"], ["order"], position=count_before(lit(True))
    )
    n_words = regexp_count("text", lit(_WORD)).alias("n_words")
    return materialize(indexed.select(*_TURN_KEY, "role", "text", n_words))


def _resolve_branches(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """Count each conversation's inherited (``borrowed``), replaced (``skipped``) and total turns."""
    turn_counts = turns.groupBy("turn_conv_id").count()
    fields = ["conv_id", "base_id", "head_turns"]
    typed_branches = branches.select(
        *(col(name).cast("bigint").alias(name) for name in fields)
    )
    df = turn_counts.toDF("conv_id", "own_turns")
    df = df.join(
        first_per_key(typed_branches, fields[:1], fields[1:]), "conv_id", "left"
    )
    df = join_aggregate(df, turn_counts.toDF("base_id", "base_turns"), "base_id")

    n_skipped = greatest("head_turns", lit(0))
    n_inherited = least(n_skipped, coalesce("base_turns", lit(0)))
    n_turns = n_inherited + greatest(col("own_turns") - n_skipped, lit(0))
    branch_specs = df.select("conv_id", "base_id", n_skipped, n_inherited, n_turns)
    return materialize(
        branch_specs.toDF("conv_id", "base_id", "skipped", "borrowed", "n_turns")
    )


def _fingerprint_turns(
    turns: DataFrame, branch_specs: DataFrame, hasher: SequenceHasher
) -> DataFrame:
    """Compute three fingerprints per turn: the turn itself (``turn``), all preceding turns in its
    conversation (``all_before``), and the preceding turns that are not skipped (``kept_before``).
    """
    hashed = turns.select(
        *_TURN_KEY, "n_words", hasher.of_item("role", "text").alias("turn")
    )
    joined = materialize(
        hashed.join(branch_specs, col("conv_id") == col("turn_conv_id"))
    )
    positions = {
        "all_before": col("position"),
        "kept_before": col("position") - col("skipped"),
    }
    running_sums = {
        f"{name}_{lane}": sum_before(when(position >= 0, term).otherwise(0))
        for name, position in positions.items()
        for lane, term in enumerate(hasher.terms(col("turn"), position))
    }
    fingerprints = (
        hasher.of_sums(
            position, [col(f"{name}_{lane}") for lane in range(hasher.lanes)]
        ).alias(name)
        for name, position in positions.items()
    )
    summed = with_running_aggregates(
        joined, ["turn_conv_id"], ["position"], **running_sums
    )
    return materialize(summed.select(*joined.columns, *fingerprints))


def _build_prefixes(
    turns: DataFrame, branch_specs: DataFrame, hasher: SequenceHasher
) -> DataFrame:
    """Return one row per conversation prefix, with its ``node``, ``parent`` and last turn."""
    fingerprints = _fingerprint_turns(turns, branch_specs, hasher)
    turn_cols = [*_TURN_KEY, "n_words", "turn"]
    node = hasher.product(col("parent"), col("turn"))

    positions = explode(sequence(lit(0), col("borrowed") - 1)).alias("position")
    base_refs = branch_specs.filter("borrowed > 0").select("*", positions)
    base_turns = fingerprints.select(*turn_cols, col("all_before").alias("parent"))
    heads = base_refs.withColumnRenamed("base_id", "turn_conv_id").join(
        base_turns, _TURN_KEY
    )
    heads = materialize(heads.withColumn("node", node))

    branch_points = heads.filter("position + 1 = borrowed").selectExpr(
        "conv_id", "node AS head"
    )
    tails = (
        fingerprints.filter("position >= skipped")
        .join(branch_points, "conv_id", "left")
        .withColumn("head", coalesce("head", hasher.identity()))
        .withColumn("parent", hasher.product(col("head"), col("kept_before")))
        .withColumn("node", node)
    )
    columns = ["conv_id", "n_turns", "node", "parent", *_TURN_KEY, "n_words"]
    roots = branch_specs.select("conv_id", "n_turns", hasher.identity().alias("node"))
    prefixes = heads.select(columns).union(tails.select(columns))
    prefixes = prefixes.unionByName(roots, allowMissingColumns=True)
    return materialize(prefixes.withColumn("depth", sequence_length(col("node"))))


def _is_sound(prefixes: DataFrame, turns: DataFrame) -> bool:
    """Return whether every node is collision-free: its prefixes have equal parents and last turns."""
    node_refs = materialize(prefixes.select("node", "parent", *_TURN_KEY).distinct())

    def find_duplicate_nodes(df: DataFrame) -> DataFrame:
        return df.groupBy("node").count().filter("count > 1")

    collision_candidates = join_aggregate(
        node_refs, find_duplicate_nodes(node_refs), "node", "left_semi"
    )
    candidate_turns = collision_candidates.join(turns, _TURN_KEY).select(
        "node", "parent", "role", "text"
    )
    return find_duplicate_nodes(candidate_turns.distinct()).count() == 0


def _aggregate_subtrees(prefixes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute ``n_leaves`` and ``saved_tokens`` for each node's subtree.

    A node's metrics are attributed to its member with the lowest ``conv_id``. Each member then sums
    the metrics attributed to it along its path from that node down, so every node in the subtree is
    counted exactly once.
    """
    metrics = {
        "n_leaves": (col("n_ends") == col("n_convs")).cast("bigint"),
        "saved_tokens": (col("n_convs") - 1) * coalesce("n_words", lit(0)),
    }
    join_keys = ["conv_id", "depth"]
    node_metrics = nodes.withColumns(metrics).select(*join_keys, *metrics)
    paths = prefixes.select(*join_keys, "node", (-col("depth")).alias("upwards"))
    paths = materialize(
        paths.join(node_metrics, join_keys, "left").fillna(0, list(metrics))
    )
    descendant_sums = {f"{name}_below": sum_before(col(name)) for name in metrics}
    totals = (F.sum(col(name) + col(f"{name}_below")).alias(name) for name in metrics)
    return (
        with_running_aggregates(paths, ["conv_id"], ["upwards"], **descendant_sums)
        .groupBy("node")
        .agg(*totals)
    )


def _compute_end_digests(prefixes: DataFrame) -> DataFrame:
    """Compute the SHA-256 of the IDs of the conversations that end at each node.

    A digest must be updated sequentially. The IDs are sorted and serialized per range in parallel,
    and each node's ranges are then streamed through the digest in order.
    """
    ids_csv = array_join(sort_array(collect_list("conv_id")).cast("array<string>"), ",")
    id_ranges = (
        prefixes.filter("depth = n_turns")
        .groupBy("node", shiftright("conv_id", _ID_RANGE_BITS).alias("id_range"))
        .agg(ids_csv.alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "id_range")
    )

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for node, node_ranges in groupby(rows, itemgetter("node")):
            digest = hashlib.sha256()
            for i, row in enumerate(node_ranges):
                digest.update(b"," * (i > 0) + row["ids"].encode())
            yield {"node": node, "ends_sha256": digest.hexdigest()}

    def iter_digest_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = iter_digests(batches)
        while chunk := list(islice(rows, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk)

    return id_ranges.mapInArrow(
        iter_digest_batches, "node array<bigint>, ends_sha256 string"
    )


def _describe_nodes(prefixes: DataFrame) -> DataFrame:
    nodes = materialize(
        prefixes.groupBy("node", "parent", "depth").agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            count_if(col("depth") == col("n_turns")).alias("n_ends"),
            F.max("n_words").alias("n_words"),
        )
    )
    parents = nodes.select("node", "conv_id").toDF("parent", "parent_conv_id")
    child_counts = nodes.groupBy("parent").count().toDF("node", "n_children")
    df = nodes.join(parents, "parent", "left")
    for node_stats in (
        child_counts,
        _aggregate_subtrees(prefixes, nodes),
        _compute_end_digests(prefixes),
    ):
        df = df.join(node_stats, "node", "left")
    return df.fillna(
        {"n_children": 0, "ends_sha256": hashlib.sha256().hexdigest()}
    ).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        "ends_sha256",
    )


def prefix_trie(
    conversations: DataFrame,
    branches: DataFrame | None = None,
    lanes: int = 3,
    prime: int = PRIME,
) -> DataFrame:
    """Return one row per trie node (distinct prefix of turns), including the empty root prefix.

    ``conversations`` has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Each row
    of ``branches`` replaces the first ``head_turns`` turns of ``conv_id`` with the first
    ``head_turns`` stored turns of ``base_id`` (all if the base has fewer, none if it is missing).

    A node is identified by ``depth`` and ``conv_id``, the lowest ID among the ``n_convs``
    conversations with that prefix. ``parent_conv_id`` is null for the root, and ``n_children``
    counts direct children. Over the node's subtree, including the node itself, ``n_leaves`` counts
    leaves and ``saved_tokens`` counts the words saved by storing each node's last turn once for all
    its conversations. ``ends_sha256`` is the digest of the ascending, comma-separated IDs of the
    conversations that end at the node.

    A null role or text is treated as empty, and a null ``turn`` sorts first. Turns with the same
    number, including duplicate rows, are all kept and ordered by role and text. Texts are compared
    in full regardless of length. Rows with a null ``conv_id`` and extra columns are ignored. If a
    conversation has multiple branch rows, the one that sorts first is used. Empty input produces no
    rows, not even a root.

    The result is exact: if fingerprints of ``lanes`` sums collide, it retries with more lanes.
    """
    spark = conversations.sparkSession
    if branches is None:
        branches = create_empty_table(spark, BRANCH_DDL)
    with workspace(spark) as persist:
        turns = _index_turns(conversations)
        branch_specs = _resolve_branches(turns, branches)
        max_turns = branch_specs.agg(F.max("n_turns")).first()[0] or 0
        for n_lanes in count(lanes):
            prefixes = _build_prefixes(
                turns, branch_specs, SequenceHasher(max_turns, n_lanes, prime)
            )
            if _is_sound(prefixes, turns):
                return persist(_describe_nodes(prefixes))
