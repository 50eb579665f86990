"""Pack documents into fixed-length training sequences, splitting only those that are too long."""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from waybill.llm.bin_packing import plan_packing
from waybill.llm.cluster import resolve_output_folder, broadcast_model, workspace
from waybill.llm.documents import broadcast_if_small, doc_id, doc_text
from waybill.llm.passes import KeyPartition, PassPlanner
from waybill.llm.texts import (
    to_binary_array,
    split_batches,
    lengths_to_offsets,
    run_indices,
)
from waybill.llm.tokenizer import TextEncoder
from waybill.operators.keys import assign_ids
from waybill.sources.scratch import materialize

_LOG = logging.getLogger(__name__)

_ID_BYTES = 4


def split_into_pieces(
    docs: DataFrame, encoder: TextEncoder, capacity: int
) -> DataFrame:
    """Tokenize each row and split it into pieces of ``capacity`` tokens plus any remainder.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (offset in the document), ``length``, and
    ``ids`` as little-endian uint32. A null or empty text yields one piece containing only the end
    token. Rows are processed independently, so document ids may be null or duplicated.
    """
    broadcast_encoder = broadcast_model(docs.sparkSession, encoder)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, broadcast_encoder.value.chunk_bytes):
            ids, offsets = broadcast_encoder.value.encode(chunk["text"])
            n_tokens = np.diff(offsets)
            n_pieces = (n_tokens + capacity - 1) // capacity
            row_indices = np.repeat(np.arange(chunk.num_rows), n_pieces)
            piece_indices = run_indices(0, n_pieces)
            lengths = np.minimum(
                capacity, n_tokens[row_indices] - piece_indices * capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
                }
            )

    return docs.select(doc_id(), doc_text()).mapInArrow(
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def place_pieces(
    pieces: DataFrame, capacity: int, large_fraction: float = 1 / 3, groups: int = 256
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Packing is
    solved globally, but only the length histogram is collected to the driver; see
    :mod:`waybill.llm.bin_packing`. Pieces of equal length are assigned in id order.
    """
    with workspace(pieces.sparkSession) as keep:
        pieces = keep(pieces)
    counts = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length"))
    for length, count in pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        counts[length] = count
    plan = plan_packing(counts, large_fraction, groups)

    @arrow_udf("sequence_id bigint, offset bigint")
    def locate(ranks: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            plan.locate(ranks.to_numpy()), ["sequence_id", "offset"]
        )

    sort_keys = {
        "room": capacity - col("length"),
        "doc_id": col("doc_id"),
        "piece": col("piece"),
        "content": xxhash64("*"),
    }
    keyed = pieces.select(
        *(key.alias(name) for name, key in sort_keys.items()), struct("*").alias("row")
    )
    ranked = assign_ids(
        keyed, list(sort_keys), after=-1, column="rank", size=int(counts.sum())
    )
    return ranked.select("row", locate("rank").alias("place")).select(
        "row.*", "place.*"
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids``, listing its pieces' ``doc_ids`` and ``lengths`` in order."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _materialize_placed_pieces(
    pieces: DataFrame, capacity: int
) -> tuple[DataFrame, PassPlanner]:
    """Return the pieces with ``ids_crc32`` and positions, and a pass planner sized for their ids."""
    with workspace(pieces.sparkSession) as keep:
        extra_columns = {
            "ids_crc32": crc32("ids"),
            "row": monotonically_increasing_id(),
        }
        stored = materialize(pieces.withColumns(extra_columns))
        layout = place_pieces(stored.drop("ids"), capacity)
        positions = broadcast_if_small(
            materialize(layout.select("row", "sequence_id", "offset"))
        )
        n_bytes = (stored.agg(F.sum("length")).first()[0] or 0) * _ID_BYTES
        planner = PassPlanner(pieces.sparkSession, n_bytes)

        def join_positions(part: KeyPartition) -> DataFrame:
            return part.of(stored, "row").join(positions, "row").drop("row")

        return planner.store(n_bytes, join_positions, keep), planner


def write_sequences(
    pieces: DataFrame, capacity: int, output_dir: str | None = None
) -> DataFrame:
    """Pack the pieces and write the :func:`assemble_sequences` output to a new Parquet directory.

    Returns each piece's position, with ``ids_crc32`` in place of its token ids. The ids are shuffled
    only to assemble sequences, in passes, and at most two copies are stored at a time. The output
    path is logged so that it can be found when ``output_dir`` is omitted.
    """
    spark = pieces.sparkSession
    output_dir = resolve_output_folder(spark, output_dir)

    def assemble_partition(part: KeyPartition) -> DataFrame:
        return assemble_sequences(
            part.of(placed_pieces, "sequence_id").repartition("sequence_id")
        )

    with workspace(spark) as keep:
        with workspace(spark) as keep_sequences:
            placed_pieces, planner = _materialize_placed_pieces(pieces, capacity)
            layout = keep(placed_pieces.drop("ids"))
            sequences = planner.store(
                planner.corpus_bytes, assemble_partition, keep_sequences
            )
        # Write all passes at once so that partial output never appears complete.
        sequences.write.parquet(output_dir)
    _LOG.info("wrote the packed sequences to %s", output_dir)
    return layout
