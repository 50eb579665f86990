"""Store a tokenized corpus as frequency ranks in a byte-aligned variable-length encoding.

Token ids are replaced by their corpus-wide frequency rank, so the 256 most frequent take one byte.
Ranks are encoded with Stream VByte (Lemire, Kurz and Rupp, 2018): one to four little-endian bytes
each, with the lengths of every four packed into a separate control byte. A token folder contains:

- ``tokens/*.svb``: blocks of whole documents. File names sort in ascending ``doc_id`` order.
- ``ranks``: Parquet; each ``rank`` with its ``token_id`` and ``count``.
- ``blocks``: Parquet; each block's ``file``, ``offset``, ``size`` and ``start`` token offset.

A block consists of a header (magic, body checksum, document count, token count), a document table,
the control bytes and the data bytes. ``blocks`` is the manifest: it is written last, and only the
files it lists are read, so orphaned files from a lost executor are ignored.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate, chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    desc,
    inline,
    row_number,
    spark_partition_id,
)

from waybill.llm.cluster import (
    create_file,
    open_file,
    resolve_output_folder,
    broadcast_model,
    qualify_uri,
    workspace,
)
from waybill.llm.documents import KEY, doc_id, doc_key, doc_text
from waybill.llm.texts import to_binary_array, split_batches, lengths_to_offsets
from waybill.llm.tokenizer import ID_TYPE, TextEncoder
from waybill.sources.scratch import materialize

_MAGIC = b"SVB1"
_HEADER = "<4sIQQ"
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_BLOCKS_DDL = "file string, offset bigint, size bigint, start bigint"
_BLOCKS_PER_TASK = 8

# Row c is a mask of the bytes stored for control byte c, out of the 16 in four 32-bit values.
_WIDTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
_STORED_BYTE_MASKS = (np.arange(4) < _WIDTHS[:, :, None]).reshape(256, 16)


def encode_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as control and data bytes, zero-padding to a multiple of four values."""
    padded = np.pad(values.astype(ID_TYPE, copy=False), (0, -len(values) % 4))
    codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24)).reshape(
        -1, 4
    )
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return control, padded.view(np.uint8).compress(
        _STORED_BYTE_MASKS.take(control, axis=0).ravel()
    )


def decode_values(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` values, using the control bytes to position the data bytes."""
    decoded = np.zeros(16 * len(control), np.uint8)
    decoded[np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))] = data
    return decoded.view(ID_TYPE)[:count]


def encode_block(documents: np.ndarray, ranks: np.ndarray) -> bytes:
    """Serialize a document table and its token ranks as one block of a token file."""
    body = b"".join(part.tobytes() for part in (documents, *encode_values(ranks)))
    return (
        struct.pack(_HEADER, _MAGIC, zlib.crc32(body), len(documents), len(ranks))
        + body
    )


def decode_block(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's document table and ranks. Raise ValueError if the block is corrupt."""
    magic, checksum, n_documents, n_tokens = struct.unpack_from(_HEADER, block)
    body = np.frombuffer(block, np.uint8, offset=struct.calcsize(_HEADER))
    if magic != _MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("damaged token block")
    table_end = n_documents * _DOCUMENT.itemsize
    table, control, data = np.split(body, [table_end, table_end + (n_tokens + 3) // 4])
    return table.view(_DOCUMENT), decode_values(control, data, n_tokens)


def write_tokens(
    docs: DataFrame, encoder: TextEncoder, folder: str | None = None
) -> str:
    """Tokenize all documents into a new token folder and return its path.

    All rows are written, including duplicates. Rows with the same id are ordered by text hash. A
    null or empty text encodes to just the end token, and a text is never split across blocks.
    """
    spark = docs.sparkSession
    folder = resolve_output_folder(spark, folder)
    with workspace(spark):
        partitioned = docs.select(*doc_key(), doc_id(), doc_text()).repartitionByRange(
            *KEY
        )
        unranked_blocks = materialize(
            _build_unranked_blocks(partitioned.sortWithinPartitions(*KEY), encoder)
        )
        _rank_ids_by_frequency(unranked_blocks).write.parquet(f"{folder}/ranks")
        manifest = _write_blocks(
            unranked_blocks,
            _load_ids_by_rank(spark, folder),
            qualify_uri(spark, folder),
        )
        manifest.write.parquet(f"{folder}/blocks")
    return folder


def _build_unranked_blocks(sorted_docs: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Build blocks of raw token ids, each with its partition id and token offset within it."""
    broadcast_encoder = broadcast_model(sorted_docs.sparkSession, encoder)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for chunk in split_batches(batches, broadcast_encoder.value.chunk_bytes):
            ids, offsets = broadcast_encoder.value.encode(chunk["text"])
            documents = np.zeros(chunk.num_rows, _DOCUMENT)
            documents["doc_id"] = chunk["doc_id"].fill_null(0)
            documents["has_id"] = chunk["doc_id"].is_valid()
            documents["n_tokens"] = np.diff(offsets)
            counts = np.bincount(ids)
            distinct_ids = np.flatnonzero(counts)
            block = {
                "range": chunk["range"][0].as_py(),
                "tokens_before": token_offset,
                "n_tokens": len(ids),
                "token_id": distinct_ids,
                "count": counts[distinct_ids],
                "documents": documents.tobytes(),
                "ids": ids.astype(
                    "<u2" if distinct_ids[-1] < 2**16 else "<u4"
                ).tobytes(),
            }
            yield pa.RecordBatch.from_pylist([block])
            token_offset += len(ids)

    return sorted_docs.withColumn("range", spark_partition_id()).mapInArrow(
        tokenize_partition,
        "range bigint, tokens_before bigint, n_tokens bigint, "
        "token_id array<bigint>, count array<bigint>, documents binary, ids binary",
    )


def _rank_ids_by_frequency(unranked_blocks: DataFrame) -> DataFrame:
    """Rank the token ids in the corpus by descending frequency.

    The window is unpartitioned, but its row count is bounded by the vocabulary size.
    """
    counts = unranked_blocks.select(inline(arrays_zip("token_id", "count")))
    rank = row_number().over(Window.orderBy(desc("count"), "token_id")) - 1
    return (
        counts.groupBy("token_id")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", rank)
    )


def _load_ids_by_rank(spark: SparkSession, folder: str) -> np.ndarray:
    ranks = spark.read.parquet(f"{folder}/ranks").toArrow().sort_by("rank")
    return ranks["token_id"].to_numpy().astype(ID_TYPE)


def _write_blocks(
    unranked_blocks: DataFrame, ids_by_rank: np.ndarray, folder_uri: str
) -> DataFrame:
    """Write each task's consecutive blocks to one file and return the block manifest."""
    sizes = sorted(unranked_blocks.groupBy("range").agg(F.sum("n_tokens")).collect())
    range_starts = dict(
        zip((row[0] for row in sizes), accumulate((row[1] for row in sizes), initial=0))
    )
    ranks_by_id = np.zeros(ids_by_rank.max(initial=0) + 1, ID_TYPE)
    ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))

    def write_file(blocks: Iterator[dict], range_start: int) -> Iterator[dict]:
        first_block = next(blocks)
        file = f"tokens/{range_start + first_block['tokens_before']:019d}-{uuid.uuid4().hex}.svb"
        with create_file(f"{folder_uri}/{file}") as stream:
            for block in chain([first_block], blocks):
                ids = np.frombuffer(
                    block["ids"], f"<u{len(block['ids']) // block['n_tokens']}"
                )
                encoded = encode_block(
                    np.frombuffer(block["documents"], _DOCUMENT), ranks_by_id[ids]
                )
                start = range_start + block["tokens_before"]
                yield {
                    "file": file,
                    "offset": stream.tell(),
                    "size": len(encoded),
                    "start": start,
                }
                stream.write(encoded)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for range_id, range_blocks in groupby(blocks, key=lambda block: block["range"]):
            yield pa.RecordBatch.from_pylist(
                list(write_file(range_blocks, range_starts[range_id]))
            )

    return unranked_blocks.drop("token_id", "count").mapInArrow(
        write_partition, _BLOCKS_DDL
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder into a DataFrame with one row per document.

    The columns are ``doc_id``, ``start`` (the document's token offset in the corpus), ``n_tokens``
    and ``ids`` (packed little-endian unsigned 32-bit integers).
    """
    ids_by_rank = _load_ids_by_rank(spark, folder)
    folder_uri = qualify_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder_uri}/{block['file']}") as stream:
                documents, ranks = decode_block(
                    stream.read_at(block["size"], block["offset"])
                )
            offsets = lengths_to_offsets(documents["n_tokens"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    ),
                    "start": block["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(ids_by_rank.take(ranks), offsets),
                }
            )

    manifest = spark.read.parquet(f"{folder}/blocks")
    n_partitions = manifest.count() // _BLOCKS_PER_TASK + 1
    return manifest.repartition(n_partitions).mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
