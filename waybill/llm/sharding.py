"""Change the number or sizes of a corpus's shards with minimal data movement.

A shard is a list of Parquet files, so no task has to load a whole shard. A shard folder contains a
``manifest`` of those files and a ``files`` directory with the newly written ones. Resharding solves
a minimum-cost flow from the old sizes to the new capacities, converts each transfer into blocks of
consecutive rows, and rewrites only the files with a block that moves to another shard. Other files
stay in place and are referenced by the new manifest. Existing files are never modified or deleted.

A document's size is the UTF-8 byte length of its text (0 for null) plus ``ROW_OVERHEAD_BYTES``.
Rows are identified by file and row index, so nulls, ties and duplicates need no special handling,
and all columns are preserved. Only sizes are balanced: identical texts are not co-located.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import groupby
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, shiftright, struct
from pyspark.sql.types import StructType

from waybill.llm.cluster import resolve_output_folder, workspace
from waybill.llm.documents import broadcast_if_small, doc_text
from waybill.llm.flow import Route, min_cost_flow
from waybill.operators.ordered import with_running_aggregates, sum_before
from waybill.sources.scratch import materialize

ROW_OVERHEAD_BYTES = 16

_FILE_DDL = "shard int, file string, rows bigint, size bigint"
_BLOCK_DDL = "file string, start bigint, end bigint, target int"


class ShardFile(NamedTuple):
    """A file in a shard, with its row count and total document size."""

    shard: int
    file: str
    rows: int
    size: int


class Block(NamedTuple):
    """A byte or row range ``[start, end)`` of a file, and its target shard."""

    file: str
    start: int
    end: int
    target: int


class ShardManifest(NamedTuple):
    """The document schema and an ordered file listing, with one entry per file."""

    schema: StructType
    files: list[ShardFile]


def doc_size() -> Column:
    """Return a column with the document's size in bytes, including the per-row overhead."""
    return (octet_length(doc_text()).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size")


def _create_broadcast_df(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a lookup DataFrame with roughly one row per file, broadcast if small enough."""
    schema = StructType.fromDDL(ddl)
    columns = [[row[i] for row in rows] for i in range(len(schema))]
    return broadcast_if_small(
        spark.createDataFrame(pa.table(columns, schema.names), ddl), len(rows)
    )


def _scan_files(
    spark: SparkSession, schema: StructType, files: Sequence[str]
) -> DataFrame:
    """Read each document as a ``row`` struct, with its ``file``, ``row_index`` and ``size``."""
    paths = (re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for file in files)
    return _with_file_metadata(
        spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    metadata = df.metadataColumn("_metadata")
    return df.select(
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("row_index"),
        doc_size(),
        struct("*").alias("row"),
    )


def _collect_file_stats(df: DataFrame) -> list[tuple[str, int, int]]:
    """Collect the path, row count and total document size of each non-empty file."""
    file_stats = _with_file_metadata(df).groupBy("file").agg(count("*"), F.sum("size"))
    return sorted(map(tuple, file_stats.collect()))


def shards_from_table(spark: SparkSession, path: str, n_shards: int) -> ShardManifest:
    """Assign a Parquet table's files to ``n_shards`` shards round-robin, in path order."""
    df = spark.read.parquet(path, recursiveFileLookup=True)
    files = (
        ShardFile(i % n_shards, *stats)
        for i, stats in enumerate(_collect_file_stats(df))
    )
    return ShardManifest(df.schema, sorted(files))


def load_shards(spark: SparkSession, folder: str) -> ShardManifest:
    """Load the shard manifest that :func:`reshard` wrote to ``folder``."""
    schema = spark.read.parquet(f"{folder}/columns").schema
    files = spark.read.parquet(f"{folder}/manifest").collect()
    return ShardManifest(schema, sorted(ShardFile(*file) for file in files))


def plan_transfers(
    files: Sequence[ShardFile], weights: Sequence[int], costs: np.ndarray | None = None
) -> dict[Route, int]:
    """Compute minimum-cost byte transfers from old to new shards, including self-transfers."""
    shard_sizes = [0] * (1 + max((file.shard for file in files), default=0))
    for file in files:
        shard_sizes[file.shard] += file.size
    total_bytes = sum(shard_sizes)
    total_weight = sum(weights)
    capacities = [-(-total_bytes * weight // total_weight) for weight in weights]
    if costs is not None:
        return min_cost_flow(
            shard_sizes, capacities, dict(np.ndenumerate(costs[: len(shard_sizes)]))
        )
    same_shard_costs = {
        (shard, shard): 0 for shard in range(min(len(shard_sizes), len(weights)))
    }
    return min_cost_flow(shard_sizes, capacities, same_shard_costs, usual_cost=1)


def plan_blocks(
    files: Sequence[ShardFile], transfers: Mapping[Route, int]
) -> list[Block]:
    """Map each old shard's transfers to byte ranges in its files, assigning retained bytes first."""
    blocks, transfers_by_shard = [], defaultdict(list)
    for shard, target in sorted(
        transfers, key=lambda route: (route[0] == route[1], -route[1])
    ):
        transfers_by_shard[shard].append([target, transfers[shard, target]])
    for shard, shard_files in groupby(files, key=lambda file: file.shard):
        pending = transfers_by_shard[shard]
        for file in shard_files:
            start = 0
            while start < file.size:
                target, n_bytes = pending.pop()
                end = min(file.size, start + n_bytes)
                blocks.append(Block(file.file, start, end, target))
                if n_bytes > end - start:
                    pending.append([target, n_bytes - (end - start)])
                start = end
    return blocks


def _to_row_blocks(
    spark: SparkSession, manifest: ShardManifest, blocks: Sequence[Block]
) -> list[Block]:
    """Convert byte ranges to row ranges, assigning each row to the block containing its midpoint."""
    files_by_path = {file.file: file for file in manifest.files}
    full_file_blocks = [
        block
        for block in blocks
        if block.end - block.start == files_by_path[block.file].size
    ]
    row_blocks = [
        block._replace(end=files_by_path[block.file].rows) for block in full_file_blocks
    ]
    if partial_blocks := sorted(set(blocks) - set(full_file_blocks)):
        docs = _scan_files(
            spark, manifest.schema, sorted({block.file for block in partial_blocks})
        )
        row_sizes = materialize(docs.drop("row"))
        row_offsets = with_running_aggregates(
            row_sizes, ["file"], ["row_index"], offset=sum_before(col("size"))
        )
        midpoint = col("offset") + shiftright("size", 1)
        row_ranges = (
            row_offsets.join(
                _create_broadcast_df(spark, partial_blocks, _BLOCK_DDL), "file"
            )
            .filter((col("start") <= midpoint) & (midpoint < col("end")))
            .groupBy("file", "target")
            .agg(
                F.min("row_index").alias("start"), (F.max("row_index") + 1).alias("end")
            )
        )
        row_blocks += [Block(**row.asDict()) for row in row_ranges.collect()]
    return row_blocks


def _write_blocks(
    spark: SparkSession, schema: StructType, blocks: Sequence[Block], folder: str
) -> list[ShardFile]:
    """Write row blocks partitioned by target shard, without a shuffle."""
    partition_col = "shard"
    while partition_col in map(str.lower, schema.names):
        partition_col += "_"
    docs = _scan_files(spark, schema, sorted({block.file for block in blocks}))
    assigned = docs.join(_create_broadcast_df(spark, blocks, _BLOCK_DDL), "file")
    assigned = assigned.filter("start <= row_index AND row_index < end")
    assigned.select("row.*", col("target").alias(partition_col)).write.partitionBy(
        partition_col
    ).parquet(folder)
    file_stats = _collect_file_stats(
        spark.read.schema(schema).parquet(folder, recursiveFileLookup=True)
    )
    return [
        ShardFile(int(re.search(r"(\d+)/[^/]+$", stats[0])[1]), *stats)
        for stats in file_stats
    ]


def reshard(
    spark: SparkSession,
    manifest: ShardManifest,
    weights: Sequence[int],
    folder: str | None = None,
    costs: np.ndarray | None = None,
) -> str:
    """Create one shard per entry in ``weights``, sized proportionally, and return the new folder.

    By default, moving a byte costs 1 and keeping it in the same-numbered shard costs 0. Override
    this with ``costs[old, new]``, for example to penalize cross-site transfers. Documents are never
    split, so a shard's size may deviate by up to half a document per block boundary. If there are
    fewer documents than shards, some shards are empty.
    """
    if min(weights, default=0) < 0 or not any(weights):
        raise ValueError("shares must not be negative, and one must be positive")
    folder = resolve_output_folder(spark, folder)
    blocks = plan_blocks(manifest.files, plan_transfers(manifest.files, weights, costs))

    shard_by_path = {file.file: file.shard for file in manifest.files}
    affected_paths = {
        block.file for block in blocks if block.target != shard_by_path[block.file]
    }
    files = [file for file in manifest.files if file.file not in affected_paths]
    if affected_paths:
        with workspace(spark):
            row_blocks = _to_row_blocks(
                spark,
                manifest,
                [block for block in blocks if block.file in affected_paths],
            )
        files += _write_blocks(spark, manifest.schema, row_blocks, f"{folder}/files")
    spark.read.schema(manifest.schema).parquet().write.parquet(f"{folder}/columns")
    _create_broadcast_df(spark, files, _FILE_DDL).coalesce(1).write.parquet(
        f"{folder}/manifest"
    )
    return folder


def read_shards(spark: SparkSession, manifest: ShardManifest) -> DataFrame:
    """Read each document as a ``row`` struct, with ``size``, ``shard`` and zero-based ``slot``."""
    file_offsets, rows_per_shard = [], Counter()
    for file in manifest.files:
        file_offsets.append((file.file, file.shard, rows_per_shard[file.shard]))
        rows_per_shard[file.shard] += file.rows
    docs = _scan_files(spark, manifest.schema, [file.file for file in manifest.files])
    joined = docs.join(
        _create_broadcast_df(
            spark, file_offsets, "file string, shard int, first_slot bigint"
        ),
        "file",
    )
    slot = col("first_slot") + col("row_index")
    return joined.select("row", "size", "shard", slot.alias("slot"))
