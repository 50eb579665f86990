"""Read and write standard ``.warc`` and ``.warc.gz`` files as :mod:`waybill.llm.warc` records."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from waybill.llm.cluster import (
    create_file,
    open_file,
    resolve_output_folder,
    qualify_uri,
)
from waybill.llm.texts import CHUNK_BYTES, split_batches

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"


def parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield each record's head and payload. Raise ValueError on a truncated or malformed record."""
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {header[:40]!r}")
        while not header.endswith(_BLANK_LINE) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\ncontent-length:[ \t]*(\d+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"incomplete WARC record: {header[:200]!r}")
        if re.search(rb"(?i)\ncontent-type:[ \t]*application/http", header):
            http_header, blank_line, block = block.partition(_BLANK_LINE)
            header += http_header + blank_line
        yield header, block


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the records under ``path`` with their ``file`` and ``position``. Files are streamed."""

    def read_file(uri: str) -> Iterator[pa.RecordBatch]:
        with io.BufferedReader(open_file(uri)) as raw:
            stream = (
                gzip.GzipFile(fileobj=raw)
                if raw.peek().startswith(_GZIP_MAGIC)
                else raw
            )
            rows, batch_bytes = [], 0
            for position, (head, payload) in enumerate(parse_records(stream)):
                rows.append(
                    {
                        "file": uri,
                        "position": position,
                        "head": head,
                        "payload": payload,
                    }
                )
                batch_bytes += len(head) + len(payload)
                if batch_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, batch_bytes = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in chain.from_iterable(
            batch["file_path"].to_pylist() for batch in batches
        ):
            yield from read_file(uri)

    files = spark.read.format("binaryFile").load(path).select("_metadata.file_path")
    return files.mapInArrow(
        read_partition, "file string, position bigint, head binary, payload binary"
    )


def write_warc_files(records: DataFrame, folder: str | None = None) -> str:
    """Write one ``.warc.gz`` file per partition, one gzip member per record; return the folder."""
    folder = resolve_output_folder(records.sparkSession, folder)
    folder_uri = qualify_uri(records.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        with create_file(f"{folder_uri}/{file_name}") as stream:
            for chunk in split_batches(batches, column="payload"):
                for record in chunk.to_pylist():
                    record_bytes = (
                        record["head"] + (record["payload"] or b"") + _BLANK_LINE
                    )
                    stream.write(gzip.compress(record_bytes, compresslevel=6, mtime=0))
        yield pa.record_batch({"file": [file_name]})

    written_files = records.select("head", "payload").mapInArrow(
        write_partition, "file string"
    )
    written_files.write.format("noop").mode("append").save()
    return folder
