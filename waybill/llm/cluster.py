"""Cluster utilities for operators: scratch space, file I/O and model broadcasting."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from typing import Any
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from waybill.session import changed_settings
from waybill.sources.files import HadoopPath
from waybill.sources.scratch import materialize, scratch_scope, get_shared_dir

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_WORKSPACE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_WORKSPACE_BATCH_BYTES = 8_000_000


def _capped_batch_bytes(spark: SparkSession, max_bytes: int) -> str:
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return str(min(parse_bytes(spark.conf.get(BATCH_BYTES_SETTING)), max_bytes))


def limit_batch_bytes(spark: SparkSession, max_bytes: int) -> None:
    """Cap the session's Arrow batch size. A batch ends at the row that takes it past ``max_bytes``.

    Each batch is copied several times off-heap, and executors retain much of that memory
    afterwards. An existing lower limit is preserved.
    """
    spark.conf.set(BATCH_BYTES_SETTING, _capped_batch_bytes(spark, max_bytes))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope that limits the disk and memory usage of a multi-step computation.

    Shuffle files are deleted after each step, and materialized tables are deleted on exit.
    Yields a function that materializes a result so that it outlives the scope.
    """
    outer_context = copy_context()
    batch_settings = {
        BATCH_BYTES_SETTING: _capped_batch_bytes(spark, _WORKSPACE_BATCH_BYTES)
    }
    with changed_settings(spark, _WORKSPACE_SETTINGS | batch_settings), scratch_scope(
        spark
    ):
        yield partial(outer_context.run, materialize)


def resolve_output_folder(spark: SparkSession, folder: str | None) -> str:
    """Return ``folder``, or a new path in the shared directory if None. Raise if not empty."""
    folder = folder or f"{get_shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    if HadoopPath(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    return folder.rstrip("/")


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, independent of a task's default file system."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    parts = urlsplit(uri)
    if parts.scheme == "file":
        return fs.LocalFileSystem(), unquote(parts.path)
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically from a task, so a failed task leaves no partial file at ``uri``."""
    filesystem, path = _resolve_filesystem(uri)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading from inside a task."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


class _PickleWithClasses:
    """Serializes an object and its classes with cloudpickle; unpickles to the wrapped object."""

    def __init__(self, value: Any) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker caches its copy across tasks."""
    return spark.sparkContext.broadcast(_PickleWithClasses(model))
