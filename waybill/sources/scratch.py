"""Intermediate results, stored in the cluster's shared directory to survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from waybill.errors import ConfigurationError
from waybill.session import (
    SHARED_DIR_CONFIG_KEY,
    get_configured_shared_dir,
    run_concurrently,
)
from waybill.sources.files import TemporaryFolder

_scratch_scope: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    Only a local session may leave it unset, in which case a local temporary directory is used.
    """
    context = spark.sparkContext
    configured_dir = get_configured_shared_dir(spark) or context.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise ConfigurationError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="waybill-"))
    return context.getCheckpointDir()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all data materialized inside the block on exit."""
    scratch_dir = TemporaryFolder(spark, get_shared_dir(spark))
    token = _scratch_scope.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        scratch_dir.remove()


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, using the ``reader`` session if given.

    This truncates the lineage, freezes results that depend on partitioning, and gives the optimizer
    accurate size statistics for choosing join strategies. Outside a :func:`scratch_scope`, the
    files are kept until the application exits.
    """
    spark = reader or rows.sparkSession
    scratch_dir = _scratch_scope.get()
    if scratch_dir is None:
        scratch_dir = TemporaryFolder(spark, get_shared_dir(spark))
        scratch_dir.remove_at_exit()
    path = f"{scratch_dir.uri}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Materialize independent tables concurrently."""
    spark = next(iter(tables.values())).sparkSession
    writes = (partial(materialize, df) for df in tables.values())
    return dict(zip(tables, run_concurrently(spark, *writes)))
