"""Document keys and helpers for joining per-document results back to the input rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, when, xxhash64

# Composite document key. Also the sort order that decides which of two documents is kept.
KEY = ["key_id", "key_hash"]

# Replaces null ids in keys so that joins do not need null-safe equality.
_NULL_ID_SENTINEL = 2**63 - 1

# Maximum row count for broadcasting a narrow, fixed-width table. Larger tables are shuffled.
BROADCAST_ROWS_SETTING = "spark.waybill.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 500_000


def doc_id() -> Column:
    """Return the document id as a 64-bit integer."""
    return col("doc_id").cast("bigint").alias("doc_id")


def doc_text() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def doc_key() -> list[Column]:
    """Return the expressions for a document's ``KEY`` columns."""
    key_id = coalesce(doc_id(), lit(_NULL_ID_SENTINEL))
    return [key_id.alias("key_id"), xxhash64(doc_text()).alias("key_hash")]


def id_from_key(key_id: Column) -> Column:
    """Convert ``key_id`` back to a document id, mapping the sentinel to null."""
    return when(key_id != _NULL_ID_SENTINEL, key_id)


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``KEY`` with its original columns nested in the ``row`` struct."""
    return docs.select(*doc_key(), struct("*").alias("row"))


def is_broadcastable(df: DataFrame, row_count: int | None = None) -> bool:
    """Return whether :func:`broadcast_if_small` would broadcast the DataFrame."""
    max_rows = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS))
    )
    return (df.count() if row_count is None else row_count) <= max_rows


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is small, to avoid shuffling
    the text on the other side of a join. ``row_count`` is its size in narrow rows, if known.
    """
    return broadcast(df) if is_broadcastable(df, row_count) else df
