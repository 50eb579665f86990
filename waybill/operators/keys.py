"""Key operations: sequential id assignment, deduplication by key, and key lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from waybill.operators.ordered import fits_one_task
from waybill.sources.scratch import materialize


def assign_ids(
    df: DataFrame,
    order_by: Sequence[str],
    after: int,
    column: str = "id",
    where: Column | None = None,
    size: int | None = None,
) -> DataFrame:
    """Assign ids ``after + 1``, ``after + 2``, ... sorted by ``order_by``, which must have no ties.

    Rows for which ``where`` is false get null and do not consume an id. The input is
    range-partitioned, sorted and materialized. Each id is then the row's position in its partition
    plus the row count of all earlier partitions, so no task processes more than one range. The
    result is cheap to read more than once.

    ``df`` is evaluated once. If it is already a stored table, passing its ``size`` avoids a copy.
    """
    if size is None:
        df = materialize(df)
        size = df.count()
    sort_keys = [desc("_numbered"), *order_by]
    df = df.withColumn("_numbered", lit(True) if where is None else where)
    if fits_one_task(df.sparkSession, size):
        rank = (
            row_number()
            .over(Window.partitionBy("_numbered").orderBy(*order_by))
            .cast("bigint")
        )
        numbered = df.coalesce(1).withColumn(
            column, when(col("_numbered"), rank + after)
        )
        return numbered.drop("_numbered")

    partitioned = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_range": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )
    new_id = (
        col("_position") + _partition_offsets(partitioned)[col("_range")] + (after + 1)
    )
    numbered = partitioned.withColumn(column, when(col("_numbered"), new_id))
    return numbered.drop("_numbered", "_range", "_position")


def _partition_offsets(partitioned: DataFrame) -> Column:
    """Build an array of per-partition offsets that convert ``_position`` to a global rank."""
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_position"), count("*")).collect()
    )
    offsets, rows_before = {}, 0
    for partition_id, first_position, size in partition_stats:
        offsets[partition_id] = rows_before - first_position
        rows_before += size
    literals = (
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return expr(f"array({', '.join(literals)})")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``. Map-side aggregation avoids hot-key skew."""
    return _reduce_per_key(df, keys, min_by(_values(df, keys), struct(*order_by)))


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``. Map-side aggregation avoids hot-key skew."""
    return _reduce_per_key(df, keys, max_by(_values(df, keys), struct(*order_by)))


def _values(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(name for name in df.columns if name not in keys))


def _reduce_per_key(df: DataFrame, keys: Sequence[str], agg_expr: Column) -> DataFrame:
    return df.groupBy(*keys).agg(agg_expr.alias("_chosen")).select(*keys, "_chosen.*")


def join_aggregate(
    df: DataFrame, aggregate: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to an aggregate grouped by the join key.

    Spark splits a skewed partition only if both sides of the join come directly from a shuffle,
    which an aggregate on the join key does not. Rebalancing this smaller side adds that shuffle.
    """
    return df.join(aggregate.hint("rebalance"), on, how)


def resolve_keys(
    df: DataFrame, dimension: DataFrame, on: str, key: str, take: str
) -> DataFrame:
    """Look up column ``on`` in the dimension's natural ``key``.

    Adds the matching id as ``take`` and the number of matches as ``<take>_matches``. The id is
    null unless there is exactly one match.
    """
    count_column = f"{take}_matches"
    lookup = dimension.groupBy(col(key).alias(on)).agg(
        when(count("*") == 1, F.min("id")).alias(take), count("*").alias(count_column)
    )
    return join_aggregate(df, lookup, on).fillna({count_column: 0})


def flag_matches(
    df: DataFrame, column: str, distinct_keys: DataFrame, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, true where ``column`` is in the single-column ``distinct_keys``."""
    keys = distinct_keys.toDF("_matched")
    return (
        df.join(keys, col(column) == col("_matched"), "left")
        .withColumn(flag_column, col("_matched").isNotNull())
        .drop("_matched")
    )


def explode_distinct(columns: Sequence[str]) -> Column:
    """Explode ``columns`` to one row per distinct value, turning an OR join into an equi-join."""
    if len(columns) == 1:
        return col(columns[0])
    return explode(array_distinct(array(*columns)))


def unseen(df: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the rows whose numeric ``key`` is not in ``existing``.

    Only the part of ``existing`` within the key range of ``df`` is read. Feed keys increase in
    arrival order, so Parquet statistics let a new batch skip nearly all of a long history.
    """
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    return df.join(
        existing.select(key).filter(col(key).between(min_key, max_key)),
        key,
        "left_anti",
    )
