"""Validation of a table dump, equivalent to inserting its rows sequentially, parent tables first."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    explode,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from waybill.functions.logic import any_null
from waybill.operators.keys import assign_ids, flag_matches, join_aggregate
from waybill.operators.quality import (
    validate_references,
    validate_rows,
    validate_unique,
)
from waybill.operators.verdicts import reject, split
from waybill.operators.workers import register_pickle_by_value
from waybill.sources.catalog import DUMP_SPEC_BY_TABLE, STORED_TABLES
from waybill.sources.readers import TableProvider
from waybill.sources.scratch import materialize
from waybill.sources.spec import TableSpec

register_pickle_by_value(__name__)

# Each iteration sequentially resolves up to this many of the earliest conflicting rows,
# regardless of how their conflicts are chained.
MAX_ROWS_PER_TRAVERSAL = 200_000


def select_dump_rows(dumps: TableProvider, spec: TableSpec) -> DataFrame:
    """Select one table's rows from the dump, with ``row_no`` and any of its columns present."""
    df = dumps[DUMP_SPEC_BY_TABLE[spec.name].name]
    if "table_name" in df.columns:
        df = df.filter(col("table_name") == spec.name)
    return df.select(
        "row_no", *(column for column in spec.columns if column in df.columns)
    )


def validate_dump(dumps: TableProvider) -> dict[str, DataFrame]:
    """Return each stored table's dump rows, materialized with their rejection ``reason``."""
    validated_dfs, accepted_dfs = {}, {}
    for name, spec in STORED_TABLES.items():
        validated_dfs[name] = validate_rows_with_ids(
            select_dump_rows(dumps, spec), spec, accepted_dfs
        )
        accepted_dfs[name] = split(validated_dfs[name]).accepted
    return validated_dfs


def validate_rows_with_ids(
    df: DataFrame,
    spec: TableSpec,
    parent_tables: TableProvider,
    stored_df: DataFrame | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Validate rows with preassigned ids as if inserted after any rows in ``stored_df``.

    Rows are processed in ``row_no`` order unless ``order_by`` is given, whose last column must
    uniquely identify a row. The result is backed by materialized data, so it is cheap to reuse.
    """
    checks = tuple(replace(check, reason="check_failed") for check in spec.checks)
    df = validate_references(
        validate_rows(df, replace(spec, checks=checks)), spec, parent_tables
    )
    keys = [("id",), *spec.unique]
    for key in () if stored_df is None else keys:
        existing_keys_df = stored_df.select(
            *key, lit(True).alias("_is_held")
        ).distinct()
        joined_df = join_aggregate(df, existing_keys_df, list(key))
        df = reject(joined_df, duplicate_key=col("_is_held")).drop("_is_held")
    if order_by:
        return _validate_keys_by(materialize(df), keys, order_by)
    return materialize(validate_keys(df, keys))


def _validate_keys_by(
    df: DataFrame, keys: Sequence[Sequence[str]], order_by: Sequence[str]
) -> DataFrame:
    """Validate unique keys, numbering and comparing only the rows that share a key.

    No other row can be a duplicate. Candidates are found by key hash. Hash collisions are harmless
    because the actual keys are compared afterwards.
    """
    key_hashes = (
        when(~any_null(*key), xxhash64(lit(i), *key)) for i, key in enumerate(keys)
    )
    columns = list(dict.fromkeys(chain(order_by, *keys)))
    row_keys_df = split(df).accepted.select(
        *columns, explode(array(*key_hashes)).alias("key")
    )
    row_keys_df = row_keys_df.filter(col("key").isNotNull())
    candidates_df = (
        row_keys_df.join(
            materialize(_conflicting_keys(row_keys_df)), "key", "left_semi"
        )
        .drop("key")
        .distinct()
    )
    validated_df = validate_keys(
        assign_ids(candidates_df, order_by, after=0, column="row_no"), keys
    )
    return _reject_duplicates(
        df, order_by[-1], materialize(split(validated_df).rejected.select(order_by[-1]))
    )


def validate_keys(
    df: DataFrame,
    keys: Sequence[Sequence[str]],
    rows_per_traversal: int = MAX_ROWS_PER_TRAVERSAL,
) -> DataFrame:
    """Reject a row as ``duplicate_key`` if an accepted row with a lower ``row_no`` shares any key.

    Rejected rows do not reserve their keys, so with multiple keys one result can depend on a chain
    of others. Each iteration accepts the rows that are first for all of their keys and rejects the
    rows that conflict with them.
    """
    if len(keys) == 1:
        return validate_unique(df, df.limit(0), keys[0], "row_no")
    df = materialize(reject(df))
    serialized_keys = (when(~any_null(*key), to_json(struct(*key))) for key in keys)
    exploded_key = explode(array_compact(array(*serialized_keys))).alias("key")
    row_keys_df = split(df).accepted.select("row_no", exploded_key)
    row_keys_df = materialize(
        join_aggregate(row_keys_df, _conflicting_keys(row_keys_df), "key", "left_semi")
    )

    duplicate_dfs = [row_keys_df.select("row_no").limit(0)]
    while unresolved_count := row_keys_df.count():
        accepted_df = materialize(
            _first_for_all_keys(row_keys_df).union(
                _walked(row_keys_df, rows_per_traversal)
            )
        )
        if unresolved_count <= rows_per_traversal:
            # The traversal covered every remaining row, so any row not accepted is a duplicate.
            duplicate_dfs.append(
                row_keys_df.select("row_no")
                .join(accepted_df, "row_no", "left_anti")
                .distinct()
            )
            break
        accepted_keys_df = row_keys_df.join(accepted_df, "row_no", "left_semi").select(
            "key"
        )
        resolved_df = materialize(
            row_keys_df.join(accepted_keys_df, "key", "left_semi")
            .select("row_no")
            .distinct()
        )
        duplicate_dfs.append(resolved_df.join(accepted_df, "row_no", "left_anti"))
        row_keys_df = materialize(row_keys_df.join(resolved_df, "row_no", "left_anti"))
    return _reject_duplicates(df, "row_no", reduce(DataFrame.union, duplicate_dfs))


def _conflicting_keys(row_keys_df: DataFrame) -> DataFrame:
    return row_keys_df.groupBy("key").count().filter("count > 1").select("key")


def _reject_duplicates(
    df: DataFrame, id_column: str, duplicates_df: DataFrame
) -> DataFrame:
    flagged_df = flag_matches(df, id_column, duplicates_df, "_loses")
    return reject(flagged_df, duplicate_key=col("_loses")).drop("_loses")


def _first_for_all_keys(row_keys_df: DataFrame) -> DataFrame:
    first_occurrences_df = row_keys_df.groupBy("key").agg(
        F.min("row_no").alias("first")
    )
    by_row = join_aggregate(row_keys_df, first_occurrences_df, "key").groupBy("row_no")
    return (
        by_row.agg(F.min("first").alias("first"))
        .filter("first = row_no")
        .select("row_no")
    )


def _walked(row_keys_df: DataFrame, max_rows: int) -> DataFrame:
    """Return the accepted row numbers among the first ``max_rows``, which no later row affects."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accepted_keys, accepted_rows = set(), []
        for row_no, keys in sorted(
            row for b in batches for row in zip(*b.to_pydict().values())
        ):
            if accepted_keys.isdisjoint(keys):
                accepted_keys.update(keys)
                accepted_rows.append(row_no)
        yield pa.record_batch({"row_no": pa.array(accepted_rows, pa.int64())})

    earliest_df = (
        row_keys_df.groupBy("row_no")
        .agg(collect_list("key"))
        .orderBy("row_no")
        .limit(max_rows)
    )
    return earliest_df.coalesce(1).mapInArrow(deduplicate, "row_no bigint")
