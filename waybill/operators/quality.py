"""Data quality checks that apply declared constraints to incoming rows and stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    length,
    lit,
    struct,
    when,
)

from waybill.functions.logic import any_null, any_of
from waybill.operators.keys import flag_matches
from waybill.operators.verdicts import is_accepted, reject
from waybill.sources.catalog import STORED_TABLES
from waybill.sources.readers import TableProvider
from waybill.sources.scratch import materialize
from waybill.sources.spec import Field, TableSpec


def _present_fields(df: DataFrame, spec: TableSpec) -> list[Field]:
    return [field for field in spec.fields if field.name in df.columns]


def _is_too_long(field: Field) -> Column:
    return length(field.name) > field.max_length


def _is_unknown_code(field: Field) -> Column:
    return ~col(field.name).between(1, field.codes)


def validate_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Reject rows for ``missing_value``, then ``too_long``, then the table's check constraints.

    Only columns present in ``df`` are validated. A check that evaluates to null passes.
    """
    fields = _present_fields(df, spec)
    return reject(
        df,
        missing_value=any_null(*(field.name for field in fields if not field.nullable)),
        too_long=any_of(_is_too_long(field) for field in fields if field.max_length),
        **{check.reason: ~expr(check.predicate) for check in spec.checks},
    )


def validate_references(
    df: DataFrame, spec: TableSpec, tables: TableProvider | None = None
) -> DataFrame:
    """Reject a row as ``unknown_reference`` if a non-null foreign key is missing from its code
    list or, when ``tables`` is provided, from its parent table.
    """
    fields = _present_fields(df, spec)
    df = reject(
        df, unknown_reference=any_of(_is_unknown_code(f) for f in fields if f.codes)
    )
    for field in fields:
        if field.parent and tables is not None:
            df = flag_matches(
                df, field.name, tables[field.parent].select("id"), "_has_parent"
            )
            is_orphan = col(field.name).isNotNull() & ~col("_has_parent")
            df = reject(df, unknown_reference=is_orphan).drop("_has_parent")
    return df


def validate_unique(
    df: DataFrame, stored_df: DataFrame, key: Sequence[str], order_column: str
) -> DataFrame:
    """Reject rows as ``duplicate_key`` if their key is stored or used by an earlier accepted row.

    ``order_column`` must order the rows without ties. Keys containing a null never conflict.
    First occurrences are joined back on ``order_column``, so hot keys do not cause skew.
    """
    df = materialize(reject(df))
    first_occurrences_df = (
        df.filter(is_accepted())
        .groupBy(*key)
        .agg(F.min(order_column).alias("_first"))
        .join(stored_df.select(*key), list(key), "left_anti")
        .select("_first")
    )
    flagged_df = flag_matches(df, order_column, first_occurrences_df, "_wins")
    return reject(flagged_df, duplicate_key=~col("_wins") & ~any_null(*key)).drop(
        "_wins"
    )


def count_violations(tables: TableProvider, spec: TableSpec) -> DataFrame:
    """Count violations of a table's constraints and of the foreign keys that reference it.

    Returns one row per rule: ``table_name, rule, subject, breaches``.
    """
    df = tables[spec.name]
    report_dfs = [
        _count_row_violations(df, spec),
        _count_id_violations(tables, spec),
        *(_count_unique_violations(df, spec, key) for key in spec.unique),
    ]
    return reduce(DataFrame.unionByName, report_dfs)


def _report_entry(
    table_name: str, rule: str, subject: str, violation_count: Column
) -> Column:
    return struct(
        lit(table_name).alias("table_name"),
        lit(rule).alias("rule"),
        lit(subject).alias("subject"),
        coalesce(violation_count, lit(0)).alias("breaches"),
    )


def _aggregate_report(df: DataFrame, entries: Sequence[Column]) -> DataFrame:
    """Return one report row per aggregate expression, computed in a single pass over ``df``."""
    return df.agg(array(*entries).alias("entries")).select(inline("entries"))


def _count_row_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    fields = spec.fields
    rules = [
        *(("not_null", f.name, col(f.name).isNull()) for f in fields if not f.nullable),
        *(("length", f.name, _is_too_long(f)) for f in fields if f.max_length),
        *(("reference", f.name, _is_unknown_code(f)) for f in fields if f.codes),
        *(("check", check.reason, ~expr(check.predicate)) for check in spec.checks),
    ]
    return _aggregate_report(
        df,
        [
            _report_entry(spec.name, *rule, count_if(is_violated))
            for *rule, is_violated in rules
        ],
    )


def _count_unique_violations(
    df: DataFrame, spec: TableSpec, key: Sequence[str]
) -> DataFrame:
    key_counts_df = df.filter(~any_null(*key)).groupBy(*key).count()
    return _aggregate_report(
        key_counts_df,
        [_report_entry(spec.name, "unique", ", ".join(key), F.sum(col("count") - 1))],
    )


def _count_id_violations(tables: TableProvider, spec: TableSpec) -> DataFrame:
    """Count duplicate ids and orphaned rows without a join, by aggregating a union of all ids."""
    foreign_keys = [
        (child.name, field.name)
        for child in STORED_TABLES.values()
        for field in child.links_to(spec.name)
    ]
    id_sources = {
        f"{name}_{column}": (name, column)
        for name, column in [(spec.name, "id"), *foreign_keys]
    }
    id_dfs = [
        tables[name].select(col(column).alias("id"), lit(source).alias("use"))
        for source, (name, column) in id_sources.items()
    ]
    id_counts_df = (
        reduce(DataFrame.unionByName, id_dfs)
        .filter(col("id").isNotNull())
        .groupBy("id")
        .agg(*(count_if(col("use") == source).alias(source) for source in id_sources))
    )
    pk_count, *fk_counts = map(col, id_sources)
    duplicate_entry = _report_entry(
        spec.name, "unique", "id", F.sum(when(pk_count > 1, pk_count - 1))
    )
    orphan_entries = [
        _report_entry(name, "reference", column, F.sum(when(pk_count == 0, fk_count)))
        for (name, column), fk_count in zip(foreign_keys, fk_counts)
    ]
    return _aggregate_report(id_counts_df, [duplicate_entry, *orphan_entries])
