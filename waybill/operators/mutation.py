"""Updates and merges. Each returns a new table snapshot without modifying its input."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from waybill.operators.feeds import CHANGE_ORDER, DELETE, UPDATE
from waybill.operators.keys import last_per_key
from waybill.operators.quality import validate_references, validate_rows
from waybill.operators.verdicts import require_accepted, split
from waybill.sources.readers import TableProvider
from waybill.sources.spec import Field, TableSpec


class UpdateResult(NamedTuple):
    """The updated table, and ``id, operation, old, new`` for each affected row."""

    table: DataFrame
    changes: DataFrame


@dataclass(frozen=True)
class Statement:
    """A conditional update: an SQL condition, and an SQL expression for each column to set."""

    condition: str
    assignments: Mapping[str, str]

    def __str__(self) -> str:
        set_clauses = (
            f"{name} = {value}" for name, value in sorted(self.assignments.items())
        )
        return f"SET {', '.join(set_clauses)} WHERE {self.condition}"

    @classmethod
    def from_json(cls, text: str) -> Statement:
        """Parse JSON such as ``{"condition": "id = 1", "assignments": {"weight_kg": "2"}}``."""
        return cls(**json.loads(text))

    def expressions(self) -> tuple[Column, dict[str, Column]]:
        """Return the condition and assignments as column expressions for :func:`update_where`."""
        values = {name: expr(value) for name, value in self.assignments.items()}
        return expr(self.condition), values


def _build_change_images(
    affected_rows: DataFrame, columns: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    return affected_rows.select(
        "id",
        lit(UPDATE).alias("operation"),
        struct(*columns).alias("old"),
        struct(*(values.get(name, col(name)).alias(name) for name in columns)).alias(
            "new"
        ),
    )


def _conditional_assignments(
    condition: Column, values: Mapping[str, Column]
) -> dict[str, Column]:
    return {
        name: when(condition, value).otherwise(col(name))
        for name, value in values.items()
    }


def update_where(
    table: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> UpdateResult:
    """Update the rows matching ``condition``. All assignments are evaluated against the old row."""
    values = {
        name: value.cast(table.schema[name].dataType)
        for name, value in assignments.items()
    }
    return UpdateResult(
        table.withColumns(_conditional_assignments(condition, values)),
        _build_change_images(table.filter(condition), table.columns, values),
    )


def require_valid_update(
    update: UpdateResult, columns: Sequence[str], spec: TableSpec, tables: TableProvider
) -> None:
    """Raise if ``columns`` includes a key or the update introduces a new constraint violation."""
    if keys := set(columns) & set(chain(["id"], *spec.unique)):
        raise ValueError(f"a bulk update cannot change the key columns {sorted(keys)}")

    def find_violations(image: str) -> DataFrame:
        row_checked = validate_rows(update.changes.select(f"{image}.*"), spec)
        fk_checked = validate_references(
            row_checked.select("id", *columns, "reason"), spec, tables
        )
        return split(fk_checked).rejected

    new_violations = find_violations("new").join(
        find_violations("old"), ["id", "reason"], "left_anti"
    )
    require_accepted(new_violations, f"updated rows of {spec.name}")


def update_from(table: DataFrame, new_values: DataFrame) -> UpdateResult:
    """Overwrite columns with those of ``new_values``, which has at most one row per ``id``."""
    update_columns = [name for name in new_values.columns if name != "id"]
    patches = new_values.select("id", struct(*update_columns).alias("_patch"))
    values = {
        name: col("_patch")[name].cast(table.schema[name].dataType)
        for name in update_columns
    }
    joined = table.join(patches, "id", "left")
    return UpdateResult(
        joined.withColumns(
            _conditional_assignments(col("_patch").isNotNull(), values)
        ).drop("_patch"),
        _build_change_images(table.join(patches, "id"), table.columns, values),
    )


def remap_ids(
    table: DataFrame, columns: Sequence[str], id_mapping: DataFrame
) -> UpdateResult:
    """Replace the ids in ``columns`` using the (old id, new id) pairs in ``id_mapping``."""
    joined = table
    new_id_columns = {name: f"_new_{name}" for name in columns}
    for name, new_id_column in new_id_columns.items():
        joined = joined.join(id_mapping.toDF(name, new_id_column), name, "left")
    values = {
        name: coalesce(new_id_column, name)
        for name, new_id_column in new_id_columns.items()
    }
    affected_rows = joined.filter(coalesce(*new_id_columns.values()).isNotNull())
    return UpdateResult(
        joined.withColumns(values).select(*table.columns),
        _build_change_images(affected_rows, table.columns, values),
    )


def apply_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge change feed records into a table, applying the latest change for each id.

    A delete removes the row; an insert or update upserts its after image.
    Columns missing from the images keep their existing values.
    """
    latest_changes = last_per_key(
        changes.select("id", "operation", "new", *CHANGE_ORDER), ["id"], CHANGE_ORDER
    )
    upserts = latest_changes.filter(col("operation") != DELETE).select("new.*")
    if missing_columns := [
        name for name in table.columns if name not in upserts.columns
    ]:
        upserts = upserts.join(table.select("id", *missing_columns), "id", "left")
    unchanged = table.join(latest_changes.select("id"), "id", "left_anti")
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def merge_images(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Build before and after images for the existing rows that :func:`apply_changes` affects.

    Each row is attributed to the latest change for its id.
    """
    image_columns = changes.schema["new"].dataType.names
    change_records = changes.select(
        "id", *CHANGE_ORDER, "user_name", "operation", "new"
    )
    existing = table.select("id", struct("*").alias("old"))
    merged_columns = (
        f"new.{name}" if name in image_columns else f"old.{name}"
        for name in table.columns
    )
    operation = when(col("operation") == DELETE, DELETE).otherwise(UPDATE)
    matched = last_per_key(change_records, ["id"], CHANGE_ORDER).join(existing, "id")
    return matched.withColumns({"operation": operation, "new": struct(*merged_columns)})


def evolve_schema(
    table: DataFrame, add: Sequence[Field] = (), drop: Sequence[str] = ()
) -> DataFrame:
    """Drop the columns in ``drop``, then add missing ``add`` fields with their default values."""
    pruned = table.drop(*drop)
    missing_fields = [field for field in add if field.name not in pruned.columns]
    return pruned.select(
        "*", *(field.default_value().alias(field.name) for field in missing_fields)
    )
