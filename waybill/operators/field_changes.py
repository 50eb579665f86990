"""Extract field-level changes from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    explode_outer,
    inline_outer,
    lit,
    map_keys,
    struct,
    when,
)

from waybill.functions.json_values import parse_json_fields
from waybill.operators.feeds import DELETE

_HEADER_COLUMNS = ["table_name", "record_id", "changed_by", "change_time"]


def with_parsed_images(change_log: DataFrame) -> DataFrame:
    """Parse each entry's images into map columns ``old`` and ``new``, null where parsing fails."""
    # A generator is evaluated once, whereas a projection would be inlined into every later filter.
    images = struct(
        *(parse_json_fields(col(f"{side}_data")).alias(side) for side in ("old", "new"))
    )
    return change_log.select("*", inline_outer(array(images)))


def field_changes(change_log: DataFrame) -> DataFrame:
    """Return one row per field ``changed`` or ``deleted`` by a log entry, across all tables.

    Values are JSON text, and a missing field is treated as null. An entry whose images are not
    complete JSON objects is ``unreadable``, and an update with no differences, possibly due to
    masking, is ``no_visible_change``. Both cases produce one row with an empty ``field``.
    """
    old = col("old")
    new = col("new")
    field = col("field")
    is_delete = col("operation") == DELETE
    all_fields = array_union(map_keys(old), map_keys(new))
    changed_fields = F.filter(all_fields, lambda name: ~old[name].eqNullSafe(new[name]))
    affected_fields = when(is_delete, map_keys(old)).otherwise(changed_fields)
    finding = (
        when(old.isNull() | ~is_delete & new.isNull(), "unreadable")
        .when(is_delete, "deleted")
        .when(field.isNull(), "no_visible_change")
        .otherwise("changed")
    )
    exploded = with_parsed_images(change_log).withColumn(
        "field", explode_outer(affected_fields)
    )
    return exploded.filter(field.isNotNull() | (finding != "deleted")).select(
        "log_id",
        coalesce(field, lit("")).alias("field"),
        *_HEADER_COLUMNS,
        finding.alias("finding"),
        old[field].alias("old_value"),
        when(~is_delete, new[field]).alias("new_value"),
    )
