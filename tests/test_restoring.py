"""Tests that restoring a dump is equivalent to inserting its rows sequentially."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from tests import rows
from tests.rows import (
    index_by_key,
    client,
    department,
    employee,
    leg,
    movement,
    parcel,
    tenant,
    to_tuples,
)
from waybill.errors import RejectedRowsError
from waybill.operators.restoring import validate_keys
from waybill.plans.maintenance import restore_from_dump
from waybill.sources.catalog import DUMP_SPEC_BY_TABLE
from waybill.sources.warehouse import Warehouse

# (table name, row, expected rejection reason). The reason is None for valid rows.
DUMP = [
    ("departments", department(1), None),
    ("departments", department(2), None),
    ("departments", department(2) | {"id": 3}, "duplicate_key"),
    ("departments", department(4, department_type_id=5), "unknown_reference"),
    ("departments", department(5, zip_code="1" * 11, city=None), "missing_value"),
    ("tenants", tenant(1, 1), None),
    ("tenants", tenant(2, 1), "duplicate_key"),
    ("tenants", tenant(2, None), None),
    ("tenants", tenant(3, None), None),
    ("tenants", tenant(4, 3), "unknown_reference"),
    ("route_segments", leg(1, 1, 2, minutes=None), None),
    ("route_segments", leg(2, 9, 9), "check_failed"),
    ("employees", employee(1, last_name="🙂" * 100), None),
    ("employees", employee(2, login="x" * 51, position_id=7), "too_long"),
    ("postal_clients", client(1), None),
    ("postal_clients", client(1), "duplicate_key"),
    ("postal_clients", client(2) | {"id": None}, "missing_value"),
    ("parcels", parcel(1, 1, 1, kg="0"), "check_failed"),
    ("parcels", parcel(1, 1, 1), None),
    ("parcels", parcel(2, 1, 2), "unknown_reference"),
    ("parcels", parcel(3, 1, 1, declared_value=None), "missing_value"),
    ("parcel_movements", movement(1), None),
    ("parcel_movements", movement(2, parcel_id=2), "unknown_reference"),
]


def test_rejections_cascade_and_missing_columns_use_defaults(spark, folders):
    dumps = {}
    for row_no, (name, row, _) in enumerate(DUMP):
        dump_row = row | {"row_no": row_no, "table_name": name}
        dumps.setdefault(DUMP_SPEC_BY_TABLE[name].name, []).insert(0, dump_row)
    dirs = folders(**dumps)
    with pytest.raises(RejectedRowsError, match="2 check_failed"):
        restore_from_dump(spark, *dirs, strict=True)
    assert not Path(dirs[1]).exists()

    expected = {
        i: (name, row["id"], reason) for i, (name, row, reason) in enumerate(DUMP)
    }
    for _ in range(2):
        result = restore_from_dump(spark, *dirs)
        assert index_by_key(result, "row_no", "table_name", "id", "reason") == expected
    warehouse = Warehouse(spark, *dirs)
    assert to_tuples(warehouse["route_segments"]) == [(1, 1, 2, None, 0)]
    assert to_tuples(warehouse["postal_clients"]) == [tuple(client(1).values())]
    assert to_tuples(warehouse["parcels"]) == [(*parcel(1, 1, 1).values(), None, None)]
    assert rows.values(warehouse["tenants"], "id") == [1, 2, 3]


@pytest.mark.parametrize("rows_per_walk", [60, 1000])
def test_chained_key_conflicts_are_resolved_in_row_order(
    scattered_spark, rows_per_walk
):
    rng = random.Random(0)
    pairs = [(n // 2, (n + 1) // 2) for n in range(100)]
    for _ in range(300):
        pairs.append(
            (rng.choice([7, rng.randrange(150)]), rng.choice([None, *range(150)]))
        )
    accepted_keys, expected = set(), {}
    for row_no, (a, b) in enumerate(pairs):
        keys = {("a", a), ("b", b)} - {("b", None)}
        expected[row_no] = (
            "duplicate_key" if accepted_keys & keys else accepted_keys.update(keys)
        )

    numbered_rows = [(row_no, *pair) for row_no, pair in enumerate(pairs)]
    df = scattered_spark.createDataFrame(numbered_rows, "row_no bigint, a int, b int")
    validated_df = validate_keys(df, [["a"], ["b"]], rows_per_walk)
    assert index_by_key(validated_df, "row_no", "reason") == expected
