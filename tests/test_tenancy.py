"""Tests for tenant read and write access control."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.rows import index_by_key, change, employee, event, movement, values
from tests.seed import stored
from waybill.operators import tracking
from waybill.plans import tenancy as jobs
from waybill.sources.warehouse import Warehouse

ALL_IDS = [list(range(1, count + 1)) for count in (13, 10, 11, 10)]
NO_IDS = [[], [], [], []]
VISIBLE_IDS_BY_TENANT = {
    1: [[1, 2, 5, 6], [1, 2, 3, 6, 7, 9], [1, 2, 3, 4, 5, 7, 8, 10], [1, 2]],
    3: [[10, 11], [4, 5, 8, 9], [2, 3, 5, 6, 8, 9], [6]],
    5: [[3, 4, 7, 12], [], [], [4, 5]],
}


def test_tenant_writes_are_split_into_accepted_and_rejected(spark, folders):
    outgoing = stored("parcels", 1)
    incoming = stored("parcels", 2)
    cases = [
        ("employees", None, employee(20), "read_only"),
        (
            "parcels",
            outgoing,
            outgoing | {"departure_department_id": 3},
            "check_failed",
        ),
        ("parcels", incoming, incoming, "check_failed"),
        ("parcels", incoming, incoming | {"departure_department_id": 1}, None),
        ("parcels", incoming, None, None),
        ("parcels", stored("parcels", 4), None, "not_visible"),
        ("parcel_movements", None, movement(20, tenant=1), None),
        ("parcel_movements", None, movement(20, tenant=3), "check_failed"),
    ]
    writes = [
        change(id, table_name, old, new, user_name="clerk1", tenant_setting="1")
        for id, (table_name, old, new, _) in enumerate(cases)
    ]
    dirs = folders(row_changes=writes)
    jobs.check_tenant_writes(spark, *dirs)

    warehouse = Warehouse(spark, *dirs)
    assert values(warehouse["accepted_tenant_writes"], "change_id") == [3, 4, 6]
    assert index_by_key(warehouse["rejected_tenant_writes"], "change_id", "reason") == {
        id: case[3] for id, case in enumerate(cases) if case[3]
    }


def test_password_hash_change_requires_exact_flag_value(spark, folders):
    # Each case is (old hash, new hash, session flag, expect changed, expect rejected).
    cases = [
        ("made-up-a", "made-up-b", "true", True, False),
        ("made-up-a", "made-up-b", "TRUE", True, True),
        ("made-up-a", "made-up-b", "on", True, True),
        ("made-up-a", "made-up-b", None, True, True),
        ("made-up-a", "made-up-a", None, False, False),
        ("made-up-a", None, None, True, True),
        (None, "made-up-b", None, True, True),
        (None, "made-up-b", "true", True, False),
        (None, None, None, False, False),
    ]
    changes, expected = [], {}
    for id, (old, new, flag, changed, rejected) in enumerate(cases):
        images = employee(1, password_hash=old), employee(
            1, password_hash=new, position_id=2
        )
        changes.append(change(id, "employees", *images, allow_password_change=flag))
        expected[id] = (1, changed, "password_protected" if rejected else None)
    result = jobs.guard_password_changes(spark, *folders(row_changes=changes * 2))
    assert (
        index_by_key(result, "change_id", "employee_id", "password_changed", "reason")
        == expected
    )
