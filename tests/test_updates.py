"""Tests for merges and bulk updates."""

from __future__ import annotations

import json
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from tests.rows import index_by_key, change, client, parcel, to_tuples
from tests.seed import stored
from waybill.errors import RejectedRowsError
from waybill.operators.mutation import Statement
from waybill.plans import updates
from waybill.sources.catalog import ROUTE_COLUMNS
from waybill.sources.warehouse import Warehouse


def test_parcel_updates_log_actual_before_image(spark, folders):
    stale = parcel(1, kg="77")
    changes = [
        change(1, "parcels", stale, parcel(1, sender=9, kg="2", tags=["urgent"])),
        change(2, "parcels", stale, parcel(1, kg="3")),
        change(3, "parcels", stale, parcel(1, kg="0")),
        change(4, "parcels", stale, parcel(99)),
    ]
    dirs = folders(row_changes=changes)
    result = updates.merge_parcel_updates(spark, *dirs)
    warehouse = Warehouse(spark, *dirs)

    assert index_by_key(result, "id", "weight_kg", "tags", "updates_accepted")[1] == (
        3,
        None,
        2,
    )
    log = index_by_key(warehouse["row_change_log"], "change_id", "old_data", "new_data")
    images = [json.loads(image) for id in sorted(log) for image in log[id]]
    assert [image["weight_kg"] for image in images] == [1.5, 2, 2, 3]
    assert {image["sender_client_id"] for image in images} == {1}
    rejected = index_by_key(warehouse["rejected_parcel_updates"], "change_id", "reason")
    assert rejected == {3: "bad_amount", 4: "unknown_parcel"}


def test_parcel_merge_scans_full_table_only_for_extract_and_rewrite(
    strained_spark, folders, monkeypatch
):
    # Synthetic edge cases: a duplicate parcel, a null id and a redelivered update.
    null_id_parcel = parcel(1) | {"id": None}
    changes = [
        *[change(1, "parcels", parcel(1), parcel(1, kg="2"))] * 2,
        change(2, "parcels", parcel(2), parcel(2, kg="3")),
        change(3, "parcels", null_id_parcel, null_id_parcel),
    ]
    dirs = folders(
        parcels=[*map(parcel, (1, 2, 2, 3)), null_id_parcel], row_changes=changes
    )
    input_files = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **options):
        input_files.append(" ".join(writer._df.inputFiles()))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    result = updates.merge_parcel_updates(strained_spark, *dirs)
    warehouse = Warehouse(strained_spark, *dirs)

    merged = to_tuples(result, "id", "weight_kg")
    assert Counter(merged) == {(1, 2): 1, (2, 3): 2, (3, 1): 1, (None, 1): 1}
    assert Counter(to_tuples(warehouse["row_change_log"], "change_id")) == {
        (1,): 1,
        (2,): 4,
    }
    rejected = index_by_key(warehouse["rejected_parcel_updates"], "change_id", "reason")
    assert rejected == {3: "unknown_parcel"}
    assert sum("/parcels.parquet" in files for files in input_files) == 2


def test_assignments_use_pre_update_values_and_updated_rows_are_logged(spark, folders):
    dirs = folders()
    assignments = dict(zip(ROUTE_COLUMNS, reversed(ROUTE_COLUMNS))) | {
        "weight_kg": "weight_kg / 3"
    }
    result = updates.update_parcels_where(
        spark, *dirs, condition="id = 2 OR tags[0] = 'x'", assignments=assignments
    )

    updated = result.filter("touched")
    assert to_tuples(updated, "id", *ROUTE_COLUMNS, "weight_kg") == [
        (2, 1, 2, Decimal("0.267"))
    ]
    [entry] = Warehouse(spark, *dirs)["row_change_log"].collect()
    assert json.loads(entry.old_data)["weight_kg"] == float(
        stored("parcels", 2)["weight_kg"]
    )


@pytest.mark.parametrize(
    ("assignments", "error", "message"),
    [
        ({"weight_kg": "weight_kg - 1"}, RejectedRowsError, "3 bad_amount"),
        ({"sender_client_id": "99"}, RejectedRowsError, "10 unknown_reference"),
        ({"tracking_number": "'same'"}, ValueError, "key columns"),
    ],
)
def test_update_violating_constraint_publishes_nothing(
    spark, folders, assignments, error, message
):
    dirs = folders()
    with pytest.raises(error, match=message):
        updates.update_parcels_where(
            spark, *dirs, condition="true", assignments=assignments
        )
    assert Warehouse(spark, *dirs).published() == []


def test_preexisting_violation_does_not_block_update(spark, folders):
    dirs = folders(parcels=[parcel(1, tracking_number="x" * 21)])
    assignments = {"weight_kg": "weight_kg * 2"}
    result = updates.update_parcels_where(
        spark, *dirs, condition="true", assignments=assignments
    )
    assert to_tuples(result, "weight_kg", "touched") == [(2, True)]


def test_tenant_cannot_reassign_parcel_to_another_department(spark, folders):
    dirs = folders()
    options = {"assignments": {"departure_department_id": "3"}, "tenant": 1}
    with pytest.raises(RejectedRowsError, match="1 check_failed"):
        updates.update_parcels_where(spark, *dirs, condition="id = 1", **options)
    assert Warehouse(spark, *dirs).published() == []
    hidden_row_result = updates.update_parcels_where(
        spark, *dirs, condition="id = 4", **options
    )
    assert hidden_row_result.filter("touched").count() == 0


def test_tenant_statements_are_applied_sequentially(spark, folders):
    # The tenant's department is the origin of parcels 1, 3 and 7 and the destination of 2, 6 and 9.
    add_weight = Statement("id <= 4", {"weight_kg": "weight_kg + 1"})
    statements = [add_weight, Statement("id = 2", {ROUTE_COLUMNS[0]: "1"}), add_weight]
    dirs = folders()
    for _ in range(2):
        result = updates.update_parcels_as_tenant(spark, *dirs, statements=statements)
    final_state = {
        1: (1, 2, Decimal("2.5")),
        2: (1, 1, Decimal("1.8")),
        3: (1, 4, Decimal("6.2")),
    }
    assert sorted(to_tuples(result)) == [
        (1, 1, "rolled_back", *final_state[1]),
        (1, 2, "check_failed", *final_state[2]),
        (1, 3, "rolled_back", *final_state[3]),
        (2, 2, "updated", *final_state[2]),
        *((3, id, "updated", *final_state[id]) for id in final_state),
    ]
    warehouse = Warehouse(spark, *dirs)
    assert index_by_key(warehouse["parcels"], "id", "weight_kg")[4] == Decimal("2.1")
    log = sorted(
        to_tuples(warehouse["row_change_log"], "log_id", "record_id", "changed_by")
    )
    assert [entry[1:] for entry in log] == [(id, "tenant 1") for id in "2123"]


@pytest.mark.parametrize(
    ("context", "reached"),
    [({"tenant": 99}, 0), ({"tenant": "x"}, 0), ({"user": "auditor"}, 10)],
)
def test_unknown_tenant_updates_no_parcels_and_auditor_updates_all(
    spark, folders, context, reached
):
    statements = [Statement("true", {ROUTE_COLUMNS[0]: "3"})]
    result = updates.update_parcels_as_tenant(
        spark, *folders(), statements=statements, **context
    )
    assert to_tuples(result, "outcome", ROUTE_COLUMNS[0]) == [("updated", 3)] * reached
