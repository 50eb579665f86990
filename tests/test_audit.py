"""Tests for the change log, log retention and PII protection."""

from __future__ import annotations

import json
import logging
from datetime import timedelta

import pytest

from tests.rows import (
    KEY,
    NOW,
    add_file,
    read_all_text,
    at,
    index_by_key,
    change,
    client,
    employee,
    movement,
)
from waybill.operators.privacy import MASK
from waybill.plans import audit, privacy
from waybill.sources.warehouse import Warehouse

# Substrings of every synthetic phone number, address and password hash in the seed data.
PII_VALUES = ("8000000", "Скрытый", "made-up-hash")


def test_change_log_records_updates_and_deletes_without_pii(spark, folders):
    feed = [
        change(1, "postal_clients", client(1), client(1, phone=None)),
        change(2, "employees", employee(1), employee(1), operation="DELETE"),
        change(3, "postal_clients", new=client(20)),
        change(4, "parcel_movements", old=movement(1)),
        change(5, "postal_clients", operation="UPDATE"),
    ]
    source, root = folders(row_changes=feed)
    result = audit.audit_change_log(spark, source, root)
    log = index_by_key(result, "log_id", "record_id", "old_data", "new_data")

    assert set(log) == {1, 2, 5}
    assert (
        json.loads(log[1][1])
        == json.loads(log[1][2])
        == client(1, phone=MASK, address=MASK)
    )
    assert ("password_hash" in json.loads(log[2][1]), log[2][2]) == (False, None)
    assert log[5] == (None, None, None)
    assert not any(pii_value in read_all_text(root) for pii_value in PII_VALUES)


def test_archiving_moves_rows_strictly_before_cutoff_and_is_idempotent(
    spark, folders, caplog
):
    caplog.set_level(logging.INFO, "waybill")
    dirs = folders(
        row_changes=[change(id, "postal_clients", old=client(1)) for id in (1, 2, 3)]
    )
    retention = {"days": 2, "as_of": at(2) + timedelta(days=2)}
    before_images = index_by_key(
        audit.audit_change_log(spark, *dirs), "log_id", "old_data"
    )
    audit.archive_change_log(spark, *dirs, **retention)
    audit.audit_change_log(spark, *dirs)
    index_df = audit.archive_change_log(spark, *dirs, **retention)

    assert index_by_key(index_df, "log_id", "location") == {
        1: "archive",
        2: "live",
        3: "live",
    }
    archive_df = Warehouse(spark, *dirs)["row_change_log_archive"]
    assert index_by_key(archive_df, "log_id", "old_data") == {1: before_images[1]}
    assert [message.split(" log rows")[0] for message in caplog.messages] == [
        "moved 1",
        "moved 0",
    ]


def test_snapshots_are_compared_before_masking(spark, folders, tmp_path):
    dirs = folders(postal_clients=[client(1), client(2), client(3), client(4)])
    new_snapshot = [
        client(1),
        client(2, phone="8111"),
        client(4, middle_name=""),
        client(5),
    ]
    add_file(tmp_path, "postal_clients", new_snapshot)
    options = {"later_dir": str(tmp_path), "user": "auditor", "as_of": NOW}
    audit.capture_snapshot_changes(spark, *dirs, **options)
    log_df = audit.capture_snapshot_changes(spark, *dirs, **options)

    assert index_by_key(
        log_df, "record_id", "operation", "changed_by", "change_time"
    ) == {
        "2": ("UPDATE", "auditor", NOW),
        "3": ("DELETE", "auditor", NOW),
        "4": ("UPDATE", "auditor", NOW),
    }
    add_file(tmp_path, "postal_clients", [client(3, first_name="Ия")])
    next_log_df = audit.capture_snapshot_changes(spark, *dirs, **options)
    assert index_by_key(next_log_df, "record_id", "operation") == dict.fromkeys(
        "234", "UPDATE"
    )


def test_each_change_is_reconciled_with_previous_row_state(spark, folders):
    renamed_client = client(1, last_name="марков-1", middle_name="")
    feed = [
        change(9, "postal_clients", client(1), renamed_client, second=1),
        change(2, "postal_clients", client(1), client(1)),
        change(3, "postal_clients", new=client(1)),
        change(4, "postal_clients", old=client(1)),
        change(5, "postal_clients", old=client(1)),
        change(6, "postal_clients", new=client(1)),
        change(7, "employees", old=employee(1)),
        change(8, "employees", operation="UPDATE"),
    ]
    result = audit.reconcile_change_feed(spark, *folders(row_changes=feed * 2))
    assert index_by_key(
        result, "change_id", "previous_change_id", "finding", "differing_columns"
    ) == {
        9: (None, None, []),
        2: (9, "stale_image", ["last_name", "middle_name"]),
        3: (2, "already_exists", []),
        4: (3, None, []),
        5: (4, "missing_row", []),
        6: (5, None, []),
        7: (None, None, []),
    }


def test_redacted_export_contains_no_pii(spark, folders):
    source, root = folders()
    privacy.export_redacted_people(spark, source, root)
    assert "Марков-1" in read_all_text(root)
    assert not any(pii_value in read_all_text(root) for pii_value in PII_VALUES)


def test_encryption_is_randomised_and_does_not_leak_plaintext_or_key(
    spark, folders, capsys
):
    source, root = folders(postal_clients=[client(1) | {"id": id} for id in range(5)])
    ciphertexts = set()
    for _ in range(2):
        result = privacy.encrypt_client_data(spark, source, root, key=KEY)
        encrypted_df = Warehouse(spark, source, root)["postal_clients_encrypted"]
        ciphertexts |= {bytes(row.phone) for row in encrypted_df.collect()}

    assert len(ciphertexts) == 10
    assert {row.phone for row in result.collect()} == {client(1)["phone"]}
    result.explain(extended=True)
    output = (capsys.readouterr().out + read_all_text(root)).lower()
    assert "aes" in output
    assert not any(
        secret.lower() in output for secret in (*PII_VALUES, KEY.decode(), KEY.hex())
    )
