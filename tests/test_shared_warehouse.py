"""Jobs run in sequence on a shared warehouse preserve key integrity, encryption and pricing."""

from __future__ import annotations

import json
from decimal import Decimal
from pathlib import Path

import pytest

from tests import rows, seed
from tests.jobs import JOBS
from tests.rows import (
    KEY,
    read_all_text,
    index_by_key,
    change,
    client,
    line,
    registration,
    to_tuples,
    values,
)
from tests.seed import SUMMER, stored
from waybill.errors import ConfigurationError
from waybill.operators.privacy import MASK
from waybill.plans.privacy import ensure_clients_encrypted
from waybill.sources.warehouse import Warehouse


@pytest.fixture
def service(spark, folders):
    """Factory that seeds tables with overrides and returns a job runner and a warehouse opener."""

    def make_service(**overrides):
        dirs = folders(**overrides)

        def run_job(name, **options):
            return JOBS[name](spark, *dirs, **options)

        return run_job, lambda: Warehouse(spark, *dirs)

    return make_service


def discount_change(change_id, client_id, old_rate, new_rate):
    images = (
        client(client_id, personal_discount=Decimal(rate))
        for rate in (old_rate, new_rate)
    )
    return change(change_id, "postal_clients", *images)


def test_merged_and_rejected_changes_to_encrypted_clients_store_no_plaintext(service):
    relocated = client(2, address=client(3)["address"])
    run_job, open_warehouse = service(
        row_changes=[
            change(1, "postal_clients", client(2), relocated),
            change(2, "postal_clients", new=client(30)),
            change(3, "postal_clients", old=client(1)),
        ]
    )
    ensure_clients_encrypted(open_warehouse(), KEY)
    for name in ("merge_client_changes", "audited_maintenance"):
        with pytest.raises(ConfigurationError, match="right key"):
            run_job(name)
    assert open_warehouse().published() == ["postal_clients"]

    merged = index_by_key(
        run_job("merge_client_changes", key=KEY), "id", "phone", "address"
    )

    for row in (client(1), relocated, client(30)):
        assert merged[row["id"]] == (row["phone"], row["address"])
    assert index_by_key(
        open_warehouse()["rejected_client_changes"], "change_id", "new"
    ) == {3: None}
    stored_text = read_all_text(open_warehouse().root)
    assert not any(secret in stored_text for secret in ("80000", "Скрытый"))


def test_maintenance_logs_only_applied_changes(service):
    updated_parcels = (stored("parcels", 2, weight_kg=Decimal(kg)) for kg in (3, 4))
    run_job, open_warehouse = service(
        row_changes=[
            change(1, "parcels", old={"id": 5}, second=9),
            change(2, "parcels", old={"id": 5}, user_name="first"),
            change(3, "postal_clients", old=client(9)),
            change(4, "postal_clients", old=client(1)),
            change(5, "employees", old=rows.employee(10)),
            change(6, "postal_clients", client(2), client(2, middle_name="overruled")),
            change(7, "postal_clients", new=client(2, middle_name="decides")),
            change(8, "postal_clients", new=client(30)),
            *(
                change(id, "parcels", {"id": 0}, new)
                for id, new in zip((10, 11), updated_parcels)
            ),
            change(12, "parcels", {"id": 5}, stored("parcels", 5)),
        ]
    )
    log = run_job("audited_maintenance")
    assert index_by_key(
        log, "change_id", "table_name", "record_id", "operation", "changed_by"
    ) == {
        2: ("parcels", "5", "DELETE", "first"),
        3: ("postal_clients", "9", "DELETE", "app_owner"),
        5: ("employees", "10", "DELETE", "app_owner"),
        7: ("postal_clients", "2", "UPDATE", "app_owner"),
        10: ("parcels", "2", "UPDATE", "app_owner"),
        11: ("parcels", "2", "UPDATE", "app_owner"),
    }
    assert len(set(values(log, "log_id"))) == 6
    images = index_by_key(log, "change_id", "old_data", "new_data")
    masked = client(2, phone=MASK, address=MASK)
    assert list(map(json.loads, images[7])) == [
        masked,
        masked | {"middle_name": "decides"},
    ]
    assert [json.loads(image)["weight_kg"] for image in images[11]] == [3, 4]
    assert (
        not {"password_hash", "db_roles"} & set(json.loads(images[5][0]))
        and not images[5][1]
    )
    assert index_by_key(
        open_warehouse()["rejected_bulk_deletes"], "change_id", "reason"
    ) == {4: "blocked"}


def test_client_deduplication_reassigns_parcels_to_lowest_id(service):
    relocated = client(1, address="new") | {"id": 7}
    new_contact = client(1, address="new", phone="1")
    run_job, open_warehouse = service(
        postal_clients=[
            client(1),
            client(2),
            client(3),
            relocated,
            new_contact | {"id": 5},
        ],
        parcels=[
            rows.parcel(1, 5, 7),
            rows.parcel(2, 1, 2, value="0.5"),
            rows.parcel(3, 2, 7),
        ],
    )
    for _ in range(2):
        assert sorted(to_tuples(run_job("merge_duplicate_clients"))) == [
            (1, 2, 2, 2, Decimal("100.5")),
            (2, 0, 1, 1, 100),
            (3, 0, 0, 0, 0),
        ]
    assert index_by_key(open_warehouse()["client_merges"], "id", "survivor_id") == {
        5: 1,
        7: 1,
    }
    log = open_warehouse()["row_change_log"]
    assert index_by_key(log, "record_id", "table_name", "operation") == {
        **dict.fromkeys("13", ("parcels", "UPDATE")),
        **dict.fromkeys("57", ("postal_clients", "DELETE")),
    }


def test_period_reports_prune_partitions_until_partitioned_copy_is_stale(
    service, capsys
):
    run_job, _ = service()
    report = run_job("partitioned_month_report", period=SUMMER)
    report_rows = sorted(to_tuples(report, "report", "position", "client_id", "value"))
    assert report_rows[:4] == [
        ("arppu", 1, None, Decimal("3033.33")),
        ("arpu", 1, None, Decimal("1137.50")),
        ("client_ltv", 1, 10, 50000),
        ("client_ltv", 2, 2, 15000),
    ]
    assert len(report_rows) == 18 and 7 not in {row[2] for row in report_rows}

    run_job("arppu", period=SUMMER).explain("formatted")
    assert "= current)" in capsys.readouterr().out.partition("PartitionFilters")[2]
    run_job(
        "update_parcels_where",
        condition="id = 7",
        assignments={"declared_value": "900"},
    )
    assert to_tuples(run_job("arppu", period=SUMMER)) == [(3000, 3, 1000)]
