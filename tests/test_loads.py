"""Tests for staged loads, warehouse bootstrapping and synthetic data generation."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests import rows, seed
from tests.rows import NOW, at, index_by_key, create_df, line, to_tuples, values
from waybill.errors import RejectedRowsError
from waybill.functions import payloads
from waybill.functions.periods import REPORTING_MONTH
from waybill.operators import generators, quality
from waybill.plans import bootstrap
from waybill.sources.catalog import TIME
from waybill.sources.ranges import TimeRanges
from waybill.sources.warehouse import Warehouse


def staged_parcel(line_id, omit=(), **overrides):
    payload = rows.parcel(100 + line_id) | overrides
    return line(
        line_id, "parcels", {key: payload[key] for key in payload.keys() - set(omit)}
    )


def test_payload_must_be_single_valid_json_object(spark):
    # Synthetic malformed payloads.
    malformed = [
        None,
        "",
        "null",
        "5",
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
    ]
    malformed += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 1},{}]',
        '{"a": 1}{"a": 2}',
    ]
    valid = {' {"a": 1, "b": null}\n': {"a": "1", "b": None}, "{}": {}}
    raw_df = spark.createDataFrame(
        [(text,) for text in [*malformed, *valid]], "text string"
    )
    parsed_df = raw_df.withColumn("parsed", payloads.parse_json_object(col("text")))
    assert index_by_key(parsed_df, "text", "parsed") == dict.fromkeys(malformed) | valid


def test_timestamp_cast_requires_complete_valid_date(spark):
    expected = {"2026-03-05 14:30:00": datetime(2026, 3, 5, 14, 30), "2026-03-04": NOW}
    expected |= dict.fromkeys(
        ["2026", "2026-02-30 10:00:00", "2026-03-05 14:30:00+03:00", "soon"]
    )
    raw_df = spark.createDataFrame([(text,) for text in expected], "text string")
    typed_df = raw_df.withColumn("time", payloads.try_cast_text(col("text"), TIME))
    assert index_by_key(typed_df, "text", "time") == expected


def test_null_keys_do_not_violate_uniqueness(spark, tables):
    incoming_df = create_df(
        spark,
        "tenants",
        [rows.tenant(n, dept_id) for n, dept_id in enumerate([None] * 2)],
    )
    validated_df = quality.validate_unique(
        incoming_df, tables["tenants"], ["department_id"], "id"
    )
    assert index_by_key(validated_df, "id", "reason") == {0: None, 1: None}


def test_bootstrap_reports_all_violation_types_and_fails_in_strict_mode(
    spark, folders, caplog
):
    invalid_parcels = [
        rows.parcel(1, kg="0", created_at=None),
        rows.parcel(1, sender=99, tracking_number="x" * 21),
        rows.parcel(3, sender=99, tracking_number="x" * 21),
    ]
    dirs = folders(
        parcels=invalid_parcels,
        parcel_movements=[rows.movement(1, parcel_id=2, status=11)],
    )
    with pytest.raises(RejectedRowsError):
        bootstrap.bootstrap_warehouse(spark, *dirs, strict=True)

    warehouse = Warehouse(spark, *dirs)
    assert warehouse.published() == ["integrity_report"]
    assert set(to_tuples(warehouse["integrity_report"].filter("breaches > 0"))) == {
        ("parcels", "not_null", "created_at", 1),
        ("parcels", "length", "tracking_number", 2),
        ("parcels", "check", "bad_amount", 1),
        ("parcels", "unique", "id", 1),
        ("parcels", "unique", "tracking_number", 1),
        ("parcels", "reference", "sender_client_id", 2),
        ("parcel_movements", "reference", "parcel_id", 1),
        ("parcel_movements", "reference", "status_id", 1),
    }
    counts = bootstrap.bootstrap_warehouse(spark, *dirs)
    assert index_by_key(counts, "table_name", "row_count")["parcels"] == 3
    assert "2 rows of parcels break the length rule on tracking_number" in caplog.text


def test_current_month_read_prunes_other_partitions(spark, folders):
    start = REPORTING_MONTH.start
    end = REPORTING_MONTH.end
    timestamps = [start - timedelta(microseconds=1), start, end]
    dirs = folders(
        parcels=[rows.parcel(id, created_at=ts) for id, ts in enumerate(timestamps)]
    )
    assert index_by_key(
        bootstrap.partition_parcels(spark, *dirs), "id", "partition_name", "reason"
    ) == {
        0: ("archive", None),
        1: ("current", None),
        2: (None, "no_partition"),
    }

    warehouse = Warehouse(spark, *dirs)
    [table_dir] = warehouse.locations(bootstrap.PARTITIONED_PARCELS)
    [archive_file] = Path(table_dir).glob("partition_name=archive/*.parquet")
    # Corrupt the archive partition so that the read fails unless the partition is pruned.
    archive_file.write_text("not a Parquet file")
    table = warehouse[bootstrap.PARTITIONED_PARCELS]
    assert values(
        TimeRanges.around(REPORTING_MONTH).read(table, REPORTING_MONTH), "id"
    ) == [1]


def test_derive_tenants_is_idempotent(spark, folders):
    same_address_departments = [
        rows.department(id, city="Двойной", address="общий") for id in (11, 12)
    ]
    dirs = folders(departments=seed.TABLES["departments"] + same_address_departments)
    first_run = index_by_key(
        bootstrap.derive_tenants(spark, *dirs), "department_id", "reason", "tenant_id"
    )
    bootstrap.derive_tenants(spark, *dirs)

    assert first_run == {11: (None, 11), 12: ("duplicate_key", None)}
    inserted_df = Warehouse(spark, *dirs)["tenants"].filter("id > 10")
    assert to_tuples(inserted_df) == [(11, "Двойной, общий", 11)]


def assert_uniform(samples, categories):
    counts = Counter(samples)
    expected = len(samples) / len(categories)
    assert set(counts) == set(categories)
    assert all(abs(count - expected) < 5 * expected**0.5 for count in counts.values())


def test_generated_clients_are_uniform_independent_and_deterministic(spark, folders):
    source, _ = folders()
    clients = sorted(
        bootstrap.generate_clients(spark, source, count=10_000, seed=3).collect()
    )

    assert [row.id for row in clients] == list(range(12, 10_012))
    names = [
        (last, first)
        for last in generators.LAST_NAMES
        for first in generators.FIRST_NAMES
    ]
    assert_uniform([(row.last_name, row.first_name) for row in clients], names)
    assert_uniform(
        [int(row.address.removeprefix(generators.STREET)) for row in clients],
        range(1, 151),
    )
    assert all(re.fullmatch(r"89[1-9]\d{8}", row.phone) for row in clients)
    assert generators.generate_clients(spark, 5, 3, 11).collect() == clients[:5]
    assert generators.generate_clients(spark, 5, 4, 11).collect() != clients[:5]


def test_generated_parcels_sample_existing_ids_regardless_of_partitioning(
    spark, scattered_spark, folders
):
    client_ids = [3, 4, 900, 2**40]
    source, _ = folders(postal_clients=[rows.client(id) for id in client_ids])
    parcels, rerun_parcels = (
        sorted(bootstrap.generate_parcels(session, source, count=4_000).collect())
        for session in (spark, scattered_spark)
    )

    assert parcels == rerun_parcels
    assert [row.tracking_number for row in parcels] == [
        rows.tracking(id) for id in range(11, 4_011)
    ]
    pairs = [(sender, recipient) for sender in client_ids for recipient in client_ids]
    assert_uniform(
        [(row.sender_client_id, row.recipient_client_id) for row in parcels], pairs
    )
    assert_uniform([row.arrival_department_id for row in parcels], range(1, 11))
    assert_uniform(
        [(row.delivery_lo - row.created_at.date()).days for row in parcels],
        range(2, 10),
    )
    assert_uniform(
        [(row.delivery_hi - row.delivery_lo).days for row in parcels], range(1, 5)
    )
    assert_uniform(
        [tuple(row.tags) for row in parcels],
        [tuple(tags) for tags in generators.TAG_SETS],
    )
    assert all(Decimal("0.1") <= row.weight_kg <= 25 for row in parcels)
    assert all(100 <= row.declared_value <= 50_000 for row in parcels)
    assert all(
        datetime(2025, 1, 1) <= row.created_at <= datetime(2026, 2, 28)
        for row in parcels
    )


def test_generated_legs_are_loaded_except_self_loops(spark, folders):
    dirs = folders()
    legs = sorted(bootstrap.generate_and_load_legs(spark, *dirs).collect())

    assert [row.reason for row in legs] == ["self_loop"] * 3_334 + [None] * 6_666
    assert [row.id for row in legs] == [None] * 3_334 + list(range(11, 6_677))
    assert Warehouse(spark, *dirs)["route_segments"].count() == 6_676
    # Rounding halves the probability of departments 1 and 10, so count them as one category.
    assert_uniform([row.departure_department_id % 9 for row in legs], range(9))
