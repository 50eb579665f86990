"""Tests that Bloom filters, ID ranges and bucketing avoid unnecessary scans and shuffles."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from tests import rows
from tests.rows import change, client, movement, parcel, status_request, values
from waybill.operators import search
from waybill.sources.warehouse import Warehouse


def count_scanned_rows(df):
    """Return the number of rows output by the Parquet scan, before Spark applies its own filter."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_lookup_on_unsorted_key_skips_row_groups(spark, folders):
    unsorted_parcels = [
        parcel(id, sender=id) for id in (n * 7919 % 4000 for n in range(4000))
    ]
    warehouse = Warehouse(spark, *folders(parcels=unsorted_parcels))
    with warehouse.transaction() as transaction:
        for name in ("parcels", "copy_without_filters"):
            transaction.replace(name, warehouse["parcels"].repartition(8))

    for table, expected in (
        (warehouse["parcels"], 500),
        (warehouse["copy_without_filters"], 4000),
    ):
        by_tracking_number = search.lookup_by_key(
            table, "tracking_number", [rows.tracking(2024)]
        )
        for result in (by_tracking_number, search.parcels_by_sender(table, 2024)):
            assert (values(result, "id"), count_scanned_rows(result)) == (
                [2024],
                expected,
            )


def shuffles_movements(df):
    """Return whether the plan shuffles movements before aggregating them to one row per parcel."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    [scan_index] = (
        i
        for i, line in enumerate(lines)
        if re.search(r"Scan parquet .*status_id#", line)
    )
    final_agg_index = [
        i for i, line in enumerate(lines[:scan_index]) if "Aggregate(key" in line
    ][-2]
    return any(
        "Exchange hashpartitioning" in line
        for line in lines[final_agg_index:scan_index]
    )
