"""Publishing is atomic, keeps the source intact and leaves no scratch files behind."""

from __future__ import annotations

from decimal import Decimal
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from tests.rows import index_by_key, to_tuples, values
from waybill.errors import ConcurrentWriteError, ConfigurationError, UnknownTableError
from waybill.operators.mutation import evolve_schema
from waybill.plans.upkeep import cluster_table, compact_tables, upgrade_parcel_layout
from waybill.sources.catalog import PARCEL_CORE_COLUMNS, TEXT
from waybill.sources.scratch import materialize, get_shared_dir
from waybill.sources.spec import Field
from waybill.sources.warehouse import Warehouse


@pytest.fixture
def open_warehouse(spark, folders):
    source_dir, warehouse_dir = folders()
    return lambda: Warehouse(spark, source_dir, warehouse_dir)


def test_append_copies_source_table_and_fills_defaults(spark, open_warehouse):
    warehouse = open_warehouse()
    with warehouse.transaction() as transaction:
        transaction.append("postal_clients", spark.range(12, 13))

    discounts = index_by_key(
        open_warehouse()["postal_clients"], "id", "personal_discount"
    )
    assert discounts == {id: Decimal(0) for id in range(1, 13)}
    assert Warehouse(spark, warehouse.source_dir)["postal_clients"].count() == 11


def test_failed_write_rolls_back_entire_transaction(spark, open_warehouse):
    with pytest.raises(PySparkException), open_warehouse().transaction(
        "doomed"
    ) as transaction:
        transaction.replace("parcels", spark.range(3))
        transaction.replace("notes", spark.range(1).select((1 / col("id")).alias("id")))

    warehouse = open_warehouse()
    assert warehouse.published() == []
    assert not warehouse.has_run("doomed")
    assert warehouse["parcels"].count() == 10


def test_reader_keeps_snapshot_when_table_is_replaced(spark, open_warehouse):
    with open_warehouse().transaction() as transaction:
        transaction.replace("notes", spark.range(2))
    snapshot = open_warehouse()["notes"]
    with open_warehouse().transaction() as transaction:
        transaction.replace("notes", spark.range(5, 6))

    assert values(snapshot, "id") == [0, 1]
    assert values(open_warehouse()["notes"], "id") == [5]


def test_second_concurrent_writer_is_rejected(spark, open_warehouse):
    first, second = open_warehouse(), open_warehouse()
    with first.transaction() as transaction:
        transaction.replace("notes", spark.range(1))
    with pytest.raises(ConcurrentWriteError), second.transaction() as transaction:
        transaction.replace("notes", spark.range(9))
    assert values(open_warehouse()["notes"], "id") == [0]


def test_dropping_and_recreating_column_discards_old_values(spark, open_warehouse):
    with open_warehouse().transaction() as transaction:
        notes = spark.range(1).withColumn("text", lit("old"))
        evolved = evolve_schema(
            notes, add=[Field("text", TEXT, default="blank")], drop=["text"]
        )
        transaction.replace("notes", evolved)
        transaction.append("notes", spark.range(1, 2).withColumn("text", lit(None)))
    assert index_by_key(open_warehouse()["notes"], "id", "text") == {
        0: "blank",
        1: None,
    }


def test_parcel_schema_upgrade_is_idempotent(open_warehouse):
    warehouse = open_warehouse()
    parcels = warehouse["parcels"]
    with warehouse.transaction() as transaction:
        legacy_rows = parcels.filter("id = 1").select(
            *PARCEL_CORE_COLUMNS, lit("x").alias("scratch")
        )
        transaction.replace("parcels", legacy_rows)

    new_rows = parcels.filter("id = 2").withColumn("tags", array(lit("urgent")))
    upgrade_parcel_layout(warehouse, "parcels", new_rows, ["scratch"])
    table = upgrade_parcel_layout(warehouse, "parcels", new_rows, ["scratch"])

    assert table.columns == [
        *PARCEL_CORE_COLUMNS,
        "expected_delivery_period",
        "tags",
        "personal_discount",
    ]
    assert index_by_key(table, "id", "tags", "personal_discount") == {
        1: (None, 0),
        2: (["urgent"], 0),
    }


def test_compaction_preserves_rows_and_reduces_directory_count(spark, open_warehouse):
    warehouse = open_warehouse()
    with warehouse.transaction() as transaction:
        transaction.append("tidy", spark.range(1))
        for id in range(3):
            transaction.append("notes", spark.range(id, id + 1))

    report = compact_tables(spark, warehouse.source_dir, warehouse.root, max_folders=2)
    assert to_tuples(report) == [("notes", 3, 1), ("tidy", 1, 1)]
    assert open_warehouse().locations("tidy") == warehouse.locations("tidy")
    assert values(open_warehouse()["notes"], "id") == [0, 1, 2]


def test_clustering_range_partitions_files_and_splits_hot_key(
    scattered_spark, awkward_dir
):
    by_file = cluster_table(scattered_spark, awkward_dir).groupBy("_metadata.file_name")
    key_bounds = by_file.agg(F.min("sender_client_id"), F.max("sender_client_id"))
    ranges = sorted(row[1:] for row in to_tuples(key_bounds))

    assert all(previous[1] <= current[0] for previous, current in pairwise(ranges))
    assert sum(min_key <= 500 <= max_key for min_key, max_key in ranges) > 1


def test_intermediate_results_stay_in_checkpoint_dir_until_job_ends(
    spark, open_warehouse
):
    with open_warehouse().transaction():
        [file] = materialize(spark.range(0, 1, 1, 1)).inputFiles()
        path = Path(file.removeprefix("file://"))
        assert path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert path.exists()
    assert not path.exists()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_unknown_table_error_includes_table_name(open_warehouse):
    with pytest.raises(UnknownTableError, match="row_change_log"):
        open_warehouse()["row_change_log"]
