"""Tests for physical plan properties that affect job scalability."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import least, lit

from tests.jobs import JOBS
from waybill.operators.keys import join_aggregate
from waybill.plans import search

REPORT_MODULES = (
    "waybill.plans.revenue",
    "waybill.plans.routes",
    "waybill.plans.tracking",
)
REPORTS = [
    name
    for name, job in JOBS.items()
    if job.__module__ in REPORT_MODULES or name.startswith(("visib", "lookup"))
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("lightweight_parcels", "LessThanOrEqual(weight_kg,10.000)"),
        ("parcels_by_sender", "EqualTo(sender_client_id,500)"),
        ("parcels_by_destination", "EqualTo(arrival_department_id,5)"),
        ("parcels_created_between", "GreaterThanOrEqual(created_at,"),
        ("delivery_overlap", "LessThanOrEqual(expected_delivery_period.lo,"),
        ("clients_by_phone_prefix", "StringStartsWith(phone,8916)"),
        ("visible_movements", "EqualTo(rls_segment_id,1)"),
        ("visible_parcels", "Or(EqualTo(departure_department_id,"),
        ("arppu", "LessThan(created_at,"),
    ],
)
def test_predicates_are_pushed_down_to_scan(
    spark, sample_dir, plan_of, monkeypatch, name, pushed
):
    monkeypatch.setattr(search, "materialize", lambda df: df)
    [filters] = re.findall(r"PushedFilters: .*", plan_of(JOBS[name](spark, sample_dir)))
    assert pushed in filters


def test_department_financials_prunes_unused_parcel_columns(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["department_financials"](spark, sample_dir))
    assert (
        "ReadSchema: struct<departure_department_id:bigint,declared_value:decimal(12,2)>"
        in plan
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_nested_loops_and_row_wise_udfs(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(JOBS[name](spark, sample_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


def test_join_aggregate_splits_skewed_partition(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = session.range(0, 50_000, 1, 8).withColumn(
        "key", least("id", lit(1_000))
    )

    joined_df = join_aggregate(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert joined_df.toArrow().num_rows == 50_000
    assert "skew=true" in plan_of(joined_df)
