"""Tests that compare approximations and ML models with exact results and actual outcomes."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import add_months, col, length, lit, make_dt_interval

from tests.jobs import JOBS, query_duckdb
from tests.rows import index_by_key, parcel, to_tuples, values
from waybill.functions.periods import REPORTING_MONTH, timestamp_literal
from waybill.operators import churn, delivery_model, revenue, tracking
from waybill.plans import insights
from waybill.sources.warehouse import Warehouse

CUTOFF = REPORTING_MONTH.start


def test_sender_sketches_are_accurate_bounded_in_size_and_ignore_duplicates(spark):
    # Month m has 100,000 sender IDs starting at m * 50,000, so half overlap the previous month.
    month = (col("id") / 100_000).cast("int")
    parcels = spark.range(300_000).select(
        (col("id") - month * 50_000).alias("sender_client_id"),
        add_months(lit("2025-01-20"), month).cast("timestamp_ntz").alias("created_at"),
        lit(1).cast("decimal(12,2)").alias("declared_value"),
    )
    summaries = revenue.monthly_sender_summaries(parcels)
    summaries_with_duplicates = revenue.monthly_sender_summaries(
        parcels.union(parcels).repartition(3)
    )
    estimates, estimates_with_duplicates = (
        sorted(
            to_tuples(
                revenue.estimate_senders(df),
                "month",
                "active_senders",
                "senders_to_date",
            )
        )
        for df in (summaries, summaries_with_duplicates)
    )

    assert [row[1] for row in estimates] == pytest.approx([100_000] * 3, rel=0.05)
    assert [row[2] for row in estimates] == pytest.approx(
        [100_000, 150_000, 200_000], rel=0.05
    )
    assert estimates_with_duplicates == estimates
    assert max(values(summaries, length("senders"))) < 140_000


def test_sender_estimates_are_exact_within_sketch_capacity(spark, awkward_dir):
    exact_df = JOBS["monthly_kpis"](spark, awkward_dir).withColumn(
        "senders_to_date", col("active_senders") + col("churned_senders")
    )
    approx_df = JOBS["approx_active_senders"](spark, awkward_dir)
    assert index_by_key(approx_df, *approx_df.columns) == index_by_key(
        exact_df, *approx_df.columns
    )


def assert_near_quantiles(estimates, sorted_values):
    tolerance = 0.005 * len(sorted_values) + 1
    for quantile, value in zip((0.5, 0.9, 0.99), estimates):
        min_rank = bisect_left(sorted_values, value) + 1
        max_rank = bisect_right(sorted_values, value)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= quantile * len(sorted_values)
            <= max_rank + tolerance
        )


def test_delivery_percentiles_are_observed_values_within_rank_tolerance(
    spark, sample_dir
):
    exact = query_duckdb(
        sample_dir,
        """
        SELECT department, list(seconds ORDER BY seconds) AS times FROM (
            SELECT departure_department_id AS department,
                   floor(epoch(min(event_timestamp) - created_at))::BIGINT AS seconds
            FROM parcels p JOIN parcel_movements ON parcel_id = p.id AND status_id = 8
            GROUP BY p.id, departure_department_id, created_at
        ) WHERE seconds >= 0 GROUP BY department
        """,
    )
    report = JOBS["approx_delivery_percentiles"](spark, sample_dir)
    stats_by_department = index_by_key(report, *report.columns)
    assert len(stats_by_department) == exact.num_rows
    for row in exact.to_pylist():
        delivered_count, *estimates = stats_by_department[row["department"]]
        assert delivered_count == len(row["times"])
        assert_near_quantiles(estimates, row["times"])


def test_delivery_percentiles_handle_hot_key_and_exclude_negative_durations(spark):
    created_at = timestamp_literal(CUTOFF)
    ids = spark.range(-1, 100_000)
    parcels = ids.withColumns(
        {"created_at": created_at, "departure_department_id": lit(5)}
    )
    movements = ids.select(
        col("id").alias("parcel_id"),
        lit(8).alias("status_id"),
        (created_at + make_dt_interval(secs=col("id") + 0.5)).alias("event_timestamp"),
    )
    [(_, delivered_count, *estimates)] = to_tuples(
        tracking.approx_delivery_percentiles(parcels, movements)
    )
    assert delivered_count == 100_000
    assert_near_quantiles(estimates, range(100_000))


def test_churn_model_meets_auc_threshold_without_data_leakage(
    spark, sample_dir, tmp_path
):
    scores = insights.predict_churn(spark, sample_dir, str(tmp_path)).toPandas()
    warehouse = Warehouse(spark, sample_dir, str(tmp_path))

    num_churned = scores.churned.sum()
    num_retained = (~scores.churned).sum()
    rank_sum = scores.churn_probability.rank()[scores.churned].sum()
    auc = (rank_sum - num_churned * (num_churned + 1) / 2) / (
        num_churned * num_retained
    )
    assert auc >= 0.75
    assert abs(scores.churn_probability.mean() - scores.churned.mean()) <= 0.1
    assert warehouse["churn_evaluation"].first().area_under_roc == pytest.approx(
        auc, abs=0.005
    )
    churned_ids = values(
        revenue.churned_clients(warehouse["parcels"], REPORTING_MONTH), "id"
    )
    assert sorted(scores.client_id[scores.churned]) == churned_ids

    pre_cutoff_df = (
        warehouse["parcels"]
        .where(col("created_at") < timestamp_literal(CUTOFF))
        .repartition(3)
    )
    pre_cutoff_scores = index_by_key(
        churn.predict_churn(pre_cutoff_df, CUTOFF), "client_id", "churn_probability"
    )
    assert pre_cutoff_scores == dict(zip(scores.client_id, scores.churn_probability))


def test_delivery_model_beats_median_baseline_without_data_leakage(
    spark, sample_dir, tmp_path
):
    predictions = insights.predict_delivery_hours(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    warehouse = Warehouse(spark, sample_dir, str(tmp_path))
    median = query_duckdb(
        sample_dir,
        """
        SELECT median(hours) FROM (
            SELECT epoch(min(event_timestamp) - created_at) / 3600 AS hours
            FROM parcels p JOIN parcel_movements ON parcel_id = p.id AND status_id = 8
            WHERE created_at < '2026-02-01' AND event_timestamp < '2026-02-01'
            GROUP BY p.id, created_at
        )
        """,
    )[0][0].as_py()

    actual = predictions.actual_hours
    mae_ratio = (actual - predictions.predicted_hours).abs().mean() / (
        actual - median
    ).abs().mean()
    assert mae_ratio <= 0.85
    assert warehouse["delivery_evaluation"].first().error_ratio == pytest.approx(
        mae_ratio, abs=0.01
    )
    assert (predictions.predicted_hours > 0).all()

    pre_cutoff_df = warehouse["parcel_movements"].where(
        col("event_timestamp") < timestamp_literal(CUTOFF)
    )
    features_df = delivery_model.build_shipment_features(
        warehouse["parcels"].repartition(3), pre_cutoff_df
    )
    pre_cutoff_predictions = delivery_model.predict_delivery_hours(features_df, CUTOFF)
    expected = dict(zip(predictions.parcel_id, predictions.predicted_hours))
    assert (
        index_by_key(pre_cutoff_predictions, "parcel_id", "predicted_hours") == expected
    )


def test_five_sender_clusters_explain_most_variance(spark, sample_dir, tmp_path):
    senders = insights.learn_sender_groups(spark, sample_dir, str(tmp_path)).toPandas()
    log_features = np.log1p(
        senders[["recency_days", "orders_count", "revenue"]].astype(float)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = scaled_features - scaled_features.groupby(senders.group_no).transform(
        "mean"
    )

    assert set(senders.group_no) == set(range(5))
    assert (residuals**2).to_numpy().sum() <= 0.4 * (
        scaled_features**2
    ).to_numpy().sum()
    centroids = Warehouse(spark, sample_dir, str(tmp_path))["sender_group_centres"]
    assert (
        index_by_key(centroids, "group_no", "senders")
        == senders.group_no.value_counts().to_dict()
    )


def test_models_return_results_with_insufficient_training_data(spark, folders):
    days = [datetime(2026, 1, 20), datetime(2026, 2, 2)]
    source, _ = folders(
        parcels=[parcel(id, created_at=day) for id, day in enumerate(days)]
    )

    assert to_tuples(insights.predict_churn(spark, source)) == [(1, 0.5, False)]
    [(_, predicted_hours, actual_hours)] = to_tuples(
        insights.predict_delivery_hours(spark, source)
    )
    assert (0 < predicted_hours < math.inf, actual_hours) == (True, None)
    assert to_tuples(insights.learn_sender_groups(spark, source)) == [
        (1, 27, 2, 200, 0)
    ]


@pytest.mark.parametrize(
    "name", ["predict_churn", "predict_delivery_hours", "learn_sender_groups"]
)
def test_models_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
