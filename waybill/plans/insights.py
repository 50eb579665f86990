"""Client clustering and ML prediction jobs that support campaigns and delivery estimates."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from waybill.functions.periods import REPORTING_MONTH
from waybill.operators import churn, components, delivery_model, sender_groups
from waybill.plans.privacy import read_decrypted_clients
from waybill.sources.scratch import materialize
from waybill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def duplicate_client_clusters(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    key: bytes | None = None,
) -> DataFrame:
    """Cluster duplicate client records, matching transitively across phone or address changes."""
    clients = read_decrypted_clients(Warehouse(spark, source_dir, warehouse_dir), key)
    return components.duplicate_client_clusters(clients)


def correspondence_groups(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Group clients into connected components of the sender-recipient graph."""
    return components.correspondence_groups(
        Warehouse(spark, source_dir, warehouse_dir)["parcels"]
    )


def predict_churn(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    month: datetime = REPORTING_MONTH.start,
) -> DataFrame:
    """Score each existing sender's risk of churning (sending no parcels) in ``month``.

    Publishes the scores to ``churn_scores`` and evaluation metrics to ``churn_evaluation``.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    with warehouse.transaction() as transaction:
        scores = churn.predict_churn(warehouse["parcels"], month)
        transaction.replace("churn_scores", scores)
        transaction.replace("churn_evaluation", churn.evaluate_churn(scores))
    _log_metrics(warehouse, "churn_evaluation")
    return warehouse["churn_scores"]


def predict_delivery_hours(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    cutoff: datetime = REPORTING_MONTH.start,
) -> DataFrame:
    """Predict delivery times for parcels created at or after ``cutoff``.

    Publishes ``delivery_predictions`` and ``delivery_evaluation``, which compares the model's
    error with a baseline that always predicts the median.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    with warehouse.transaction() as transaction:
        features = materialize(
            delivery_model.build_shipment_features(
                warehouse["parcels"], warehouse["parcel_movements"]
            )
        )
        predictions = materialize(
            delivery_model.predict_delivery_hours(features, cutoff)
        )
        evaluation = delivery_model.evaluate_delivery_hours(
            predictions, features, cutoff
        )
        transaction.replace("delivery_predictions", predictions)
        transaction.replace("delivery_evaluation", evaluation)
    _log_metrics(warehouse, "delivery_evaluation")
    return warehouse["delivery_predictions"]


def learn_sender_groups(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = REPORTING_MONTH.end.date(),
    groups: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster senders by recency, frequency and monetary value (RFM).

    Publishes the assignments to ``sender_groups`` and each cluster's size and centroid to
    ``sender_group_centres``.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    with warehouse.transaction() as transaction:
        profiles = sender_groups.sender_profiles(warehouse["parcels"], as_of)
        assignments = sender_groups.learn_sender_groups(profiles, groups, seed)
        transaction.replace("sender_groups", assignments)
        transaction.replace(
            "sender_group_centres", sender_groups.describe_groups(assignments)
        )
    _log_metrics(warehouse, "sender_group_centres")
    return warehouse["sender_groups"]


def _log_metrics(warehouse: Warehouse, table_name: str) -> None:
    """Collect and log a small metrics table (a single row, or one row per group)."""
    for row in warehouse[table_name].collect():
        logger.info("%s: %s", table_name, row.asDict())
