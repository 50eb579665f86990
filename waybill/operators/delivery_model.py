"""Predict delivery times for new parcels from completed deliveries.

The model is additive in log hours, with effects for the service type, departure department,
arrival department and route. Each effect is fitted to the residuals of the previous ones and is
shrunk towards zero when the sample is small. An unseen route therefore falls back on its departure
and arrival effects, and an unseen department on the global mean.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    lit,
    log,
    log2,
    percentile_approx,
    try_divide,
)

from waybill.functions.logic import is_true
from waybill.functions.periods import timestamp_literal, seconds_between
from waybill.operators.tracking import with_delivery_time
from waybill.sources.catalog import ROUTE_COLUMNS
from waybill.sources.scratch import materialize

# Each effect's grouping columns and the pseudo-count that shrinks it towards zero.
_EFFECTS = (
    (["is_local", "is_urgent", "weight_band"], 2),
    (["is_local", "departure_department_id"], 2),
    (["is_local", "arrival_department_id"], 2),
    (ROUTE_COLUMNS, 4),
)
_FEATURE_COLUMNS = [*ROUTE_COLUMNS, "is_local", "is_urgent", "weight_band"]

# The prediction when there is no training data, and the lower bound that keeps logarithms finite.
_DEFAULT_HOURS = 96.0
_MIN_HOURS = 1.0

# Decimal sums do not depend on row order, so predictions are deterministic.
_DECIMAL_TYPE = "decimal(18,6)"


def build_shipment_features(parcels: DataFrame, movements: DataFrame) -> DataFrame:
    """Build each parcel's features, with ``actual_hours`` to its first delivery scan, if any."""
    departure, arrival = map(col, ROUTE_COLUMNS)
    seconds = seconds_between(col("created_at"), col("delivered_at"))
    return with_delivery_time(parcels, movements).select(
        col("id").alias("parcel_id"),
        "created_at",
        "delivered_at",
        *ROUTE_COLUMNS,
        (departure == arrival).alias("is_local"),
        is_true(array_contains("tags", "urgent")).alias("is_urgent"),
        floor(log2(col("weight_kg") + 1)).alias("weight_band"),
        (seconds.cast("double") / 3600).alias("actual_hours"),
    )


def _delivered_before(shipments: DataFrame, cutoff: datetime) -> DataFrame:
    cutoff_ts = timestamp_literal(cutoff)
    return shipments.filter(
        (col("created_at") < cutoff_ts) & (col("delivered_at") < cutoff_ts)
    )


def predict_delivery_hours(shipments: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict delivery hours for parcels created at or after ``cutoff``.

    Trains on the parcels delivered before ``cutoff``. ``shipments`` is the output of
    :func:`build_shipment_features`.
    """
    log_hours = log(greatest("actual_hours", lit(_MIN_HOURS))).cast(_DECIMAL_TYPE)
    # Pre-aggregate by feature combination so that fitting scans the parcels only once.
    train_stats = materialize(
        _delivered_before(shipments, cutoff)
        .groupBy(*_FEATURE_COLUMNS)
        .agg(count("*").alias("parcels"), F.sum(log_hours).alias("log_sum"))
    )
    global_mean = train_stats.agg(F.sum("log_sum") / F.sum("parcels")).first()[0]
    baseline = lit(
        math.log(_DEFAULT_HOURS) if global_mean is None else global_mean
    ).cast(_DECIMAL_TYPE)

    train_stats = train_stats.withColumn("estimate", baseline)
    predictions = shipments.filter(
        col("created_at") >= timestamp_literal(cutoff)
    ).withColumn("estimate", baseline)
    residual_sum = F.sum(col("log_sum") - col("parcels") * col("estimate"))
    for columns, pseudo_count in _EFFECTS:
        effect_size = (residual_sum / (F.sum("parcels") + pseudo_count)).cast(
            _DECIMAL_TYPE
        )
        effect = materialize(
            train_stats.groupBy(*columns).agg(effect_size.alias("effect"))
        )
        train_stats, predictions = (
            _add_effect(df, effect, columns) for df in (train_stats, predictions)
        )
    return predictions.select(
        "parcel_id", exp("estimate").alias("predicted_hours"), "actual_hours"
    )


def _add_effect(df: DataFrame, effect: DataFrame, join_keys: list[str]) -> DataFrame:
    estimate = (col("estimate") + coalesce("effect", lit(0))).cast(_DECIMAL_TYPE)
    return (
        df.join(effect, join_keys, "left")
        .withColumn("estimate", estimate)
        .drop("effect")
    )


def evaluate_delivery_hours(
    predictions: DataFrame, shipments: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return one row comparing the model's mean absolute error with a training-median baseline."""
    median = _delivered_before(shipments, cutoff).agg(
        percentile_approx("actual_hours", 0.5)
    )

    def mean_absolute_error(predicted: Column) -> Column:
        return avg(F.abs(col("actual_hours") - predicted))

    errors = predictions.withColumn("median", median.scalar()).agg(
        count("actual_hours").alias("delivered"),
        mean_absolute_error(col("predicted_hours")).alias("model_error_hours"),
        mean_absolute_error(col("median")).alias("baseline_error_hours"),
    )
    ratio = try_divide("model_error_hours", "baseline_error_hours")
    return errors.withColumn("error_ratio", ratio)
