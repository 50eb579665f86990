"""Parcel status, tracking history, backlog and delivery timeliness, derived from movement events."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    date_add,
    date_sub,
    exists,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    percentile_approx,
    sequence,
    sort_array,
    struct,
    when,
)

from waybill.functions import codes
from waybill.functions.logic import is_true
from waybill.functions.money import TOTAL
from waybill.functions.periods import truncate_to_month, seconds_between
from waybill.operators.keys import last_per_key
from waybill.operators.ordered import (
    SLICE,
    count_before,
    last_before,
    with_running_aggregates,
    slice_groups,
)

SCAN_ORDER = ["event_timestamp", "movement_id"]
TIMELINESS_CLASSES = ("no_period", "undelivered", "early", "late", "on_time")

# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def scans(movements: DataFrame) -> DataFrame:
    """Select the movement columns that make up a parcel's status history."""
    movement_id = col("id").alias("movement_id")
    return movements.select("parcel_id", movement_id, "event_timestamp", "status_id")


def latest_status(movements: DataFrame) -> DataFrame:
    """Return each parcel's latest movement with its status name, breaking ties by highest id."""
    name = codes.lookup_code_name(codes.PARCEL_STATUSES, col("status_id"))
    return last_per_key(scans(movements), ["parcel_id"], SCAN_ORDER).withColumn(
        "status_name", name
    )


def _first_scan(movements: DataFrame, condition: Column, output_col: str) -> DataFrame:
    by_parcel = movements.filter(condition).groupBy(col("parcel_id").alias("id"))
    return by_parcel.agg(F.min("event_timestamp").alias(output_col))


def parcel_close_times(movements: DataFrame) -> DataFrame:
    """Return each closed parcel's ``id`` and ``closed_at``, the time of its first terminal scan."""
    return _first_scan(movements, codes.is_terminal(col("status_id")), "closed_at")


def with_delivery_time(parcels: DataFrame, movements: DataFrame) -> DataFrame:
    """Add ``delivered_at``, the time of the parcel's first delivery scan, or null if undelivered."""
    deliveries = _first_scan(
        movements, col("status_id") == codes.DELIVERED, "delivered_at"
    )
    return parcels.join(deliveries, "id", "left")


def open_parcels(parcels: DataFrame, movements: DataFrame) -> DataFrame:
    """Return the parcels that never reached a terminal status (delivered, returned or lost)."""
    return parcels.join(parcel_close_times(movements), "id", "left_anti")


def parcel_handlers(movements: DataFrame, employees: DataFrame) -> DataFrame:
    """Join each movement to the employee who handled it."""
    employee_names = employees.select(
        col("id").alias("employee_id"), "first_name", "last_name"
    )
    return movements.join(employee_names, "employee_id").select(
        col("id").alias("movement_id"),
        "parcel_id",
        "employee_id",
        "first_name",
        "last_name",
    )


def status_history_audit(movements: DataFrame) -> DataFrame:
    """Return the movements that follow a terminal status or repeat the previous status."""
    status = col("status_id")
    history = with_running_aggregates(
        scans(movements),
        ["parcel_id"],
        SCAN_ORDER,
        previous_status_id=last_before(status),
        earlier_endings=count_before(codes.is_terminal(status)),
    )
    violation = when(col("earlier_endings") > 0, "after_terminal").when(
        col("previous_status_id") == status, "same_status"
    )
    return history.select(
        "movement_id",
        "parcel_id",
        "status_id",
        "previous_status_id",
        violation.alias("violation"),
    ).filter(col("violation").isNotNull())


def parcel_tracking_history(parcels: DataFrame, movements: DataFrame) -> DataFrame:
    """Return each parcel's ordered statuses, first and last scan times and distinct handler count."""
    status_path = coalesce("status_path", array().cast("array<int>"))
    return (
        parcels.select(col("id").alias("parcel_id"), "tracking_number")
        .join(_summarise_scans(movements), "parcel_id", "left")
        .select(
            "parcel_id",
            "tracking_number",
            status_path.alias("status_path"),
            "first_scan",
            "last_scan",
            coalesce(array_size("employees"), lit(0)).cast("bigint").alias("handlers"),
            (~exists(status_path, codes.is_terminal)).alias("is_open"),
        )
    )


def _summarise_scans(movements: DataFrame) -> DataFrame:
    """Aggregate the scans into one row per parcel.

    To handle skew, an oversized history is sorted and pre-aggregated in slices. The final
    aggregation then merges compact status arrays rather than full scan records.
    """
    order_cols = ["event_timestamp", "id"]
    sliced = slice_groups(movements, ["parcel_id"], order_cols)
    sorted_scans = sort_array(collect_list(struct(*order_cols, "status_id")))
    slice_summaries = sliced.rows.groupBy("parcel_id", SLICE).agg(
        sorted_scans["status_id"].alias("status_path"),
        F.min("event_timestamp").alias("first_scan"),
        F.max("event_timestamp").alias("last_scan"),
        collect_set("employee_id").alias("employees"),
    )
    if not sliced.any_cut:
        return slice_summaries
    slice_paths = sort_array(collect_list(struct(SLICE, "status_path")))["status_path"]
    return slice_summaries.groupBy("parcel_id").agg(
        flatten(slice_paths).alias("status_path"),
        F.min("first_scan").alias("first_scan"),
        F.max("last_scan").alias("last_scan"),
        array_distinct(flatten(collect_list("employees"))).alias("employees"),
    )


def delivery_timeliness(parcels: DataFrame, movements: DataFrame) -> DataFrame:
    """Count parcels by timeliness against the expected delivery period, per destination and month."""
    lo = col("expected_delivery_period.lo")
    hi = col("expected_delivery_period.hi")
    delivery_date = col("delivered_at").cast("date")
    timeliness = (
        when(lo.isNull() | hi.isNull(), "no_period")
        .when(delivery_date.isNull(), "undelivered")
        .when(delivery_date < lo, "early")
        .when(delivery_date > hi, "late")
        .otherwise("on_time")
    )
    return (
        with_delivery_time(parcels, movements)
        .withColumn("timeliness", timeliness)
        .groupBy(
            "arrival_department_id", truncate_to_month(col("created_at")).alias("month")
        )
        .agg(
            F.count("*").alias("parcels_count"),
            *(
                count_if(col("timeliness") == name).alias(name)
                for name in TIMELINESS_CLASSES
            ),
        )
    )


def approx_delivery_percentiles(parcels: DataFrame, movements: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times per departure department using mergeable sketches."""
    seconds = floor(seconds_between(col("created_at"), col("delivered_at"))).cast(
        "bigint"
    )
    quantiles = percentile_approx(
        "seconds", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        with_delivery_time(parcels, movements)
        .select("departure_department_id", seconds.alias("seconds"))
        .filter(col("seconds") >= 0)
        .groupBy("departure_department_id")
        .agg(F.count("*").alias("delivered"), quantiles.alias("quantiles"))
        .withColumns({name: col("quantiles")[i] for i, name in enumerate(_QUANTILES)})
        .drop("quantiles")
    )


def open_backlog_by_day(
    parcels: DataFrame, movements: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the end-of-day count and value of open parcels per departure department."""
    exclusive_end = lit(last_day + timedelta(days=1))
    backlog = _daily_totals(
        parcels.join(parcel_close_times(movements), "id", "left"),
        key="departure_department_id",
        start=greatest(col("created_at").cast("date"), lit(first_day)),
        stop=least(col("closed_at").cast("date"), exclusive_end),
        count="open_parcels",
        amounts={"open_value": col("declared_value")},
    )
    return backlog.withColumn("open_value", col("open_value").cast(TOTAL))


def daily_delivery_load(parcels: DataFrame) -> DataFrame:
    """Return the count, total weight and fragile count of parcels due per department and day."""
    daily_load = _daily_totals(
        parcels,
        key="arrival_department_id",
        start=col("expected_delivery_period.lo"),
        stop=date_add("expected_delivery_period.hi", 1),
        count="parcels_due",
        amounts={
            "weight_due_kg": col("weight_kg"),
            "fragile_due": is_true(array_contains("tags", "fragile")).cast("int"),
        },
    )
    return daily_load.withColumn(
        "weight_due_kg", col("weight_due_kg").cast("decimal(20,3)")
    )


def _daily_totals(
    df: DataFrame,
    key: str,
    start: Column,
    stop: Column,
    count: str,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """For each key and day, count and sum the rows whose interval [start, stop) contains that day.

    Each row emits a positive delta at ``start`` and a negative delta at ``stop``, so its cost is
    independent of the interval length. The running sum processes at most one row per key and day.
    """
    amounts = {count: lit(1), **amounts}
    start_delta = struct(
        start.alias("day"), *(value.alias(name) for name, value in amounts.items())
    )
    stop_delta = struct(
        stop.alias("day"), *((-value).alias(name) for name, value in amounts.items())
    )
    day_window = Window.partitionBy(key).orderBy("day")
    return (
        df.filter(start < stop)
        .select(key, inline(array(start_delta, stop_delta)))
        .groupBy(key, "day")
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .withColumns({name: F.sum(name).over(day_window) for name in amounts})
        .withColumn("unchanged_until", date_sub(lead("day").over(day_window), 1))
        .filter(col(count) > 0)
        .select(key, explode(sequence("day", "unchanged_until")).alias("day"), *amounts)
    )
