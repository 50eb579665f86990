"""Synthetic data for a new installation. A given seed produces the same rows on any cluster."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, date_add, lit, rint, struct, when

from waybill.functions.draws import RowSampler
from waybill.functions.labels import tracking_number
from waybill.functions.periods import Period, timestamp_literal
from waybill.operators.keys import assign_ids
from waybill.sources.catalog import PARCELS, PARTY_COLUMNS, ROUTE_COLUMNS

# Fictional names; they do not refer to real people.
LAST_NAMES = (
    "Берестяков",
    "Вьюжников",
    "Гречишин",
    "Дубравцев",
    "Ельничев",
    "Журавлинов",
    "Зарницын",
    "Ивняков",
    "Кедровцев",
    "Лозняков",
)
FIRST_NAMES = (
    "Аверьян",
    "Боримир",
    "Велемир",
    "Горислав",
    "Добромир",
    "Ермил",
    "Ждан",
    "Зоремир",
    "Изяслав",
    "Красимир",
)
MIDDLE_NAME = "Почтович"
STREET = "ул. Конвертная, д. "

# The possible sets of handling tags for a generated parcel.
TAG_SETS = (
    ["fragile"],
    ["urgent"],
    ["keep_upright"],
    ["fragile", "urgent"],
    ["liquid", "careful"],
    ["documents", "urgent"],
    ["hazardous", "heavy"],
    [],
)

CREATION_PERIOD = Period(datetime(2025, 1, 1), datetime(2026, 2, 28))

_RING_SIZE = 10
_LEG_MINUTES = 60


def generate_clients(
    spark: SparkSession, count: int, seed: int, last_id: int
) -> DataFrame:
    """Generate ``count`` clients with ids after ``last_id``."""
    sampler = RowSampler(seed, col("id"))
    return spark.range(last_id + 1, last_id + 1 + count).select(
        "id",
        sampler.choice("last_name", [lit(name) for name in LAST_NAMES]).alias(
            "last_name"
        ),
        sampler.choice("first_name", [lit(name) for name in FIRST_NAMES]).alias(
            "first_name"
        ),
        lit(MIDDLE_NAME).alias("middle_name"),
        concat(lit("89"), sampler.whole("phone", 100_000_000, 999_999_999)).alias(
            "phone"
        ),
        concat(lit(STREET), sampler.whole("house", 1, 150)).alias("address"),
    )


def generate_parcels(
    clients: DataFrame, departments: DataFrame, count: int, seed: int, last_id: int
) -> DataFrame:
    """Generate ``count`` parcels with ids after ``last_id`` for existing clients and departments."""
    sampler = RowSampler(seed, col("id"))
    parcels = clients.sparkSession.range(last_id + 1, last_id + 1 + count)
    parcels = _sample_foreign_keys(parcels, sampler, clients, PARTY_COLUMNS)
    parcels = _sample_foreign_keys(parcels, sampler, departments, ROUTE_COLUMNS)

    microsecond = timedelta(microseconds=1)
    span_micros = (CREATION_PERIOD.end - CREATION_PERIOD.start) // microsecond
    created_at = timestamp_literal(CREATION_PERIOD.start) + lit(
        microsecond
    ) * sampler.whole("time", 0, span_micros)
    first_day = _add_days(created_at.cast("date"), sampler.whole("lead_days", 2, 9))
    last_day = _add_days(first_day, sampler.whole("delivery_days", 1, 4))
    values = {
        "tracking_number": tracking_number(col("id")),
        "weight_kg": sampler.real("weight", 0.1, 25),
        "declared_value": sampler.real("value", 100, 50_000),
        "created_at": created_at,
        "expected_delivery_period": struct(first_day, last_day),
        "tags": sampler.choice("tags", [lit(tags) for tags in TAG_SETS]),
    }
    typed_values = {
        name: value.cast(PARCELS[name].type) for name, value in values.items()
    }
    return parcels.withColumns(typed_values).select(*PARCELS.columns)


def _add_days(start_date: Column, days: Column) -> Column:
    return date_add(start_date, days.cast("int"))


def _sample_foreign_keys(
    df: DataFrame, sampler: RowSampler, parent: DataFrame, columns: list[str]
) -> DataFrame:
    """Add foreign keys sampled uniformly from ``parent``, by rank because its ids have gaps."""
    ranked = assign_ids(parent.select("id"), ["id"], after=0, column="_rank")
    parent_count = ranked.count()
    if parent_count == 0:
        raise ValueError(f"there are no stored rows to draw {columns[0]} from")
    for column in columns:
        df = (
            df.withColumn("_rank", sampler.whole(column, 1, parent_count))
            .join(ranked.withColumnRenamed("id", column), "_rank")
            .drop("_rank")
        )
    return df


def generate_legs(
    spark: SparkSession, count: int, invalid_count: int, seed: int
) -> DataFrame:
    """Generate ``count`` candidate legs on a ring of ten departments.

    The first ``invalid_count`` legs are self-loops.
    """
    candidate_no = col("id")
    departure = rint(
        RowSampler(seed, candidate_no).real("departure", 1, _RING_SIZE)
    ).cast("bigint")
    arrival = when(candidate_no <= invalid_count, departure).otherwise(
        departure % _RING_SIZE + 1
    )
    return spark.range(1, count + 1).select(
        candidate_no.alias("candidate_no"),
        departure.alias("departure_department_id"),
        arrival.alias("arrival_department_id"),
        lit(_LEG_MINUTES).alias("expected_minutes"),
    )
