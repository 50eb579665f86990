"""Temporary views for querying the tables with Spark SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from waybill.functions import codes
from waybill.operators import revenue, search, tenancy
from waybill.operators.tenancy import Context
from waybill.sources.catalog import STORED_TABLES
from waybill.sources.readers import TableProvider


def register_views(tables: TableProvider, context: Context) -> list[str]:
    """Register stored tables, code lookups and standard views under ``context``'s access rules.

    Returns the view names for use in ``spark.sql``.
    """
    views = {name: tables[name] for name in STORED_TABLES} | {
        "parcels": tenancy.visible_parcels(tables, context),
        "parcel_movements": tenancy.visible_movements(tables, context),
        "postal_clients": tenancy.visible_clients(tables, context),
        "employees": tenancy.visible_employees(tables, context),
    }
    parcels_df = views["parcels"]
    departments_df = views["departments"]
    views["lightweight_parcels"] = search.lightweight_parcels(parcels_df)
    views["department_financials"] = revenue.department_financials(
        parcels_df, departments_df
    )
    spark = parcels_df.sparkSession
    views["parcel_statuses"] = _build_code_lookup(
        spark, codes.PARCEL_STATUSES, "status_name"
    )
    views["department_types"] = _build_code_lookup(
        spark, codes.DEPARTMENT_TYPES, "type_name"
    )
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def _build_code_lookup(
    spark: SparkSession, code_names: Sequence[str], name_column: str
) -> DataFrame:
    ids_df = spark.range(1, len(code_names) + 1).select(col("id").cast("int"))
    return ids_df.withColumn(name_column, codes.lookup_code_name(code_names, col("id")))
