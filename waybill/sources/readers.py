"""Readers for a source directory that stores each table as ``NAME.parquet`` (file or directory)."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from waybill.sources.files import HadoopPath
from waybill.sources.spec import TableSpec


class TableProvider(Protocol):
    """An object that looks up tables by name, such as a warehouse or a dictionary of DataFrames."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


def read_table(spark: SparkSession, source_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(spec.schema).parquet(f"{source_dir}/{spec.name}.parquet")


def read_stream(
    spark: SparkSession,
    source_dir: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a file stream using its declared schema."""
    # By default, Spark skips files modified more than a week before the newest file.
    reader = spark.readStream.schema(spec.schema).option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{source_dir}/{spec.name}.parquet"
    location = HadoopPath(spark, path)
    if location.exists() and not location.is_folder():
        # The file source accepts a directory or a glob pattern, but not a single file path.
        path = f"{source_dir}/{{{spec.name}}}.parquet"
    return reader.parquet(path)


def create_empty_table(spark: SparkSession, ddl: str) -> DataFrame:
    """Create an empty DataFrame with the given DDL schema."""
    null_columns = [
        lit(None).cast(c.dataType).alias(c.name) for c in StructType.fromDDL(ddl)
    ]
    return spark.range(0).select(*null_columns).limit(0)
