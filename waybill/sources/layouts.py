"""Physical table layouts that use native Spark features in place of indexes.

- Bloom filters on lookup columns let queries skip row groups.
- Id range partitioning lets an update or delete rewrite only the affected partitions.
- Sorted buckets let aggregations and joins on the bucket column avoid a shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from waybill.sources.files import HadoopPath

# Directories with this name prefix belong to a streaming file sink.
SINK_PREFIX = "stream-"

_RANGE_PARTITION_COLUMN = "first_id"

# Sized for a full row group of a few million keys. Smaller groups use 1/2, 1/4, ... of this size.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.max.bytes": 2**22,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.candidates.number": 8,
}


@dataclass(frozen=True)
class TableLayout:
    """A storage layout: plain files, partitions of ``range_ids`` ids, or buckets on a column."""

    range_ids: int | None = None
    bucket_by: str | None = None
    buckets: int = 0

    def write(
        self,
        df: DataFrame,
        path: str,
        searched: Sequence[str],
        partition_by: Sequence[str],
    ) -> list[str]:
        """Write to a new directory. Return its id range partition paths, or ``[path]`` if none."""
        spark = df.sparkSession
        options = _BLOOM_FILTER_OPTIONS | {
            f"parquet.bloom.filter.enabled#{name}": True for name in searched
        }
        if self.bucket_by:
            # Bucketed writes require a catalog table. It is external, so dropping it keeps the files.
            name = f"waybill_{uuid.uuid4().hex}"
            bucket_column = self.bucket_by
            writer = df.repartition(self.buckets, bucket_column).write.bucketBy(
                self.buckets, bucket_column
            )
            writer.sortBy(bucket_column).saveAsTable(
                name, "parquet", path=path, **options
            )
            spark.sql(f"DROP TABLE {name}")
        elif self.range_ids:
            partitioned_df = df.withColumn(
                _RANGE_PARTITION_COLUMN, self._first_id()
            ).hint("rebalance", _RANGE_PARTITION_COLUMN)
            partitioned_df.write.options(**options).parquet(
                path, partitionBy=_RANGE_PARTITION_COLUMN
            )
            names = HadoopPath(spark, path).names()
            return sorted(
                f"{path}/{name}"
                for name in names
                if name.startswith(_RANGE_PARTITION_COLUMN)
            ) or [path]
        else:
            df.write.options(**options).parquet(path, partitionBy=list(partition_by))
        return [path]

    def read(
        self, spark: SparkSession, schema: StructType, paths: Sequence[str]
    ) -> DataFrame:
        """Read ``paths``, scanning each streaming sink separately so Spark uses its metadata log."""
        if self.bucket_by:
            return self._catalog_table(spark, schema, paths).select(*schema.names)
        sink_paths = [
            path for path in paths if path.rpartition("/")[2].startswith(SINK_PREFIX)
        ]
        path_groups = [
            [path for path in paths if path not in sink_paths],
            *([sink] for sink in sink_paths),
        ]
        scans = (
            spark.read.schema(schema).parquet(*group) for group in path_groups if group
        )
        df = reduce(DataFrame.union, scans)
        return df if df.columns == schema.names else df.select(*schema.names)

    def narrow(
        self, df: DataFrame, paths: Sequence[str], changed_df: DataFrame
    ) -> tuple[DataFrame, list[str]]:
        """Return the rows of partitions containing a changed id, and the other partitions' paths."""
        affected_range_starts = [
            row[0] for row in changed_df.select(self._first_id()).distinct().collect()
        ]
        affected_partitions = {
            f"{_RANGE_PARTITION_COLUMN}={first_id}"
            for first_id in affected_range_starts
        }
        # These bounds are logically redundant, but are pushed down to the scan to skip other files.
        max_id = min(
            max(affected_range_starts, default=0) + self.range_ids - 1, 2**63 - 1
        )
        bounded_df = df.filter(
            col("id").between(min(affected_range_starts, default=0), max_id)
        )
        unaffected_paths = [
            path for path in paths if path.rpartition("/")[2] not in affected_partitions
        ]
        return (
            bounded_df.filter(self._first_id().isin(affected_range_starts)),
            unaffected_paths,
        )

    def _first_id(self) -> Column:
        return col("id") - pmod("id", lit(self.range_ids))

    def _catalog_table(
        self, spark: SparkSession, schema: StructType, paths: Sequence[str]
    ) -> DataFrame:
        """Read ``paths`` as partitions of an external table so that Spark can use the bucketing."""
        name = f"waybill_{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(paths)).hex}"
        if not spark.catalog.tableExists(name):
            locations = [repr(HadoopPath(spark, path).qualified()) for path in paths]
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}, folder int) USING parquet "
                f"PARTITIONED BY (folder) CLUSTERED BY ({self.bucket_by}) "
                f"SORTED BY ({self.bucket_by}) INTO {self.buckets} BUCKETS LOCATION {locations[0]}"
            )
            partition_clauses = (
                f"PARTITION (folder = {i}) LOCATION {location}"
                for i, location in enumerate(locations)
            )
            spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
            )
        return spark.table(name)
