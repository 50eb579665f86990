"""Split shuffles that would exceed the available disk space into passes partitioned by key.

Inside a :func:`waybill.llm.cluster.workspace`, a pass's shuffle files are deleted once its result
is materialized. The shuffle budget scales with the corpus, so a larger one needs no extra passes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, pmod, xxhash64

from waybill.sources.scratch import materialize

# Shuffles of at most this many bytes are not worth splitting and always run in a single pass.
MIN_PASS_BYTES_SETTING = "spark.waybill.minPassBytes"
_MIN_PASS_BYTES = 2**27

# Approximate shuffle size of a row containing a few hashes and small numbers.
_ROW_BYTES = 32


class KeyPartition(NamedTuple):
    """The keys processed in one of ``total`` passes. Each key belongs to exactly one partition."""

    number: int
    total: int

    def of(self, df: DataFrame, *key: str) -> DataFrame:
        """Return the rows whose ``key`` hashes to this partition."""
        if self.total == 1:
            return df
        return df.filter(pmod(xxhash64(*key), lit(self.total)) == self.number)


class PassPlanner:
    """Splits steps into passes, each with a shuffle budget of two thirds of ``corpus_bytes``."""

    def __init__(self, spark: SparkSession, corpus_bytes: int) -> None:
        min_bytes = int(spark.conf.get(MIN_PASS_BYTES_SETTING, str(_MIN_PASS_BYTES)))
        self.corpus_bytes = corpus_bytes
        self._pass_bytes = max(2 * corpus_bytes // 3 + 1, min_bytes)

    def store(
        self,
        shuffle_bytes: int,
        step: Callable[[KeyPartition], DataFrame],
        persist: Callable[[DataFrame], DataFrame] = materialize,
    ) -> DataFrame:
        """Run ``step`` for each key partition and return the union of the persisted results.

        ``shuffle_bytes`` is the estimated shuffle size across all partitions.
        """
        n_passes = max(1, -(-shuffle_bytes // self._pass_bytes))
        return reduce(
            DataFrame.union,
            (persist(step(KeyPartition(i, n_passes))) for i in range(n_passes)),
        )


def estimate_shuffle_bytes(*dfs: DataFrame) -> int:
    """Estimate the total shuffle size of materialized DataFrames with narrow rows."""
    return _ROW_BYTES * sum(df.count() for df in dfs)


def column_bytes(df: DataFrame, column: str) -> int:
    """Return the total size in bytes of a binary column in a materialized DataFrame."""
    return df.agg(F.sum(length(column))).first()[0] or 0
