"""Validation of streaming requests against keyed state in Spark's state store.

The query has two sources: requests and a changelog of state records ("facts"), such as a parcel's
current status. Requests go through Spark's streaming deduplication. The changelog feeds a stateful
operator, which emits the state for the keys referenced by each micro-batch. The micro-batch is then
validated by the same operators as a full feed, so skewed keys are split in the same way. Its state
updates are appended to the changelog and become visible to the next micro-batch. Each micro-batch
therefore reads only its own files and the previous one's updates, regardless of the stream's age.

State updates are written before their micro-batch is committed, and applying them is idempotent. A
micro-batch that Spark replays therefore sees the same state as before, and no data is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, lit, struct

from waybill.operators.feeds import deduplicate_feed
from waybill.operators.keys import last_per_key
from waybill.plans.ledger import Ledger
from waybill.sources.catalog import STORED_TABLES
from waybill.sources.files import HadoopPath
from waybill.sources.scratch import materialize
from waybill.sources.warehouse import Transaction, Warehouse
from waybill.streaming.runner import get_checkpoint_location, run_stream

# Validates new requests against their keys' state, writes the results, and returns state updates.
BatchValidator = Callable[[Transaction, DataFrame, DataFrame], DataFrame]


class StatefulOperator(Protocol):
    """A stateful operator whose state records have the DDL schema ``columns``."""

    columns: str

    def recall(self, requests: DataFrame, changelog: DataFrame) -> DataFrame:
        """Return a stream of the existing and new state records relevant to each micro-batch."""


@dataclass(frozen=True)
class LatestByKey:
    """A streaming aggregation that keeps the latest record per ``key``, ordered by ``order``.

    ``asked`` extracts the lookup keys from requests. They are pre-aggregated before the shuffle.
    """

    columns: str
    key: str
    order: Sequence[str]
    asked: Callable[[DataFrame], DataFrame] = lambda requests: requests

    def recall(self, requests: DataFrame, changelog: DataFrame) -> DataFrame:
        """Return the latest state record for each key requested in a micro-batch."""
        value_columns = [*self.order, *changelog.drop(self.key, *self.order).columns]
        updates = changelog.select(self.key, struct(*value_columns).alias("fact"))
        df = updates.unionByName(
            self.asked(requests).select(self.key), allowMissingColumns=True
        )
        is_requested = bool_or(col("fact").isNull()).alias("is_asked")
        state = df.groupBy(self.key).agg(F.max("fact").alias("fact"), is_requested)
        return state.filter("is_asked AND fact IS NOT NULL").select(self.key, "fact.*")


class ValidatedStream:
    """A stream that records processed requests in ``ledgers``; the first is its result table.

    ``seed`` loads one state record per key from the stored tables; the latest ``version`` of each
    is retained. It is called in the first micro-batch, and again in the first one after another
    job modifies a stored table.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        ledgers: Sequence[Ledger],
        operator: StatefulOperator,
        seed: Callable[[], DataFrame] | None = None,
    ) -> None:
        self._warehouse = warehouse
        self._ledgers = ledgers
        self._memory = operator
        self._seed = seed
        self._result = ledgers[0].table
        self._facts_dir = f"{get_checkpoint_location(warehouse, self._result)}/facts"
        # Tracks the last committed batch and the maximum id that another job may have processed.
        self._progress_table = f"{self._result}_stream_progress"
        self._progress = {"batch_id": None, "shared_up_to": None}
        if warehouse.is_published(self._progress_table):
            self._progress = warehouse[self._progress_table].first().asDict()

    def run(
        self, requests: DataFrame, validate: BatchValidator, interval: timedelta | None
    ) -> DataFrame:
        """Validate each request once, even if late or duplicated, and return the result table."""
        spark = self._warehouse.spark
        HadoopPath(spark, self._facts_dir).make_folder()
        changelog = spark.readStream.schema(self._memory.columns).parquet(
            self._facts_dir
        )
        request_stream = deduplicate_feed(requests).select(struct("*").alias("request"))
        state_stream = self._memory.recall(requests, changelog).select(
            struct("*").alias("fact")
        )

        def publish(batch: DataFrame, batch_id: int) -> None:
            new_requests, state = (
                batch.dropna(subset=[n]).select(f"{n}.*") for n in ("request", "fact")
            )
            is_idle = new_requests.isEmpty() and self._warehouse.is_published(
                self._result
            )
            if not is_idle and batch_id != self._progress["batch_id"]:
                with self._warehouse.transaction() as transaction:
                    self._judge(transaction, validate, new_requests, state)
                    self._note_progress(transaction, batch_id)

        combined_stream = request_stream.unionByName(
            state_stream, allowMissingColumns=True
        )
        return run_stream(
            self._warehouse, combined_stream, publish, self._result, interval
        )

    def pending(self, ledger: Ledger, df: DataFrame) -> DataFrame:
        """Drop rows already recorded by another job, reading the ledger only if ids may overlap."""
        max_id = self._progress["shared_up_to"]
        if max_id is None or df.filter(col(ledger.key) <= max_id).isEmpty():
            return df
        return ledger.pending(self._warehouse, df)

    def _changed_by_others(self, table: str) -> bool:
        return self._warehouse.version_of(table) > self._warehouse.version_of(
            self._progress_table
        )

    def _judge(
        self,
        transaction: Transaction,
        validate: BatchValidator,
        requests: DataFrame,
        state: DataFrame,
    ) -> None:
        warehouse = self._warehouse
        version = 2 * self._warehouse.version
        for ledger in self._ledgers:
            if self._changed_by_others(ledger.table):
                max_id = greatest(
                    F.max(ledger.key), lit(self._progress["shared_up_to"])
                )
                self._progress["shared_up_to"] = (
                    warehouse[ledger.table].agg(max_id).first()[0]
                )
        is_first_batch = self._progress["batch_id"] is None
        if self._seed and (
            is_first_batch or any(map(self._changed_by_others, STORED_TABLES))
        ):
            state = materialize(self._seed())
            self._learn(self._news(state), version)
        self._learn(validate(transaction, requests, state), version + 1)

    def _news(self, snapshot: DataFrame) -> DataFrame:
        """Return the records that differ from the state, plus a tombstone for each deleted key."""
        spark, (key, *values) = self._warehouse.spark, snapshot.columns
        changelog = spark.read.schema(self._memory.columns).parquet(self._facts_dir)
        state = last_per_key(changelog, [key], ["version"]).select(
            key, struct(*values).alias("held")
        )
        joined = snapshot.join(state, key, "full")
        return joined.filter(~struct(*values).eqNullSafe(col("held"))).drop("held")

    def _learn(self, updates: DataFrame, version: int) -> None:
        versioned = updates.withColumn("version", lit(version).cast("bigint"))
        versioned.write.parquet(self._facts_dir, mode="append")

    def _note_progress(self, transaction: Transaction, batch_id: int) -> None:
        self._progress["batch_id"] = batch_id
        cols = (
            lit(value).cast("bigint").alias(name)
            for name, value in self._progress.items()
        )
        single_row_df = self._warehouse.spark.range(1, numPartitions=1)
        transaction.replace(self._progress_table, single_row_df.select(*cols))
