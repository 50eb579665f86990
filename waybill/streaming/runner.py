"""Helpers for running streaming queries that store checkpoints and results in the warehouse."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from waybill.sources.readers import create_empty_table
from waybill.sources.scratch import materialize, scratch_scope
from waybill.sources.warehouse import Warehouse


def get_checkpoint_location(warehouse: Warehouse, name: str) -> str:
    """Return the directory where Spark stores a stream's offsets and state."""
    return f"{warehouse.root}/_streams/{name}"


def run_query(
    writer: DataStreamWriter, checkpoint: str, interval: timedelta | None
) -> None:
    """Run a query until all available data is processed or, with an ``interval``, until stopped."""
    trigger_interval = f"{(interval or timedelta(0)).total_seconds()} seconds"
    query = (
        writer.trigger(processingTime=trigger_interval)
        .option("checkpointLocation", checkpoint)
        .start()
    )
    try:
        if interval is None:
            query.processAllAvailable()
        else:
            query.awaitTermination()
    finally:
        query.stop()


def run_stream(
    warehouse: Warehouse,
    stream: DataFrame,
    publish: Callable[[DataFrame, int], None],
    result_table: str,
    interval: timedelta | None,
) -> DataFrame:
    """Call ``publish`` with each micro-batch and its id, then return the result table.

    Spark replays the last batch after a failure, so ``publish`` must be idempotent. The query runs
    in update mode, so an aggregated stream emits only the groups that changed.
    """
    spark = warehouse.spark

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that it is computed once and planned like any other table.
        with scratch_scope(spark):
            publish(materialize(batch, reader=spark), batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    run_query(writer, get_checkpoint_location(warehouse, result_table), interval)
    if not warehouse.is_published(result_table):
        process_batch(
            create_empty_table(spark, stream.schema.toNullable().toDDL()), batch_id=-1
        )
    return warehouse[result_table]
