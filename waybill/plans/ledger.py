"""Exactly-once processing of feed rows across reruns, restarts and micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from waybill.operators.keys import unseen
from waybill.sources.scratch import materialize
from waybill.sources.warehouse import Transaction, Warehouse

# Applies a batch of feed rows within a transaction and returns one ledger entry per row.
Step = Callable[[Transaction, DataFrame], DataFrame]


@dataclass(frozen=True)
class Ledger:
    """A table that records the outcome of each processed feed row, identified by ``key``."""

    table: str
    key: str

    def pending(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that are not yet recorded in the ledger."""
        if not warehouse.is_published(self.table):
            return df
        return materialize(unseen(df, warehouse[self.table], self.key))

    def apply(
        self,
        warehouse: Warehouse,
        df: DataFrame,
        step: Step | None = None,
        run_name: str | None = None,
    ) -> None:
        """Run ``step`` on the pending rows, or append them to the ledger as is if it is omitted.

        The ledger entries and the step's writes are committed atomically. If ``run_name`` is
        given, the run executes even when no rows are pending.
        """
        with warehouse.transaction(run_name) as transaction:
            df = self.pending(warehouse, df)
            if run_name or not warehouse.is_published(self.table) or not df.isEmpty():
                transaction.append(self.table, step(transaction, df) if step else df)
