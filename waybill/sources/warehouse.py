"""Transactional storage for the tables that jobs publish.

Parquet supports neither row updates nor multi-table transactions, so data is never overwritten.
Each write goes to a new directory, and a job commits by adding a small versioned manifest to
``_commits`` that lists the directories of every table::

    _commits/00000002.json
    parcels/3f2a.../part-*.parquet     full snapshot written by a job
    parcels/9c41.../part-*.parquet     rows appended by a later job

A table that has only been appended to lists its source table as its first directory. Commits are
atomic: readers see all of a job's writes or none, and a job that stops early changes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import BinaryType, StructType

from waybill.errors import ConcurrentWriteError, UnknownTableError
from waybill.sources.catalog import INPUT_TABLES, STORED_TABLES
from waybill.sources.files import HadoopPath
from waybill.sources.layouts import TableLayout
from waybill.sources.readers import read_table
from waybill.sources.scratch import scratch_scope, get_shared_dir

_MAX_CONCURRENT_WRITES = 8


@dataclass(frozen=True)
class _TableMetadata:
    """Metadata for a published table, last modified by commit ``version``.

    ``retired_id`` is the high-water mark of ids that cannot be reused, even if no row has them.
    """

    schema_json: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    layout: dict = field(default_factory=dict)
    retired_id: int | None = None
    version: int = 0

    @property
    def schema(self) -> StructType:
        """The table schema."""
        return StructType.fromJson(self.schema_json)


class Warehouse:
    """Provides the tables published under ``root``, falling back to those in ``source_dir``.

    The source directory is never modified. Without a ``root``, tables are published to a new
    directory under the cluster's shared directory, which is useful for trial runs.
    """

    def __init__(
        self, spark: SparkSession, source_dir: str, root: str | None = None
    ) -> None:
        self.spark = spark
        self.source_dir = source_dir
        self._given_root = root
        self.version = 0
        self._tables: dict[str, _TableMetadata] = {}
        self._runs: dict[str, dict[str, list[str]]] = {}
        self._scanned_ids: dict[str, tuple[list[str], int | None]] = {}
        if root is not None:
            self._load_latest_commit()

    @cached_property
    def root(self) -> str:
        """The root directory of the published tables."""
        return (
            self._given_root
            or f"{get_shared_dir(self.spark)}/warehouse-{uuid.uuid4().hex}"
        )

    def __getitem__(self, name: str) -> DataFrame:
        if self.is_published(name):
            return self._read(name, self._tables[name].folders)
        if name not in INPUT_TABLES:
            raise UnknownTableError(f"no job has published a table named {name!r}")
        return read_table(self.spark, self.source_dir, INPUT_TABLES[name])

    def published(self) -> list[str]:
        """Return the sorted names of all published tables."""
        return sorted(self._tables)

    def is_published(self, name: str) -> bool:
        """Return whether a job has published this table."""
        return name in self._tables

    def locations(self, name: str) -> list[str]:
        """Return the Parquet paths that make up a published table."""
        return [self._path(folder) for folder in self._tables[name].folders]

    def version_of(self, name: str) -> int:
        """Return the commit version that last modified a table, or 0 if it was never published."""
        return self._tables[name].version if self.is_published(name) else 0

    def has_run(self, run_id: str) -> bool:
        """Return whether a transaction with this run id has been committed."""
        return run_id in self._runs

    def written_by(self, run_id: str, name: str) -> DataFrame:
        """Return the rows that the given run wrote to a table."""
        return self._read(name, self._runs[run_id][name])

    def highest_id(self, name: str) -> int:
        """Return the maximum id ever used in the table, or 0 if there is none.

        Data directories are immutable, so a long-running stream scans only newly added ones.
        """
        if not self.is_published(name):
            if name not in self._scanned_ids:
                self._scanned_ids[name] = ([], _get_max_id(self[name]))
            return self._scanned_ids[name][1] or 0
        table = self._tables[name]
        scanned_folders, max_id = self._scanned_ids.get(name, ([], None))
        if (
            not scanned_folders
            or table.folders[: len(scanned_folders)] != scanned_folders
        ):
            scanned_folders, max_id = [], None
        if new_folders := table.folders[len(scanned_folders) :]:
            candidates = (max_id, _get_max_id(self._read(name, new_folders)))
            max_id = max(
                (value for value in candidates if value is not None), default=None
            )
        self._scanned_ids[name] = (table.folders, max_id)
        return max(
            (value for value in (max_id, table.retired_id) if value is not None),
            default=0,
        )

    @contextmanager
    def transaction(self, run_id: str | None = None) -> Iterator[Transaction]:
        """Commit all writes in the block atomically, or none if the block fails.

        ``run_id`` identifies the transaction for :meth:`has_run`. Data materialized in the block is
        deleted on exit, so results must be read back from the warehouse.
        """
        with scratch_scope(self.spark), ThreadPoolExecutor(
            _MAX_CONCURRENT_WRITES
        ) as pool:
            transaction = Transaction(self, dict(self._tables), pool)
            yield transaction
            tables, written_folders = transaction.finish()
            if run_id or tables != self._tables:
                self._commit(
                    tables, self._runs | ({run_id: written_folders} if run_id else {})
                )

    def _path(self, folder: str) -> str:
        return folder if ":" in folder else f"{self.root}/{folder}"

    def _read(self, name: str, folders: Sequence[str]) -> DataFrame:
        table = self._tables[name]
        return TableLayout(**table.layout).read(
            self.spark, table.schema, list(map(self._path, folders))
        )

    def _commit_file(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.root}/_commits/{version:08d}.json")

    def _load_latest_commit(self) -> None:
        names = HadoopPath(self.spark, f"{self.root}/_commits").names()
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        if versions:
            self.version = max(versions)
            commit = json.loads(self._commit_file(self.version).read_text())
            self._tables = {
                name: _TableMetadata(**table)
                for name, table in commit["tables"].items()
            }
            self._runs = commit["runs"]

    def _commit(
        self, tables: dict[str, _TableMetadata], runs: dict[str, dict[str, list[str]]]
    ) -> None:
        version = self.version + 1
        tables = {
            name: (
                table
                if table == self._tables.get(name)
                else replace(table, version=version)
            )
            for name, table in tables.items()
        }
        commit = {
            "tables": {name: asdict(table) for name, table in tables.items()},
            "runs": runs,
        }
        try:
            self._commit_file(version).create_text(json.dumps(commit))
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.root} changed while this job ran"
            ) from exc
        self.version, self._tables, self._runs = version, tables, runs


class Transaction:
    """A job's uncommitted writes, which start immediately and run concurrently."""

    def __init__(
        self,
        warehouse: Warehouse,
        tables: dict[str, _TableMetadata],
        pool: ThreadPoolExecutor,
    ) -> None:
        self.warehouse = warehouse
        self._tables = tables
        self._pool = pool
        self._writes: dict[str, Future] = {}
        self._written: dict[str, list[str]] = defaultdict(list)

    def adopt(self, *names: str) -> None:
        """Copy stored tables from the source directory, skipping those already in the warehouse."""
        for name in names:
            if name not in self._tables:
                self._snapshot(name, self.warehouse[name])

    def attach(self, name: str, subfolder: str, schema: StructType) -> None:
        """Register a streaming sink's output subdirectory as part of the table."""
        table = self._tables.get(name, _TableMetadata(_schema_to_json(schema)))
        folder = f"{name}/{subfolder}"
        if folder not in table.folders:
            HadoopPath(
                self.warehouse.spark, f"{self.warehouse.root}/{folder}"
            ).make_folder()
            self._tables[name] = replace(table, folders=[*table.folders, folder])

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write ``df`` as the table's new snapshot."""
        self._written[name] = [self._snapshot(name, df, partition_by)]

    def rearrange(self, name: str, layout: TableLayout) -> None:
        """Rewrite a table with the given layout, which also applies to all later writes."""
        self._tables[name] = replace(
            self._tables.get(name, _TableMetadata()), layout=asdict(layout)
        )
        self.replace(name, self.warehouse[name])

    def amend(self, name: str, df: DataFrame, changed: DataFrame) -> None:
        """Replace a table with ``df``, which may differ from it only for the ids in ``changed``.

        If the table is range-partitioned by id, only the affected partitions are rewritten.
        """
        table = self._tables.get(name, _TableMetadata())
        unchanged = []
        if (
            layout := TableLayout(**table.layout)
        ).range_ids and df.columns == table.schema.names:
            df, unchanged = layout.narrow(df, table.folders, changed)
        self.replace(name, df)
        self._tables[name] = replace(
            self._tables[name], folders=unchanged + self._written[name]
        )

    def retire_ids(self, name: str, max_id: int) -> None:
        """Record that a table's ids up to ``max_id`` must not be reused."""
        self._tables[name] = replace(self._tables[name], retired_id=max_id)

    def retired_id(self, name: str) -> int | None:
        """Return the high-water mark last recorded for a table by :meth:`retire_ids`."""
        return self._tables[name].retired_id if name in self._tables else None

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if necessary.

        Columns are matched by name. Missing columns get their defaults, and extra columns are
        ignored unless they are binary (ciphertext). Existing rows are not copied.
        """
        if name not in self._tables and name not in STORED_TABLES:
            self.replace(name, df)
            return
        spec = STORED_TABLES.get(name)
        warehouse = self.warehouse
        if (table := self._tables.get(name)) is None:
            source_path = HadoopPath(
                warehouse.spark, f"{warehouse.source_dir}/{name}.parquet"
            )
            table = _TableMetadata(
                _schema_to_json(spec.schema), [source_path.qualified()]
            )
        schema = table.schema
        defaults = spec.defaults if spec else {}
        for column in df.drop(*schema.names).schema:
            if column.dataType == BinaryType():
                schema.add(column)
        values = (n if n in df.columns else lit(defaults.get(n)) for n in schema.names)
        typed_df = df.select(struct(*values).cast(schema.toNullable()).alias("row"))
        folder = self._write(name, table, typed_df.select("row.*"))
        folders = [*table.folders, folder]
        self._tables[name] = replace(
            table, schema_json=_schema_to_json(schema), folders=folders
        )
        self._written[name].append(folder)

    def finish(self) -> tuple[dict[str, _TableMetadata], dict[str, list[str]]]:
        """Wait for the writes, then return all table metadata and this job's output directories."""
        root = f"{self.warehouse.root}/"
        outputs = {folder: future.result() for folder, future in self._writes.items()}

        def resolve_paths(folders: list[str]) -> list[str]:
            return [
                path.removeprefix(root) for f in folders for path in outputs.get(f, [f])
            ]

        tables = {
            name: replace(t, folders=resolve_paths(t.folders))
            for name, t in self._tables.items()
        }
        return tables, {
            name: resolve_paths(folders) for name, folders in self._written.items()
        }

    def _snapshot(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        table = self._tables.get(name, _TableMetadata())
        folder = self._write(name, table, df, partition_by)
        self._tables[name] = replace(
            table, schema_json=_schema_to_json(df.schema), folders=[folder]
        )
        return folder

    def _write(
        self,
        name: str,
        table: _TableMetadata,
        df: DataFrame,
        partition_by: Sequence[str] = (),
    ) -> str:
        folder = f"{name}/{uuid.uuid4().hex}"
        warehouse = self.warehouse
        bloom_columns = STORED_TABLES[name].searched if name in STORED_TABLES else ()
        write = inheritable_thread_target(warehouse.spark)(
            TableLayout(**table.layout).write
        )
        path = f"{warehouse.root}/{folder}"
        self._writes[folder] = self._pool.submit(
            write, df, path, bloom_columns, partition_by
        )
        return folder


def _schema_to_json(schema: StructType) -> dict:
    return schema.toNullable().jsonValue()


def _get_max_id(df: DataFrame) -> int | None:
    return df.agg(F.max("id")).first()[0]
