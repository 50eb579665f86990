"""Helpers for running jobs concurrently and computing reference results with DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb

from waybill.cli import find_jobs
from waybill.sources.catalog import INPUT_TABLES

JOBS = find_jobs()


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


def query_duckdb(source_dir, query):
    """Run a SQL query against the tables in a source directory and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            path = Path(source_dir) / f"{name}.parquet"
            conn.read_parquet(str(path / "*" if path.is_dir() else path)).create_view(
                name
            )
        return conn.sql(query).to_arrow_table()


@contextmanager
def run_ahead(request, run):
    """Submit ``run(name)`` for each selected test that uses the requesting fixture.

    Yields the futures keyed by name. Jobs on small data are dominated by Spark's scheduling
    overhead, so running them concurrently is much faster.
    """
    names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {name: pool.submit(run, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)
