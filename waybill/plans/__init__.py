"""Batch jobs: each reads tables, applies operators, publishes its changes and returns a result.

Every job is called as ``job(spark, source_dir, warehouse_dir=None, **options)``. It reads a table
from the warehouse directory if an earlier job published it there, and otherwise falls back to the
read-only source directory. Jobs that write are idempotent, so they can safely be rerun or
restarted after a failure.

The ``sql`` directory holds equivalent DuckDB queries for most jobs at their default options. The
tests compare job output against these reference queries.
"""
