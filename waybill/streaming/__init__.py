"""Structured Streaming jobs that read a table as a file stream.

Every job is called as ``job(spark, source_dir, warehouse_dir=None, **options)``. By default, it
processes all files that have arrived since its last run, stops, and returns its result table. With
``interval``, it keeps running and polls for new files at that trigger interval. ``files_per_batch``
caps the size of a micro-batch. Progress is checkpointed in the warehouse, so a restart neither
loses nor duplicates data.

All streaming state is kept in Spark's state store: deduplication keys, running totals, and the
records used to validate requests. Late rows are never dropped.
"""
