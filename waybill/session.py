"""Spark session creation, configuration and concurrency helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
_INHERITED_DIR_CONFIG_KEY = "spark.waybill.inheritedFolder"

# These settings affect only performance and resource usage; results are the same in any session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "waybill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``settings`` override the recommended settings."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with copied settings that a job can change without affecting its caller."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        # Spark rejects application-level settings, which cannot be set per session.
        with suppress(AnalysisException):
            if session.conf.get(key, None) != value:
                session.conf.set(key, value)
    if shared_dir := get_configured_shared_dir(spark):
        session.conf.set(_INHERITED_DIR_CONFIG_KEY, shared_dir)
    return session


def get_configured_shared_dir(spark: SparkSession) -> str | None:
    """Return the shared directory configured for this session or inherited from its parent."""
    config_keys = (_INHERITED_DIR_CONFIG_KEY, SHARED_DIR_CONFIG_KEY)
    return next(filter(None, (spark.conf.get(key, None) for key in config_keys)), None)


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def start(
    spark: SparkSession, pool: ThreadPoolExecutor, task: Callable[[], object]
) -> Future:
    """Submit ``task`` to the pool, propagating the caller's job group and scratch directory."""
    return pool.submit(inheritable_thread_target(spark)(copy_context().run), task)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], object]) -> list:
    """Run independent ``tasks`` concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [start(spark, pool, task) for task in tasks]
    return [future.result() for future in futures]
