"""Spark sessions configured for the lake's jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state is never evicted, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Avoid recompiling the same generated code for every streaming query and isolated session.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every expression slows plan building on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("smeltery").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a config value, unless it is already set on the session."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session that shares the catalog but has its own config, functions and current database."""
    session = spark.newSession()
    inherited = spark.conf.getAll.items() - session.conf.getAll.items()
    for key, value in inherited:
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session
