"""Helpers for creating a Spark session, overriding settings temporarily and running actions concurrently."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams and dashboards reuse the same plans; the default of 100 entries would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Write row counts come from listener events, so the queue must not drop events on a large cluster.
    "spark.scheduler.listenerbus.eventqueue.capacity": "200000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "tillhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's defaults. Job results do not depend on these settings.

    In local mode, the number of shuffle partitions defaults to one per core.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None
    ):
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, sc.defaultParallelism)
    return spark


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings within the block and restore the original values on exit.

    The overrides are visible to other threads sharing the session, so only use settings that don't affect results.
    """
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    changed_keys = [key for key in settings if original_settings[key] != settings[key]]
    for key in changed_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in changed_keys:
            if original_settings[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_settings[key])


def open_with_settings(
    spark: SparkSession,
    settings: Mapping[str, str],
    read_source: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Open a source with isolated SQL settings and return it as a DataFrame in the caller's unmodified session.

    A streaming source reads settings from the session that opened it for its whole lifetime,
    so a scoped override is not enough.
    """
    source_session = spark.newSession()
    view_name = f"source_{uuid.uuid4().hex}"
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - source_session.conf.getAll.items():
        if source_session.conf.isModifiable(key) or not key.startswith("spark."):
            source_session.conf.set(key, value)
    read_source(source_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(
    spark: SparkSession, **actions: Callable[[], Result]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently so that small jobs don't leave the cluster idle."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = {
            name: pool.submit(make_inheritable(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
