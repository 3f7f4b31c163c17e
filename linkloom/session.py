"""SparkSession helpers, including per-job settings isolated from the caller's session."""

from __future__ import annotations

import contextvars
import re
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Jobs generate more classes than the default cache size of 100, causing repeated compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Bucketed snapshots have one sorted file per bucket, so joins can skip the sort.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and similar settings come from ``spark-submit``."""
    builder = SparkSession.builder.appName(name)
    return builder.config(map=_SESSION_SETTINGS | dict(settings or {})).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the SQL settings of ``spark`` plus ``overrides``.

    Iterative algorithms need their own settings. Changing them on the caller's session would affect
    other jobs running on it concurrently.
    """
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in (spark.conf.getAll | dict(overrides)).items():
        if inherited_conf.get(key) != value:
            # getOrCreate() can leave context-level configs on an existing session, and those
            # cannot be set at runtime.
            with suppress(AnalysisException):
                new_session.conf.set(key, value)
    return new_session


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Return a DataFrame with the same plan as ``df`` that runs with the settings of ``spark``."""
    view_name = f"linkloom_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently[T](
    spark: SparkSession, jobs: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent jobs concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = {
            name: pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(job)
            )
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}
