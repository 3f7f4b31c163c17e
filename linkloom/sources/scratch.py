"""Materialize intermediate results as Parquet in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage and lets it survive executor loss. It also provides
accurate size statistics, which Spark uses to decide whether to broadcast one side of a join.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkloom.session import is_local
from linkloom.sources.files import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, ManagedFolder] = {}
_scope: ContextVar[ManagedFolder | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class MaterializedResult:
    """A DataFrame backed by a scratch directory, with the metrics observed during the write."""

    rows: DataFrame
    count: int
    figures: dict[str, Any]
    folder: ManagedFolder


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Must be set outside local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkloom-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Return a new directory, deleted when the enclosing `scratch_scope` or application exits."""
    return ManagedFolder(
        spark, (_scope.get() or _application_folder(spark)).path, label
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. Use for jobs that store their results elsewhere."""
    folder = scratch_folder(spark, "job")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def write_measured(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    codec: str | None = None,
    **figures: Column,
) -> dict[str, Any]:
    """Write to a new directory; return ``count`` and the given aggregates without a second pass."""
    observation = Observation()
    aggregates = (column.alias(name) for name, column in figures.items())
    observed_df = rows.observe(observation, F.count("*").alias("count"), *aggregates)
    options = {"compression": codec} if codec else {}
    observed_df.write.format(file_format).save(path, **options)
    return observation.get


def save(
    rows: DataFrame, read_with: SparkSession | None = None, **figures: Column
) -> MaterializedResult:
    """Materialize ``rows``, computing the given aggregates in the same pass."""
    spark = read_with or rows.sparkSession
    folder = scratch_folder(spark, "rows")
    metrics = write_measured(rows, folder.path, **figures)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    return MaterializedResult(materialized_df, metrics["count"], metrics, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` so that downstream steps can reuse them without recomputation."""
    return save(rows).rows


def _application_folder(spark: SparkSession) -> ManagedFolder:
    checkpoint_dir = shared_folder(spark)
    if checkpoint_dir not in _application_folders:
        folder = ManagedFolder(spark, checkpoint_dir, "linkloom")
        folder.remove_at_exit()
        _application_folders[checkpoint_dir] = folder
    return _application_folders[checkpoint_dir]
