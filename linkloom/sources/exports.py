"""Text exports for downstream systems. A fixed path holds only the latest complete export."""

from __future__ import annotations

import uuid
from typing import Any

from pyspark.sql import Column, DataFrame

from linkloom.sources import files
from linkloom.sources.scratch import write_measured

_MARKER_FILE = "_export.json"


def publish_lines(
    lines: DataFrame, output: str, **aggregates: Column
) -> dict[str, Any]:
    """Write one column as UTF-8 lines; return their ``count`` and the given aggregates.

    Files are staged in ``<output>_exports`` and renamed to ``output`` once complete. The previous
    export is archived in ``<output>_exports``. Raises `FileExistsError` if ``output`` contains
    anything other than a previous export.
    """
    spark = lines.sparkSession
    output = output.rstrip("/")
    if files.list_folder(spark, output) and not files.exists(
        spark, f"{output}/{_MARKER_FILE}"
    ):
        raise FileExistsError(f"{output} holds something other than an earlier export")
    staging_dir = files.ManagedFolder(spark, f"{output}_exports", "draft")
    try:
        metrics = write_measured(lines, staging_dir.path, "text", **aggregates)
        files.publish_json(spark, f"{staging_dir.path}/{_MARKER_FILE}", metrics)
        while not files.move(spark, staging_dir.path, output):
            files.move(spark, output, f"{output}_exports/earlier-{uuid.uuid4().hex}")
    finally:
        staging_dir.remove()
    return metrics
