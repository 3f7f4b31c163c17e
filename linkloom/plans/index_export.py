"""Export the changes between two states of the store as bulk files for a search index.

The format is JSON Lines. An action line ``{"<action>": {"_id": ...}}`` directly precedes each
record: the full document for ``index``, its id and rank for ``update``, and none for ``delete``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    create_map,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from linkloom.figures import Metrics, log_metrics
from linkloom.functions.text import fingerprint
from linkloom.sources.document_store import DocumentStore
from linkloom.sources.exports import publish_lines
from linkloom.sources.schemas import (
    CONTENT_COLUMNS,
    DOCUMENT_COLUMNS,
    DOCUMENTS_SCHEMA,
    create_empty_df,
)

ACTIONS = ("index", "update", "delete")

# Maps column names to index field names where they differ.
JSON_KEYS = {"document_type": "documentType", "document_text": "document"}


def export_changes(
    spark: SparkSession, indexed: str, store: str, output: str
) -> Metrics:
    """Export the changes from the ``indexed`` store to ``store``, overwriting any previous export."""
    old_df, new_df = (DocumentStore(spark, path).read() for path in (indexed, store))
    action = col("action")
    header = to_json(create_map(action, struct(col("id").alias("_id"))))
    json_options = {"ignoreNullFields": "false"}
    full_document = struct(
        *(col(name).alias(JSON_KEYS.get(name, name)) for name in DOCUMENT_COLUMNS)
    )
    record = when(action == "index", to_json(full_document, json_options)).when(
        action == "update", to_json(struct("id", "pagerank"), json_options)
    )
    # Keep the header and record in one row so they are never split across files.
    lines_df = diff_documents(old_df, new_df).select(
        concat_ws("\n", header, record).alias("lines")
    )
    metric_exprs = {
        name: count_if(col("lines").startswith(f'{{"{name}"')) for name in ACTIONS
    }
    metrics = publish_lines(lines_df, output, **metric_exprs)
    return log_metrics("export_changes", **{name: metrics[name] for name in ACTIONS})


def diff_documents(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return added or changed documents and deleted ids, each with its ``action``.

    A new id is compared against an all-null row. Content is compared by hash.
    """
    content_hash = fingerprint(*CONTENT_COLUMNS)
    baseline_df = old_df.select(
        "id", content_hash.alias("old_content"), col("pagerank").alias("old_rank")
    )
    has_content = greatest(*map(isnotnull, CONTENT_COLUMNS))
    action = (
        when(isnull("present"), "delete")
        .when(coalesce(content_hash != col("old_content"), has_content), "index")
        .when(~col("pagerank").eqNullSafe(col("old_rank")), "update")
    )
    joined_df = new_df.withColumn("present", lit(True)).join(baseline_df, "id", "full")
    return joined_df.select(action.alias("action"), *DOCUMENT_COLUMNS).dropna(
        subset="action"
    )


def read_changes(spark: SparkSession, output: str) -> DataFrame:
    """Read the ``id``, ``action`` and fields of each exported record. Omitted fields are null."""
    fields_ddl = (
        create_empty_df(spark, DOCUMENTS_SCHEMA)
        .withColumnsRenamed(JSON_KEYS)
        .schema.toDDL()
    )
    headers_ddl = ", ".join(f"`{name}` struct<_id: string>" for name in ACTIONS)
    lines_df = spark.read.option("maxStringLen", 2**31 - 1).json(
        output, f"{fields_ddl}, {headers_ddl}"
    )
    actions_df = lines_df.select(
        coalesce(*ACTIONS)["_id"].alias("id"),
        coalesce(*(when(isnotnull(name), name) for name in ACTIONS)).alias("action"),
    )
    records_df = lines_df.select(
        *(col(JSON_KEYS.get(name, name)).alias(name) for name in DOCUMENT_COLUMNS)
    )
    return actions_df.dropna().join(records_df.dropna(subset="id"), "id", "left")
