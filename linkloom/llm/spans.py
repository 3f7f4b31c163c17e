"""Half-open byte or word ranges in a document, stored as arrays of ``struct<start, end>``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    get,
    isnotnull,
    length,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)


def document_key() -> Column:
    """Build the join key between spans and their text, allowing for null or duplicate ``doc_id``."""
    # Saved keys are read back as nullable. Match that type, since a cast would add a shuffle to joins.
    return struct("doc_id", when(isnotnull("text"), F.hash("text")).alias("text_hash"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted and have no nested spans."""

    def is_run_start(span: Column, index: Column) -> Column:
        return (index == 0) | (span["start"] > get(spans, index - 1)["end"])

    def is_run_end(span: Column, index: Column) -> Column:
        return (index == size(spans) - 1) | (
            span["end"] < get(spans, index + 1)["start"]
        )

    return zip_with(
        F.filter(spans, is_run_start),
        F.filter(spans, is_run_end),
        lambda first, last: struct(
            first["start"].alias("start"), last["end"].alias("end")
        ),
    )


def collect_spans() -> Column:
    """Aggregate a group's ``start`` and ``end`` columns into a sorted array of distinct spans."""
    return sort_array(collect_set(struct("start", "end")))


def replace_document_text(df: DataFrame, text_col: str) -> DataFrame:
    """Flatten ``document``, replacing its text with ``text_col`` and updating ``n_chars`` if present."""
    document = col("document").withField("text", col(text_col))
    doc_schema = df.schema["document"].dataType
    if "n_chars" in doc_schema.names:
        document = document.withField(
            "n_chars", length(text_col).cast(doc_schema["n_chars"].dataType)
        )
    return df.select(document.alias("document")).select("document.*")
