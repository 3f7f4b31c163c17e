"""Convert raw crawl messages to document records. All transformations also support streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from linkloom.functions import strict_json
from linkloom.functions.text import summary_of
from linkloom.functions.urls import page_id
from linkloom.operators.skew import deduplicate_by_key

# Required payload keys mapped to column names, in the order that validation errors are reported.
PAYLOAD_COLUMNS = {
    "url": "url",
    "title": "title",
    "document": "document_text",
    "documentType": "document_type",
    "urls": "urls",
}
_PAYLOAD_TYPES = dict.fromkeys(PAYLOAD_COLUMNS, "string") | {"urls": "array<string>"}


def decode(messages: DataFrame) -> DataFrame:
    """Parse the five payload fields into columns. Missing or wrongly typed fields are null."""
    text_df = messages.withColumn("_text", strict_json.decode_utf8(col("payload")))
    fields = strict_json.extract_object_fields(col("_text"), _PAYLOAD_TYPES)

    def extract_values(parsed: Column) -> Column:
        return struct(
            *(parsed[key]["value"].alias(name) for key, name in PAYLOAD_COLUMNS.items())
        )

    # Use a generator so that the payload is parsed only once. With a projection, Spark would
    # duplicate the parsing expression in every filter on the fields.
    return text_df.select("*", inline(transform(array(fields), extract_values))).drop(
        "_text"
    )


def is_valid() -> Column:
    """Return whether a decoded message has all five required fields."""
    return _first_invalid_key().isNull()


def with_status(decoded_df: DataFrame) -> DataFrame:
    """Add ``status`` and ``bad_field`` with the validation result for each decoded message.

    The status is the first applicable error (not_json, not_object, missing_field, wrong_type),
    or valid. Only invalid payloads are reparsed to classify the error.
    """
    text = strict_json.decode_utf8(col("payload"))

    def build_result(status: Column, bad_field: Column) -> Column:
        return struct(
            status.alias("status"), bad_field.cast("string").alias("bad_field")
        )

    def classify_error(parsed: Column) -> Column:
        missing_key = coalesce(
            *(when(parsed[key]["absent"], key) for key in PAYLOAD_COLUMNS)
        )
        parse_error = when(strict_json.is_json(text), "not_object").otherwise(
            "not_json"
        )
        return (
            when(parsed.isNull(), build_result(parse_error, lit(None)))
            .when(
                missing_key.isNotNull(), build_result(lit("missing_field"), missing_key)
            )
            .otherwise(build_result(lit("wrong_type"), _first_invalid_key()))
        )

    error_result = strict_json.let(
        strict_json.extract_object_fields(text, _PAYLOAD_TYPES), classify_error
    )
    result = when(is_valid(), build_result(lit("valid"), lit(None))).otherwise(
        error_result
    )
    return decoded_df.select("*", inline(array(result)))


def check(messages: DataFrame) -> DataFrame:
    """Decode and validate messages. Only invalid rows retain their payload, for quarantine."""
    validated_df = with_status(decode(messages))
    return validated_df.withColumn("payload", when(~is_valid(), col("payload")))


def get_valid_messages(messages: DataFrame) -> DataFrame:
    """Return valid messages with their decoded fields. Redeliveries are not deduplicated."""
    return decode(messages).where(is_valid()).drop("payload")


def deduplicate_by_seq(messages: DataFrame) -> DataFrame:
    """Drop redeliveries. Select the required columns first, since all columns are shuffled."""
    return deduplicate_by_key(messages, ["seq"])


def to_document_records(valid_df: DataFrame) -> DataFrame:
    """Convert each valid message to an unranked document, keeping ``seq`` and ``arrived_at``."""
    return valid_df.select(
        "seq",
        "arrived_at",
        page_id("url").alias("id"),
        "url",
        "title",
        summary_of("document_text").alias("summary"),
        "document_type",
        "document_text",
        transform("urls", page_id).alias("children"),
        lit(0.0).alias("pagerank"),
    )


def _first_invalid_key() -> Column:
    return coalesce(*(when(isnull(name), key) for key, name in PAYLOAD_COLUMNS.items()))
