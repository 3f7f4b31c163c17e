"""Snippets, search terms and other values derived from a page's text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring,
    substring_index,
    to_json,
    trim,
    unhex,
)

# Summary format: prefix length in characters, pattern of tags to strip, and suffix.
SUMMARY_LENGTH = 150
SHORT_TAG = "<.?>"
ELLIPSIS = "..."


def summary_of(text: Column | str) -> Column:
    """Build the single-line snippet for a search result.

    The text is truncated before it is cleaned. Only tags of at most one character are stripped, so
    ``<p>`` is removed but ``</p>`` is kept. Tabs become spaces and line breaks are removed.
    """
    snippet = regexp_replace(
        substring(text, 1, SUMMARY_LENGTH), rf"{SHORT_TAG}|[\r\n]", ""
    )
    return concat(replace(snippet, lit("\t"), lit(" ")), lit(ELLIPSIS))


def terms_of(text: Column | str) -> Column:
    """Tokenize text into distinct lowercase runs of Unicode letters, marks and numbers."""
    return array_distinct(
        regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def media_type_of(document_type: Column | str) -> Column:
    """``Text/HTML; charset=x`` as ``text/html``; ``unknown`` where nothing was sent."""
    media_type = lower(trim(substring_index(document_type, ";", 1)))
    return coalesce(nullif(media_type, lit("")), lit("unknown"))


def fingerprint(*columns: str) -> Column:
    """Hash the full column values with SHA-256 to compare long texts without shuffling them."""
    return unhex(sha2(to_json(struct(*columns)), 256))
