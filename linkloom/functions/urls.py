"""Page ids and URL parsing, normalization and resolution."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    md5,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from linkloom.functions.strict_json import let

# The five components of a URI reference, each including its delimiter (RFC 3986, appendix B).
_PART_NAMES = ("scheme", "authority", "path", "query", "fragment")
_URL_PARTS_PATTERN = r"(?s)^([^:/?#]+:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"


def page_id(url: Column | str) -> Column:
    """Return the lowercase hex MD5 of the raw URL. Variants of a URL get different ids."""
    return md5(url)


def host_of(url: Column | str) -> Column:
    """Extract the lowercase host after the first ``://``, or null if it is missing or empty."""
    return nullif(lower(regexp_extract(url, "://([^/:?#]*)", 1)), lit(""))


def is_web_url(url: Column) -> Column:
    """Check for a directly fetchable HTTP(S) URL, as opposed to a relative or ``mailto:`` link."""
    return url.startswith("http://") | url.startswith("https://")


def path_depth(url: Column | str) -> Column:
    """Count the non-empty path segments (0 for a home page)."""
    path = regexp_extract(url, "://[^/?#]*([^?#]*)", 1)
    return regexp_count(path, lit("[^/]+"))


def canonical_url(url: Column | str) -> Column:
    """Normalize a URL to its canonical form.

    The fragment, HTTP(S) scheme, ``utm_`` parameters and trailing slashes are dropped and the
    host is lowercased. Nothing is decoded or reordered, as that could change the target page.
    """
    stripped_url = regexp_replace(substring_index(url, "#", 1), "(?i)^https?://", "")
    host, path, query = (
        regexp_extract(stripped_url, r"(?s)^([^/?]*)([^?]*)\??(.*)", group)
        for group in (1, 2, 3)
    )
    filtered_query = array_join(
        F.filter(split(query, "&"), lambda param: ~param.startswith("utm_")), "&"
    )
    normalized_url = concat_ws(
        "?", concat(lower(host), path), nullif(filtered_query, lit(""))
    )
    return when(stripped_url.isNotNull(), rtrim(normalized_url, lit("/")))


def resolve_url(base_url: Column, href: Column) -> Column:
    """Resolve a link to an absolute URL using the strict rules of RFC 3986, section 5.2.

    An empty fragment is dropped. No trimming, escaping, decoding or case conversion is applied.
    """

    def build_target_url(parsed_urls: Column) -> Column:
        base, link = parsed_urls[0], parsed_urls[1]
        is_absolute = (link["scheme"] != "") | (link["authority"] != "")
        uses_base_path = ~is_absolute & (link["path"] == "")
        base_dir = when(
            (base["authority"] != "") & (base["path"] == ""), "/"
        ).otherwise(regexp_extract(base["path"], "(?s)^.*/", 0))
        prefix = when(is_absolute | link["path"].startswith("/"), "").otherwise(
            base_dir
        )
        path = let(concat(prefix, link["path"]), _remove_dot_segments)
        return concat(
            when(link["scheme"] != "", link["scheme"]).otherwise(base["scheme"]),
            when(is_absolute, link["authority"]).otherwise(base["authority"]),
            when(uses_base_path, base["path"]).otherwise(path),
            when(uses_base_path & (link["query"] == ""), base["query"]).otherwise(
                link["query"]
            ),
            when(link["fragment"] == "#", "").otherwise(link["fragment"]),
        )

    return let(transform(array(base_url, href), _parse_url), build_target_url)


def _parse_url(url: Column) -> Column:
    groups = enumerate(_PART_NAMES, 1)
    return struct(
        *(
            regexp_extract(url, _URL_PARTS_PATTERN, group).alias(name)
            for group, name in groups
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent_path = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        child_path = array_append(acc, segment)
        return (
            when(segment == "/..", parent_path)
            .when(segment == "/.", acc)
            .otherwise(child_path)
        )

    # Strip leading dot segments. A trailing dot segment denotes a directory, so append a slash.
    cleaned_path = regexp_replace(path, r"^(?:\.\.?(?:/|\z))++", "")
    cleaned_path = regexp_replace(cleaned_path, r"/\.\.?\z", "$0/")
    segments = regexp_extract_all(cleaned_path, lit("/[^/]*|[^/]+"), 0)
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), ""
    )
