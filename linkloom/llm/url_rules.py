"""URL allowlists and blocklists, with each rule indexed by its rarest literal token.

A *token* is a maximal run of ASCII letters and digits, lowercased, and an *address* is a URL's host
plus path. Of the tokens that a rule requires in every match, its index key is the one found in the
fewest addresses. Addresses are joined to candidate rules on their tokens, so only the candidates'
regular expressions are evaluated.

Rules are DataFrame rows, so lists can be arbitrarily large. The columns are ``rule`` (the name),
``verdict``, ``priority``, ``regex`` and ``tokens``. Create them with `build_site_rules` or
`build_pattern_rules`, and union the results to combine lists. This module uses only built-in Spark
functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    zeroifnull,
)

from linkloom.operators.skew import skew_join
from linkloom.sources.scratch import materialize

# Wildcard token added to every address. It is the index key for rules with no literal token.
_ANY = ""


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: after the first ``://``, up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path: after the host, up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from ``host``, ``path`` and ``verdict``, skipping rows where any is null.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. Its
    name is the host plus path, and its priority is the name's length, so the longest match wins.
    """
    host = _ascii_lower(col("host"))
    path = col("path")
    rule_name = concat(host, path)
    regex = concat(
        lit(r"^(?:[^/]*\.)?"), _escape_regex(host), lit("(?![^/])"), _escape_regex(path)
    )
    # The path is a prefix that may end mid-token, so exclude an unterminated final token.
    complete_tokens = concat(_tokenize(host), _tokenize(path, "[a-z0-9]+(?=[^a-z0-9])"))
    return sites.dropna(subset=["host", "path", "verdict"]).select(
        rule_name.alias("rule"),
        "verdict",
        length(rule_name).alias("priority"),
        regex.alias("regex"),
        complete_tokens.alias("tokens"),
    )


def build_pattern_rules(patterns: DataFrame, priority: int = 0) -> DataFrame:
    """Build rules from ``pattern`` and ``verdict``, skipping rows where either is null.

    Patterns match case-insensitively anywhere in the host and path. ``*`` matches any run of
    characters except ``/``, ``^`` matches a token boundary, and a leading ``|`` anchors to the
    start of the host. For example, ``|*^casino^`` matches hosts containing the token ``casino``,
    and ``/ads/*.gif`` matches GIFs in an ``ads`` directory.
    """
    pattern = _ascii_lower(col("pattern"))
    wildcard_regexes = create_map(
        lit("*"), lit("[^/]*"), lit("^"), lit("(?:(?<![a-z0-9])|(?![a-z0-9]))")
    )

    def char_to_regex(character: Column, index: Column) -> Column:
        anchor = when((index == 0) & (character == "|"), lit("^"))
        return coalesce(
            anchor,
            try_element_at(wildcard_regexes, character),
            _escape_regex(character),
        )

    regex = concat(
        lit("(?i)"), array_join(transform(split(pattern, ""), char_to_regex), "")
    )
    return patterns.dropna(subset=["pattern", "verdict"]).select(
        col("pattern").alias("rule"),
        "verdict",
        lit(priority).alias("priority"),
        regex.alias("regex"),
        _tokenize(pattern, "(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])").alias("tokens"),
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default_verdict: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url`` and its highest-priority matching rule.

    Ties are broken by verdict and then rule name, both descending, so ``block`` overrides
    ``allow``. Adds the match's ``rule``, ``priority`` and ``verdict``, or null, null and
    ``default_verdict`` if no rule matches. A URL that is null or lacks ``://`` has an empty host
    and path. Returns one row per input row, overwriting input columns with the same names.
    """
    host = extract_host(col("url"))
    path = extract_path(col("url"))
    keyed_pages = pages.select(
        struct("*").alias("page"), concat(host, path).alias("address")
    )
    addresses = materialize(keyed_pages.select("address").distinct())
    tokens = array_union(_tokenize(col("address")), array(lit(_ANY)))
    address_tokens = addresses.withColumn("token", explode(tokens))

    best_matches = (
        skew_join(
            address_tokens,
            materialize(build_token_index(rules, address_tokens)),
            "token",
        )
        .where(regexp_like("address", "regex"))
        .groupBy("address")
        .agg(F.max(struct("priority", "verdict", "rule")).alias("winner"))
    )
    page = (
        col("page")
        .withField("host", extract_host(col("page.url")))
        .withField("path", extract_path(col("page.url")))
        .withField("rule", col("winner.rule"))
        .withField("priority", col("winner.priority"))
        .withField("verdict", coalesce("winner.verdict", lit(default_verdict)))
    )
    joined_df = skew_join(keyed_pages, materialize(best_matches), "address", "left")
    return joined_df.select(page.alias("page")).select("page.*")


def build_token_index(rules: DataFrame, address_tokens: DataFrame) -> DataFrame:
    """Return one row per rule, keyed by its least frequent ``token`` in ``address_tokens``."""
    tokens = when(size("tokens") > 0, col("tokens")).otherwise(array(lit(_ANY)))
    rule_tokens = rules.withColumn("token", explode(tokens)).drop("tokens")
    rarest_token = min_by("token", struct(zeroifnull("count"), "token"))
    return (
        skew_join(rule_tokens, address_tokens.groupBy("token").count(), "token", "left")
        .groupBy("rule", "verdict", "priority", "regex")
        .agg(rarest_token.alias("token"))
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _tokenize(text: Column, pattern: str = "[a-z0-9]+") -> Column:
    return regexp_extract_all(_ascii_lower(text), lit(pattern), 0)


def _escape_regex(literal: Column) -> Column:
    return regexp_replace(literal, r"\p{Punct}", r"\\$0")
