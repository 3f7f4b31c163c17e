"""Test indexed URL rule matching against brute-force evaluation of every rule."""

from __future__ import annotations

from itertools import product

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import format_string

from linkloom.llm.queries import URL_VERDICTS_SQL, url_verdicts
from linkloom.llm.url_rules import (
    apply_url_rules,
    build_pattern_rules,
    build_site_rules,
    build_token_index,
)
from tests.comparing import assert_rows, assert_same_table
from tests.llm.corpus import with_conflicting_columns
from tests.made_up import make_df, append_parquet_file

# All of these URLs are synthetic.
HOSTS = [
    "net",
    "A.Example.NET",
    "example.net",
    "badexample.net",
    "example.com",
    "x.org",
    "xorg",
]
HOSTS += [
    "",
    ".net",
    "example.net:80",
    "net.test",
    "É.org",
    "my-casino.test",
    "casinos.test",
]
PATHS = [
    "",
    "/",
    "/en/",
    "/EN/1",
    "/en",
    "/de/1?x=/en/",
    "/fr/é\n#y",
    "?/fr/",
    "/casino/://b.net/",
]
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    *(f"x://{h}{p}" for h, p in product(HOSTS, PATHS)),
]


def make_site_rules(spark, rows):
    return build_site_rules(
        make_df(spark, "host string, path string, verdict string", rows)
    )


def evaluate_url_rules(spark, urls, rules_df):
    pages_df = with_conflicting_columns(
        make_df(spark, "url string, rule int", [(url,) for url in urls])
    )
    return apply_url_rules(pages_df, rules_df).select("url", "rule", "verdict")


@pytest.mark.parametrize("urls", [None, EDGE_CASE_URLS + ["x://a.net/"] * 99, []])
def test_query_matches_reference_sql(strained, test_data, tmp_path, urls):
    data_dir = test_data / "sf0.01" if urls is None else tmp_path
    append_parquet_file(
        tmp_path / "pages.parquet", "page_id bigint, url string", enumerate(urls or [])
    )
    with duckdb.connect() as conn:
        conn.register("pages", pq.read_table(data_dir / "pages.parquet"))
        expected = conn.sql(URL_VERDICTS_SQL).to_arrow_table()
    assert_same_table(url_verdicts(strained, str(data_dir)), expected)


def test_site_rules_handle_prefixes_special_characters_ties_and_nulls(spark):
    rows = [
        ("a.test", "/ad", "block"),
        ("B.test", "", "block"),
        ("c.test", "/(x)+\\E", "block"),
    ]
    rows += [
        ("d.test", "/", "allow"),
        *[("d.test", "/", "block")] * 2,
        (None, "/", "block"),
    ]
    expected = [
        ("x://a.test/adverts", "a.test/ad", "block"),
        ("x://aXtest/ad", None, "allow"),
        ("x://b.test", "b.test", "block"),
        ("x://b.test.org/", None, "allow"),
        ("x://c.test/(x)+\\E/1", "c.test/(x)+\\E", "block"),
        ("x://c.test/xx", None, "allow"),
        ("x://d.test/", "d.test/", "block"),
    ]
    assert_rows(
        evaluate_url_rules(
            spark, [url for url, *_ in expected], make_site_rules(spark, rows)
        ),
        expected,
    )


def test_patterns_with_and_without_a_complete_token(spark):
    patterns = [
        (pattern, "block") for pattern in ("/ads/*.gif", "track", "|cdn.", "^bet^")
    ]
    rules_df = build_pattern_rules(
        make_df(spark, "pattern string, verdict string", patterns)
    )
    blocked = {
        "a/ADS/b.gif": "/ads/*.gif",
        "tracks": "track",
        "cdn.a": "|cdn.",
        "a/bet": "^bet^",
    }
    allowed = dict.fromkeys(["a/ads/b/c.gif", "a.cdn.b", "alphabet", "a/?track"])
    expected = [
        (f"x://{address}", rule, "block" if rule else "allow")
        for address, rule in (blocked | allowed).items()
    ]
    assert_rows(
        evaluate_url_rules(spark, [url for url, *_ in expected], rules_df), expected
    )


def test_rule_is_indexed_by_least_frequent_token(spark):
    tokens_df = make_df(
        spark, "token string", [(token,) for token in "com com com shop en en".split()]
    )
    rules_df = make_site_rules(
        spark, [("shop.com", "/en/", "block"), ("com", "/x", "block")]
    )
    index_df = build_token_index(rules_df, tokens_df)
    assert_rows(
        index_df.select("rule", "token"), [("shop.com/en/", "shop"), ("com/x", "com")]
    )


def test_large_rule_set_avoids_python_udfs_and_cross_joins(spark):
    hosts_df = spark.range(5000).withColumn("host", format_string("site%d.test", "id"))
    blocklist_df = hosts_df.where("id % 2 = 0").selectExpr(
        "host", "'/' AS path", "'block' AS verdict"
    )
    pages_df = hosts_df.selectExpr("'x://www.' || host || '/a' AS url")
    verdicts_df = apply_url_rules(pages_df, build_site_rules(blocklist_df))
    assert verdicts_df.where("verdict = 'block'").count() == 2500
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
