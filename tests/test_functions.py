"""Edge-case tests for the column functions."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql.functions import col

from linkloom.functions import text, times, urls
from tests import made_up
from tests.comparing import assert_rows


def assert_maps(spark, function, expected, value_type="string"):
    input_df = made_up.make_df(
        spark, f"value {value_type}", [(value,) for value in expected]
    )
    assert_rows(input_df.select("value", function(col("value"))), expected.items())


def test_summary_is_truncated_before_cleaning(spark):
    expected = {
        "": "...",
        "<p>Hi</p><br>x<></>": "Hi</p><br>x...",
        "a\r\nb\tc": "ab c...",
        "<\n><\t><\x85><<p>>": "<><\x85><>...",
        "x" * 200: "x" * 150 + "...",
        "x" * 148 + "<p>": "x" * 148 + "<p...",
        "😀" * 151: "😀" * 150 + "...",
        "<😀>": "...",
    }
    assert_maps(spark, text.summary_of, expected)


def test_page_id_is_md5_of_raw_url(spark):
    raw_urls = ["", "http://a.test", "http://a.test/", "HTTP://a.test", " é😀"]
    assert_maps(spark, urls.page_id, {url: made_up.page_id(url) for url in raw_urls})


def test_host_is_extracted_after_first_scheme_separator(spark):
    expected = {
        "https://WWW.A.test:80/x": "www.a.test",
        "ftp://a.test?q=http://b.test": "a.test",
        "/go?to=http://b.test#c": "b.test",
        "file:///x://y": None,
        "/about": None,
        None: None,
    }
    assert_maps(spark, urls.host_of, expected)


def test_canonical_url_strips_only_non_identifying_parts(spark):
    expected = {
        "HTTPS://A.test/Path//#top": "a.test/Path",
        "http://a.test/?utm_source=x": "a.test",
        "http://A.test?B=1&utm_x=2&a=%41/": "a.test?B=1&a=%41",
        "http://a.test/?UTM_x=1": "a.test/?UTM_x=1",
        "FTP://A.test": "ftp://A.test",
        "": "",
        None: None,
    }
    assert_maps(spark, urls.canonical_url, expected)


def test_terms_are_distinct_lowercase_tokens_in_any_script(spark):
    expected = {"Go, go_GO 42!": ["go", "42"], "Зоны/東京": ["зоны", "東京"], " - ": []}
    assert_maps(spark, text.terms_of, expected)


def test_media_type_ignores_case_and_parameters(spark):
    expected = {" Text/HTML ; charset=x": "text/html", ";x": "unknown", None: "unknown"}
    assert_maps(spark, text.media_type_of, expected)


def test_dates_and_hours_use_utc_regardless_of_session_time_zone(strained):
    year_end, before_epoch = (
        datetime(year, 12, 31, 23, 59, 59, 5, UTC) for year in (2024, 1969)
    )
    expected_dates = {year_end: date(2024, 12, 31), before_epoch: date(1969, 12, 31)}
    assert_maps(strained, times.utc_date, expected_dates, "timestamp")
    expected_hours = {
        ts: ts.replace(minute=0, second=0, microsecond=0) for ts in expected_dates
    }
    assert_maps(
        strained,
        lambda ts: times.floor_time(ts, timedelta(hours=1)),
        expected_hours,
        "timestamp",
    )


def test_naive_timestamp_is_parsed_as_utc():
    assert times.parse_time("2024-03-15") == times.parse_time("2024-03-15T02:00+02:00")
