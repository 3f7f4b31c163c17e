"""Decoding and judging crawl messages. All corrupted payloads are made up for the tests."""

from __future__ import annotations

import json
import random

from pyspark.sql.functions import col, concat, lit, octet_length, repeat

from linkloom.operators.messages import check, to_document_records, get_valid_messages
from tests import brute_force, made_up
from tests.comparing import assert_rows
from tests.made_up import page_id, make_payload

VALID_PAYLOAD = make_payload("http://a.test/", ["/b"])

VALIDATION_CASES = {
    VALID_PAYLOAD: ("valid", None),
    b" \r\n" + VALID_PAYLOAD + b"\t\n": ("valid", None),
    make_payload("", [], title="", extra={"url": 1}, seal=[1], big=10**60): (
        "valid",
        None,
    ),
    VALID_PAYLOAD.replace(b'"t"', b'"\xff\xe2\x82"'): ("valid", None),
    b'{"url": null, "urls": 1, ' + VALID_PAYLOAD[1:]: ("valid", None),
    b'{"other": {"a": 1, "a": 2}, ' + VALID_PAYLOAD[1:]: ("valid", None),
    b"": ("not_json", None),
    VALID_PAYLOAD[:-1]: ("not_json", None),
    VALID_PAYLOAD + VALID_PAYLOAD: ("not_json", None),
    VALID_PAYLOAD + b"," + VALID_PAYLOAD: ("not_json", None),
    VALID_PAYLOAD + b"]": ("not_json", None),
    VALID_PAYLOAD + b',{"seal":"0"}]': ("not_json", None),
    VALID_PAYLOAD[:-1] + b",}": ("not_json", None),
    VALID_PAYLOAD.replace(b'"', b"'"): ("not_json", None),
    VALID_PAYLOAD.replace(b'"t"', b'"\t"'): ("not_json", None),
    b"\xef\xbb\xbf" + VALID_PAYLOAD: ("not_json", None),
    make_payload("u", extra=float("nan")): ("not_json", None),
    b"null": ("not_object", None),
    b'""': ("not_object", None),
    b"1.5": ("not_object", None),
    b"[" + VALID_PAYLOAD + b"]": ("not_object", None),
    b"{}": ("missing_field", "url"),
    VALID_PAYLOAD.replace(b"documentType", b"documenttype"): (
        "missing_field",
        "documentType",
    ),
    VALID_PAYLOAD[:-1] + b', "title": null}': ("missing_field", "title"),
    make_payload(7, None): ("missing_field", "urls"),
    make_payload(7, "x"): ("wrong_type", "url"),
    make_payload("u", title=True): ("wrong_type", "title"),
    VALID_PAYLOAD.replace(b'"d"', b'{"a": 1, "a": 2}'): ("wrong_type", "document"),
    make_payload("u", '["a"]'): ("wrong_type", "urls"),
    make_payload("u", ["a", None]): ("wrong_type", "urls"),
    make_payload("u", [None]): ("wrong_type", "urls"),
    make_payload("u", ["a", 2]): ("wrong_type", "urls"),
    make_payload("u", [["a"]]): ("wrong_type", "urls"),
    VALID_PAYLOAD[:-1] + b',"title":{"a":1,"a":2}}': ("wrong_type", "title"),
    VALID_PAYLOAD[:-1] + b',"urls":{"a":1,"a":2}}': ("wrong_type", "urls"),
    VALID_PAYLOAD[:-1] + b',"\\u0074itle" : 1}': ("wrong_type", "title"),
    VALID_PAYLOAD.replace(b'"t"', b'{"z":{"a":1,"a":2}}'): ("wrong_type", "title"),
    b'{"title":{"z":{"a":1,"a":2}},' + VALID_PAYLOAD[1:]: ("valid", None),
    VALID_PAYLOAD[:-1]
    + b',"url?":"n","url!":7,"a\\"title":0,"x":["a",": b"]}': ("valid", None),
    b'1,"a":2': ("not_json", None),
}


def make_messages(spark, payloads):
    rows = (made_up.make_message(seq, payload) for seq, payload in enumerate(payloads))
    return made_up.make_df(spark, "crawl_messages", rows)


def validate_payloads(spark, payloads):
    return check(make_messages(spark, payloads)).select("seq", "status", "bad_field")


def test_validation_reports_status_and_bad_field(spark):
    expected = [(seq, *result) for seq, result in enumerate(VALIDATION_CASES.values())]
    assert_rows(validate_payloads(spark, VALIDATION_CASES), expected)


def test_validation_handles_long_numbers_long_keys_and_deep_nesting(spark):
    number = b"9" * 100_000
    nested = b'[{"a":' * 20_000 + b"0" + b"}]" * 20_000
    key = b"k" * 60_000
    cases = {
        b'{"%b":0,' % key + VALID_PAYLOAD[1:]: ("valid", None),
        b'{"%b\\x":0,' % key + VALID_PAYLOAD[1:]: ("not_json", None),
        b'[{"%b":0}]' % key: ("not_object", None),
        nested[:-1]: ("not_json", None),
    }
    for value in (number, nested):
        cases[b'{"other":%b,"title":%b,' % (value, value) + VALID_PAYLOAD[1:]] = (
            "valid",
            None,
        )
        cases[VALID_PAYLOAD.replace(b'"t"', value)] = ("wrong_type", "title")
        cases[value] = ("not_object", None)
    expected = [(seq, *result) for seq, result in enumerate(cases.values())]
    assert_rows(validate_payloads(spark, cases), expected)


def test_accepts_135_mb_document(spark):
    prefix, suffix = map(lit, VALID_PAYLOAD.split(b'"d"'))
    text = repeat(col("id").cast("string"), 135_000_000).cast("binary")
    payload = concat(prefix, lit(b'"'), text, lit(b'"'), suffix).alias("payload")
    valid_df = get_valid_messages(spark.range(1).select(payload))
    assert_rows(valid_df.select(octet_length("document_text")), [(135_000_000,)])


def test_validation_matches_reference_parser_on_fuzzed_payloads(spark):
    rng = random.Random(0)
    tokens = [
        b"",
        b"",
        b" ",
        b"null",
        b"\xff",
        b"\\u00e9",
        *map(str.encode, '{}[]",:\\01-.e/\0'),
    ]

    def make_fuzzed_payload() -> bytes:
        payload = rng.choice(list(VALIDATION_CASES))
        offset = rng.randrange(len(payload) + 1)
        return (
            payload[:offset]
            + rng.choice(tokens)
            + payload[offset + rng.choice([0, 0, 1, 3]) :]
        )

    payloads = [make_fuzzed_payload() for _ in range(5000)]
    expected = [
        (seq, *brute_force.validate_payload(payload))
        for seq, payload in enumerate(payloads)
    ]
    assert_rows(validate_payloads(spark, payloads), expected)


def test_payload_is_retained_only_for_invalid_messages(spark):
    validated_df = check(make_messages(spark, [VALID_PAYLOAD, b"\xff"]))
    assert_rows(validated_df.select("seq", "payload"), [(0, None), (1, b"\xff")])


def test_document_record_preserves_full_text_and_all_links(spark):
    text = "<b>é\0😀" * 40_000
    payload = make_payload("é", ["b", "", "b"], document=text).replace(
        b'"t"', b'"a\xff b"'
    )
    records_df = to_document_records(
        get_valid_messages(make_messages(spark, [payload, json.dumps([]).encode()]))
    )
    summary = "é\0😀" * 25 + "..."
    children = [page_id("b"), page_id(""), page_id("b")]
    assert_rows(
        records_df.drop("seq", "arrived_at"),
        [(page_id("é"), "é", "a\ufffd b", summary, "text/html", text, children, 0.0)],
    )
