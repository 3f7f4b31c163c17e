"""Strict JSON validation built on ``from_json``, with no size or nesting depth limits.

By default, ``from_json`` accepts single quotes, coerces any value to a string, ignores trailing
content and rejects deep nesting and very long keys, numbers and strings. Parser options fix some of
this. The rest is handled by two preprocessing steps:

* The text is wrapped in an array, followed by a sentinel (``seal``) holding a hash of the text. The
  sentinel is parsed as the second element only if exactly one value precedes it.
* Every key is tagged with its value's type. The parser then converts only well-formed values of the
  expected type, and validates and skips the others. Tagging stops at a malformed string, which
  leaves the sentinel's key untagged, so the sentinel is not read.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    make_valid_utf8,
    regexp_replace,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxNestingDepth": _UNLIMITED,
}

# A type tag is the character captured by the regex. All other types are tagged with a colon.
_TAG_BY_TYPE = {"string": "", "array<string>": "["}
_NULL_TAG = "n"

_PLAIN = r'[^"\\\x00-\x1f]'
_ESCAPE = r'\\(?:["\\/bfnrt]|u\p{XDigit}{4})'
_STRING = f'"(?:{_PLAIN}++|{_ESCAPE})*+"'
_GAP = r"[ \t\r\n]*+"
_STRINGS = f"{_GAP}(?:{_STRING}{_GAP}(?:,{_GAP}{_STRING}{_GAP})*+)?"
_NEXT_KEY = (
    rf'\G((?:[^"]++|{_STRING}(?!{_GAP}:))*+)'
    rf'"((?:{_PLAIN}|{_ESCAPE}){{0,64}}+)(?:{_PLAIN}|{_ESCAPE})*+"'
    rf'(?={_GAP}(?::{_GAP}(?:"|(n)|(\[){_STRINGS}\])|(:)))'
)
# "key": value becomes "key?": "tag", "key!tag": value. Overlong keys are unused, so are truncated.
_TAGGED_KEY = '$1"$2?":"$3$4$5","$2!$3$4$5"'


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(payload.cast("string"))


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one standard JSON value of any type.

    Only a single JSON value parses both as an object member's value and as an array element.
    """
    is_valid_value, is_valid_element = (
        _parse_single_object(concat(lit(prefix), text, lit(suffix)), []).isNotNull()
        for prefix, suffix in (('{"":', "}"), ('{"":[', "]}"))
    )
    return is_valid_value & is_valid_element


def extract_object_fields(text: Column, types: Mapping[str, str]) -> Column:
    """Extract top-level fields, or return null if the text is not exactly one JSON object.

    ``types`` maps keys to ``string`` or ``array<string>``. The result has one struct per key, based
    on its last occurrence. ``value`` is null unless it has exactly the expected type and contains
    no nulls. ``absent`` is true if the key is missing or its JSON value is null.
    """
    tagged_keys = {key: f"{key}!{_TAG_BY_TYPE[dtype]}" for key, dtype in types.items()}

    def extract_field(parsed: Column, key: str) -> Column:
        tag = coalesce(parsed[f"{key}?"], lit(_NULL_TAG))
        value = when(tag == _TAG_BY_TYPE[types[key]], parsed[tagged_keys[key]])
        return struct(value.alias("value"), (tag == _NULL_TAG).alias("absent")).alias(
            key
        )

    fields = [
        f"`{key}?`: string, `{tagged_keys[key]}`: {dtype}"
        for key, dtype in types.items()
    ]
    return let(
        _parse_single_object(text, fields),
        lambda parsed: when(
            parsed.isNotNull(), struct(*(extract_field(parsed, key) for key in types))
        ),
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def _parse_single_object(text: Column, fields: list[str]) -> Column:
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"seal":"'), sentinel, lit('"}]'))
    tagged = regexp_replace(wrapped, _NEXT_KEY, _TAGGED_KEY)
    schema = f"array<struct<{', '.join([*fields, '`seal!`: string'])}>>"

    def unwrap_if_valid(parsed: Column) -> Column:
        return when(
            (size(parsed) == 2) & (get(parsed, 1)["seal!"] == sentinel), get(parsed, 0)
        )

    return let(from_json(tagged, schema, _STRICT_JSON_OPTIONS), unwrap_if_valid)
