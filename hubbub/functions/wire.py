"""The wire format: one UTF-8 JSON object per message, with the keys timestamp, channel, author and content."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    to_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from hubbub.functions.clock import format_utc

# The timestamp is declared as a string because Spark's timestamp parser accepts many other formats.
WIRE_SCHEMA = StructType(
    [
        StructField(key, StringType())
        for key in ("timestamp", "channel", "author", "content")
    ]
)

# A random key, so that no payload can spoof the envelope. It never appears in the output.
_SENTINEL = f"seal{secrets.token_hex(6)}"
_ENVELOPE_SCHEMA = StructType(
    [
        StructField(
            _SENTINEL,
            ArrayType(StructType([*WIRE_SCHEMA, StructField(_SENTINEL, StringType())])),
        ),
        StructField("fault", StringType()),
    ]
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# The JSON parser would reformat numbers, so they are passed to it as sentinel-delimited strings. The second pattern
# matches everything up to the next numeric value, skipping strings, and then the number itself.
_NON_STRING_VALUE_PATTERN = r'"\s*+:\s*+[-\d\[{]'
_NEXT_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)


def to_payload() -> Column:
    """Serialize the ts, channel, author and content columns to JSON, including null fields."""
    message = struct(
        format_utc("ts").alias("timestamp"), "channel", "author", "content"
    )
    return to_json(message, {"ignoreNullFields": "false"})


def parse_with_envelope(payload: Column) -> Column:
    """Parse the payload inside an envelope array that contains the payload followed by a sentinel.

    Spark's JSON parser stops after the first value and ignores trailing content. Finding the sentinel directly
    after the payload verifies, in a single parse, that the payload was exactly one complete JSON value.
    """
    json_text = try_validate_utf8(payload.cast("string"))
    with_quoted_numbers = regexp_replace(
        json_text, _NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL}$2{_SENTINEL}"'
    )
    json_text = when(
        json_text.rlike(_NON_STRING_VALUE_PATTERN), with_quoted_numbers
    ).otherwise(json_text)
    envelope = concat(
        lit(f'{{"{_SENTINEL}":['), json_text, lit(f',{{"{_SENTINEL}":"."}}]}}')
    )
    return from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)


def unwrap_envelope(parsed: Column) -> Column:
    """Return the message from a `parse_with_envelope` result, or null unless the payload was exactly one valid object.

    The parser can recover from a malformed string by setting that field to null, and then reports the error only in
    the corrupt record column (``fault``).
    """
    message = get(parsed[_SENTINEL], 0)
    sentinel = get(parsed[_SENTINEL], 1)[_SENTINEL]
    return when(sentinel.isNotNull() & parsed["fault"].isNull(), message)


def field_text(field: Column) -> Column:
    """Strip sentinels from a field of an `unwrap_envelope` result, restoring numbers to their original payload text."""
    return when(
        field.contains(_SENTINEL),
        regexp_replace(field, f'"?{_SENTINEL}([^s]+){_SENTINEL}"?', "$1"),
    ).otherwise(field)
