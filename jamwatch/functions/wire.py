"""Wire-format expressions: decode and validate the topics' JSON messages.

A raw message is parsed once with a typed schema covering both reading kinds.
Spark's JSON reader gives exactly the strictness the readings need: a field of
the wrong JSON type (a quoted number, a decimal where an integer belongs) reads
as null while the other fields survive, and structural damage (truncation,
single quotes, a top-level array) nulls the whole record.  Text fields are read
as VARIANT so that a number or object given as the grade is told apart from a
string.  Trailing text after the first object is accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jamwatch.config import REQUIRED_WARNING_KEYS
from jamwatch.functions.numeric import is_finite

SEGMENT_KEYS = ("segmentId", "grade", "q", "v", "k", "timestamp")
INTERSECTION_KEYS = ("intersectionId", "avgSpeed", "vehicleCount", "timestamp")

READING_SCHEMA = (
    "segmentId BIGINT, grade VARIANT, q DOUBLE, v DOUBLE, k DOUBLE, timestamp BIGINT, "
    "intersectionId BIGINT, avgSpeed DOUBLE, vehicleCount BIGINT"
)
WARNING_SCHEMA = (
    "segmentId BIGINT, grade VARIANT, avgSpeed DOUBLE, totalVehicles DOUBLE, "
    "windowStart BIGINT, windowEnd BIGINT, level VARIANT, timestamp VARIANT"
)
READING_FIELDS = ("segmentId", "grade", "q", "v", "k", "timestamp", "intersectionId", "avgSpeed", "vehicleCount")
_STRICT = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def string_value(v: Column) -> Column:
    """The text of a VARIANT holding a JSON string; null for any other JSON type."""
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))


def parse_reading(value: Column) -> Column:
    """Parse a raw message into the typed fields of both reading kinds."""
    return F.from_json(value, READING_SCHEMA, _STRICT)


def segment_fields(parsed: Column) -> dict[str, Column]:
    """Typed segment-reading fields of a parsed message (null when absent or mistyped)."""
    return {
        "segmentId": parsed["segmentId"],
        "grade": string_value(parsed["grade"]),
        "q": parsed["q"],
        "v": parsed["v"],
        "k": parsed["k"],
        "timestamp": parsed["timestamp"],
    }


def is_segment_reading(parsed: Column) -> Column:
    """Valid segment reading: six keys in exact case, integer id and timestamp,
    string grade, finite numbers, nothing null."""
    f = segment_fields(parsed)
    ok = f["segmentId"].isNotNull() & f["grade"].isNotNull() & f["timestamp"].isNotNull()
    for name in ("q", "v", "k"):
        ok = ok & is_finite(f[name])
    return F.coalesce(ok, F.lit(False))


def intersection_fields(parsed: Column) -> dict[str, Column]:
    """Typed intersection-reading fields of a parsed message (null when absent or mistyped)."""
    return {name: parsed[name] for name in INTERSECTION_KEYS}


def is_intersection_reading(parsed: Column) -> Column:
    """Valid intersection reading: integer id, count and timestamp, finite speed."""
    ok = parsed["intersectionId"].isNotNull() & parsed["vehicleCount"].isNotNull() & parsed["timestamp"].isNotNull()
    return F.coalesce(ok & is_finite(parsed["avgSpeed"]), F.lit(False))


# --- warning topic ---------------------------------------------------------


def parse_warning(value: Column) -> Column:
    """Typed warning fields of a message (surrounding blanks ignored, as the consumer strips)."""
    return F.from_json(F.trim(value), WARNING_SCHEMA, _STRICT)


def warning_keys(value: Column) -> Column:
    """Keys of the message's top-level JSON object; null when it is not a JSON object."""
    return F.json_object_keys(F.trim(value))


def is_valid_warning(keys: Column) -> Column:
    """All seven required keys present in exact case; their values may be null.

    One set intersection, so the key list is computed once per message.
    """
    required = F.array(*[F.lit(k) for k in REQUIRED_WARNING_KEYS])
    return F.coalesce(F.size(F.array_intersect(keys, required)) == F.lit(len(REQUIRED_WARNING_KEYS)), F.lit(False))


def warning_fields(parsed: Column) -> dict[str, Column]:
    """Typed warning fields; a value of the wrong JSON type reads as null.

    The optional ``timestamp`` comes back as text whatever its JSON type.
    """
    ts = parsed["timestamp"]
    return {
        "segmentId": parsed["segmentId"],
        "grade": string_value(parsed["grade"]),
        "avgSpeed": parsed["avgSpeed"],
        "totalVehicles": parsed["totalVehicles"],
        "windowStart": parsed["windowStart"],
        "windowEnd": parsed["windowEnd"],
        "level": string_value(parsed["level"]),
        "timestamp": F.when(~F.is_variant_null(ts), F.variant_get(ts, "$", "string")),
    }
