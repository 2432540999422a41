"""Plain-Python statement of which raw messages are valid readings.

A test oracle only: it walks messages one by one with the standard ``json``
module, which is what the Spark decoders must agree with.
"""

from __future__ import annotations

import json
import math

_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1


def _first_object(value):
    if value is None:
        return None
    try:
        obj, _ = json.JSONDecoder().raw_decode(value.lstrip(" \t\r\n"))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _is_int(x):
    return isinstance(x, int) and not isinstance(x, bool) and _LONG_MIN <= x <= _LONG_MAX


def _is_finite_number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool) and math.isfinite(float(x))


def segment_reading(value):
    obj = _first_object(value)
    if obj is None:
        return None
    keys = ("segmentId", "grade", "q", "v", "k", "timestamp")
    if any(k not in obj for k in keys):
        return None
    if not (_is_int(obj["segmentId"]) and _is_int(obj["timestamp"]) and isinstance(obj["grade"], str)):
        return None
    if not all(_is_finite_number(obj[k]) for k in ("q", "v", "k")):
        return None
    return (obj["segmentId"], obj["grade"], float(obj["q"]), float(obj["v"]), float(obj["k"]), obj["timestamp"])


def intersection_reading(value):
    obj = _first_object(value)
    if obj is None:
        return None
    keys = ("intersectionId", "avgSpeed", "vehicleCount", "timestamp")
    if any(k not in obj for k in keys):
        return None
    if not (_is_int(obj["intersectionId"]) and _is_int(obj["vehicleCount"]) and _is_int(obj["timestamp"])):
        return None
    if not _is_finite_number(obj["avgSpeed"]):
        return None
    return (obj["intersectionId"], float(obj["avgSpeed"]), obj["vehicleCount"], obj["timestamp"])


def kind(value):
    if segment_reading(value) is not None:
        return "segment"
    if intersection_reading(value) is not None:
        return "intersection"
    return "malformed"
