"""Raw topic decoding and wire-message encoding.

Decoding parses each message once (see :mod:`jamwatch.functions.wire`) and
derives both reading kinds from the same parse, so classification, the typed
tables and the quarantine always agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamwatch.config import INTERSECTION_WARNING_LABEL
from jamwatch.functions import wire
from jamwatch.functions.numeric import is_finite, round_half_up

SEGMENT = "segment"
INTERSECTION = "intersection"
MALFORMED = "malformed"

def _kind_of_parsed(p: Column) -> Column:
    return (
        F.when(wire.is_segment_reading(p), F.lit(SEGMENT))
        .when(wire.is_intersection_reading(p), F.lit(INTERSECTION))
        .otherwise(F.lit(MALFORMED))
    )


def kind_column(value_col: str = "value") -> Column:
    """'segment', 'intersection' or 'malformed' for a raw message.

    The parse sits in a one-element array and the tests run in a lambda over
    it, so each message is parsed once wherever the optimizer moves the column.
    """
    parsed = F.array(wire.parse_reading(F.col(value_col)))
    return F.get(F.transform(parsed, _kind_of_parsed), 0)


def classify_raw_messages(raw: DataFrame) -> DataFrame:
    """Every raw message with its kind; keeps all original columns."""
    return raw.withColumn("kind", kind_column())


def _valid_parses(raw: DataFrame, keep: tuple[str, ...], is_valid) -> DataFrame:
    """Parsed messages that pass ``is_valid``, one parse per message.

    The parse goes into a one-element array that is filtered and inlined, so
    the validity test reads the parsed struct once instead of the optimizer
    repeating the parse inside a pushed-down filter.
    """
    parsed = F.array(wire.parse_reading(F.col("value")))
    return raw.select(*keep, F.inline(F.filter(parsed, is_valid)))


def decode_segment_readings(raw: DataFrame, keep: tuple[str, ...] = ("msgOffset",)) -> DataFrame:
    """Typed segment readings from raw messages; every other message is dropped.

    ``keep`` names raw columns carried along (offset, broker time, ...).
    """
    rows = _valid_parses(raw, keep, wire.is_segment_reading)
    fields = wire.segment_fields(F.struct(*[F.col(c) for c in wire.READING_FIELDS]))
    return rows.select(*keep, *[fields[name].alias(name) for name in wire.SEGMENT_KEYS])


def decode_intersection_readings(raw: DataFrame, keep: tuple[str, ...] = ("msgOffset",)) -> DataFrame:
    """Typed intersection readings from raw messages; every other message is dropped."""
    rows = _valid_parses(raw, keep, wire.is_intersection_reading)
    return rows.select(*keep, *wire.INTERSECTION_KEYS)


def malformed_messages(raw: DataFrame) -> DataFrame:
    """Messages that are neither valid reading kind, with their raw columns unchanged."""
    cols = raw.columns
    return classify_raw_messages(raw).filter(F.col("kind") == F.lit(MALFORMED)).select(*cols)


# --- encoding ----------------------------------------------------------------


def _valid_landed_segment() -> Column:
    ok = F.col("segmentId").isNotNull() & F.col("grade").isNotNull() & F.col("timestamp").isNotNull()
    for name in ("q", "v", "k"):
        ok = ok & is_finite(F.col(name))
    return ok


def publish_segment_readings(readings: DataFrame) -> DataFrame:
    """Wire JSON for each valid landed segment reading (copies repeat).

    ``vFree`` and ``kJam`` are included when present; null fields are omitted.
    """
    body = F.struct("segmentId", "grade", "vFree", "q", "v", "k", "timestamp", "kJam")
    return readings.filter(_valid_landed_segment()).select("seq", F.to_json(body).alias("value"))


def publish_intersection_readings(readings: DataFrame) -> DataFrame:
    """Wire JSON for each valid landed intersection reading (copies repeat)."""
    ok = (
        F.col("intersectionId").isNotNull()
        & F.col("vehicleCount").isNotNull()
        & F.col("timestamp").isNotNull()
        & is_finite(F.col("avgSpeed"))
    )
    body = F.struct("intersectionId", "avgSpeed", "vehicleCount", "timestamp")
    return readings.filter(ok).select("seq", F.to_json(body).alias("value"))


def emission_time() -> Column:
    """Emission time as zoneless ISO text in the session time zone."""
    return F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def segment_warning_messages(warnings: DataFrame) -> DataFrame:
    """JSON warning message per segment warning: measures rounded to 2 places, emission time."""
    body = F.struct(
        "segmentId",
        "grade",
        round_half_up(F.col("avgSpeed")).alias("avgSpeed"),
        round_half_up(F.col("totalVehicles")).alias("totalVehicles"),
        "windowStart",
        "windowEnd",
        "level",
        emission_time().alias("timestamp"),
    )
    return warnings.select("segmentId", "windowStart", F.to_json(body).alias("value"))


def intersection_warning_messages(warnings: DataFrame) -> DataFrame:
    """JSON message per intersection warning: rounded speed, fixed label, emission time."""
    body = F.struct(
        "intersectionId",
        round_half_up(F.col("avgSpeed")).alias("avgSpeed"),
        "vehicleCount",
        "windowStart",
        "windowEnd",
        F.lit(INTERSECTION_WARNING_LABEL).alias("warning"),
        emission_time().alias("timestamp"),
    )
    return warnings.select("intersectionId", "windowStart", F.to_json(body).alias("value"))
