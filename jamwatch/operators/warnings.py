"""Warning topic -> validated warnings -> history rows, feed and trend.

Validation mirrors the history consumer: a message is kept when, trimmed, it
parses as a JSON object holding all seven required keys; null values pass and
values of the wrong JSON type read as null.  The feed and trend read from the
validated warnings, not from the history rows, so a warning the table refuses
still shows on the dashboard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jamwatch.config import HISTORY_DECIMAL, HISTORY_TEXT_MAX
from jamwatch.functions import wire
from jamwatch.functions.timefmt import MS_PER_MINUTE, floor_to, ts_to_ms, utc_clock_of_ms

VALID_COLUMNS = (
    "segmentId", "grade", "avgSpeed", "totalVehicles", "windowStart", "windowEnd", "level", "timestamp"
)
HISTORY_COLUMNS = (
    "msgOffset", "segment_id", "grade", "avg_speed", "total_vehicles", "window_start", "window_end", "level"
)
IDENTITY = ("segment_id", "window_start", "window_end")


def validate_warnings(messages: DataFrame, keep: tuple[str, ...] = ("msgOffset", "brokerTime")) -> DataFrame:
    """Valid warnings with typed fields; redelivered copies stay separate messages."""
    parsed = messages.select(
        *keep, wire.parse_warning(F.col("value")).alias("_w"), wire.warning_keys(F.col("value")).alias("_keys")
    )
    fields = wire.warning_fields(F.col("_w"))
    return parsed.filter(wire.is_valid_warning(F.col("_keys"))).select(
        *keep, *[fields[name].alias(name) for name in VALID_COLUMNS]
    )


def _history_candidates(valid: DataFrame) -> DataFrame:
    return valid.select(
        "msgOffset",
        F.col("segmentId").alias("segment_id"),
        "grade",
        F.col("avgSpeed").try_cast(HISTORY_DECIMAL).alias("avg_speed"),
        F.col("totalVehicles").try_cast(HISTORY_DECIMAL).alias("total_vehicles"),
        F.col("windowStart").alias("window_start"),
        F.col("windowEnd").alias("window_end"),
        "level",
        F.col("avgSpeed").alias("_avg_in"),
        F.col("totalVehicles").alias("_total_in"),
    )


def rejection_reason() -> Column:
    """First history constraint a candidate row breaks, or null when it fits."""
    return (
        F.when(F.col("segment_id").isNull(), F.lit("segment_id null"))
        .when(F.col("grade").isNull(), F.lit("grade null"))
        .when(F.length("grade") > HISTORY_TEXT_MAX, F.lit("grade too long"))
        .when(F.length("level") > HISTORY_TEXT_MAX, F.lit("level too long"))
        .when(F.col("_avg_in").isNotNull() & F.col("avg_speed").isNull(), F.lit("avg_speed out of range"))
        .when(F.col("_total_in").isNotNull() & F.col("total_vehicles").isNull(), F.lit("total_vehicles out of range"))
    )


def warning_history_rows(valid: DataFrame) -> DataFrame:
    """History-table rows: snake-case names, DECIMAL(10,2) measures (half away
    from zero), NOT NULL id and grade, VARCHAR(20) text.  Rows that break a
    constraint are left out (see :func:`rejected_warning_rows`)."""
    cand = _history_candidates(valid)
    return cand.filter(rejection_reason().isNull()).select(*HISTORY_COLUMNS)


def rejected_warning_rows(valid: DataFrame) -> DataFrame:
    """Valid warnings the history table refuses, with the first broken constraint."""
    cand = _history_candidates(valid).withColumn("reason", rejection_reason())
    return cand.filter(F.col("reason").isNotNull()).select("msgOffset", "reason")


def feed_columns() -> list[Column]:
    """Display columns of the dashboard feed."""
    return [
        "msgOffset",
        "segmentId",
        "grade",
        "avgSpeed",
        "totalVehicles",
        F.upper("level").alias("levelLabel"),
        F.when(F.col("level") == F.lit("severe"), F.lit("severe")).otherwise(F.lit("risky")).alias("levelClass"),
        F.when(F.col("windowStart").isNotNull(), utc_clock_of_ms(F.col("windowStart"))).alias("windowTime"),
    ]


def rank_newest(top: DataFrame, order_col: str = "msgOffset") -> DataFrame:
    """Rank an already-limited frame, 1 = newest.  Only used on at most n rows."""
    w = Window.orderBy(F.col(order_col).desc())
    return top.select(F.row_number().over(w).alias("rank"), *[c for c in top.columns])


def latest_warnings(valid: DataFrame, n: int = 20) -> DataFrame:
    """The n most recently received valid warnings, newest first, with display columns.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n merged once, so only
    n rows per partition ever leave the executors.
    """
    top = valid.select(*feed_columns()).orderBy(F.col("msgOffset").desc()).limit(n)
    return rank_newest(top).select(
        F.col("rank").cast("int").alias("rank"),
        "msgOffset", "segmentId", "grade", "avgSpeed", "totalVehicles", "levelLabel", "levelClass", "windowTime",
    )


def minute_counts(valid: DataFrame) -> DataFrame:
    """Per minute of windowEnd: severe and risky counts (other levels open the minute)."""
    return (
        valid.filter(F.col("windowEnd").isNotNull())
        .withColumn("minuteStart", floor_to(F.col("windowEnd"), MS_PER_MINUTE))
        .groupBy("minuteStart")
        .agg(
            F.count_if(F.col("level") == F.lit("severe")).alias("severe"),
            F.count_if(F.col("level") == F.lit("risky")).alias("risky"),
        )
    )


def warning_trend(valid: DataFrame) -> DataFrame:
    """Severe and risky counts for every minute of window end that had a valid warning."""
    return minute_counts(valid)


def recent_warning_trend(trend: DataFrame, n: int = 10) -> DataFrame:
    """The last n minutes that had a warning, oldest first."""
    return trend.orderBy(F.col("minuteStart").desc()).limit(n).orderBy("minuteStart")


def warnings_by_grade_level(valid: DataFrame) -> DataFrame:
    """Valid warnings per grade and level as given (null is its own group), with distinct segments."""
    return valid.groupBy("grade", "level").agg(
        F.count(F.lit(1)).alias("warnings"), F.countDistinct("segmentId").alias("segments")
    )


def latest_warning_per_segment(valid: DataFrame) -> DataFrame:
    """Per segment, the valid warning with the largest msgOffset (combinable max)."""
    latest = F.max(F.struct("msgOffset", "level", "avgSpeed", "totalVehicles", "windowStart", "windowEnd"))
    return (
        valid.filter(F.col("segmentId").isNotNull())
        .groupBy("segmentId")
        .agg(latest.alias("_l"))
        .select("segmentId", "_l.*")
    )


def warning_delivery_latency(valid: DataFrame) -> DataFrame:
    """Hourly delay from window end to broker append, with an exact lower median."""
    lat = valid.filter(F.col("windowEnd").isNotNull()).select(
        F.timestamp_micros(F.floor(F.unix_micros("brokerTime") / F.lit(3_600_000_000)) * F.lit(3_600_000_000)).alias("hour"),
        (ts_to_ms(F.col("brokerTime")) - F.col("windowEnd")).alias("latencyMs"),
    )
    # Equal latencies are counted before the shuffle; the median is where the running count reaches half.
    known = F.when(F.col("latencyMs").isNotNull(), F.col("_n"))
    hour = Window.partitionBy("hour")
    running = hour.orderBy("latencyMs").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = lat.groupBy("hour", "latencyMs").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_upperHalf", F.sum(known).over(running) * 2 >= F.sum(known).over(hour)
    )
    total = F.sum(F.col("latencyMs").cast("decimal(19,0)") * F.col("_n").cast("decimal(18,0)"))
    return counted.groupBy("hour").agg(
        F.sum("_n").alias("messages"),
        F.min("latencyMs").alias("minLatencyMs"),
        F.max("latencyMs").alias("maxLatencyMs"),
        F.min(F.when(F.col("_upperHalf"), F.col("latencyMs"))).alias("medianLatencyMs"),
        (total.cast("double") / F.sum("_n")).alias("meanLatencyMs"),
    )


def redelivered_warnings(messages: DataFrame) -> DataFrame:
    """Message texts delivered more than once (exact text), with copy count and offsets."""
    return (
        messages.filter(F.regexp_like("value", F.lit(r"\S")))
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("msgOffset").alias("firstOffset"),
            F.max("msgOffset").alias("lastOffset"),
        )
        .filter(F.col("copies") >= 2)
    )


# --- stored history ------------------------------------------------------------

HISTORY_VALUE_COLUMNS = ("segment_id", "grade", "avg_speed", "total_vehicles", "window_start", "window_end", "level")


def dedupe_warning_history(history: DataFrame) -> DataFrame:
    """One row per identical stored warning (nulls equal): the first insert (smallest id)."""
    # min and min_by keep fixed-width buffers, so the aggregation is hash-based.
    return history.groupBy(*HISTORY_VALUE_COLUMNS).agg(
        F.min("id").alias("id"), F.min_by("warning_time", "id").alias("warning_time")
    ).select("id", *HISTORY_VALUE_COLUMNS, "warning_time")


def _null_safe_identity(left: DataFrame, right: DataFrame) -> Column:
    return (
        left["segment_id"].eqNullSafe(right["segment_id"])
        & left["window_start"].eqNullSafe(right["window_start"])
        & left["window_end"].eqNullSafe(right["window_end"])
    )


def unsaved_warnings(topic_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Topic history rows whose segment window (nulls equal) is not stored yet."""
    stored = history.select(*IDENTITY).dropDuplicates()
    return topic_rows.join(stored, _null_safe_identity(topic_rows, stored), "left_anti")


def merge_warning_history(history: DataFrame, topic_rows: DataFrame, first_new_id: int = 1) -> DataFrame:
    """Upsert topic rows into the history, one row per segment window (nulls equal).

    Stored rows win (smallest id); otherwise the topic row with the smallest
    offset.  Topic rows get ids ``first_new_id + msgOffset``, and a stored
    ``source`` column is kept, so a re-run on the output returns the same rows.
    One aggregation: a min over (preference, order, row) per identity.
    """
    has_source = "source" in history.columns
    hist = history.select(
        F.lit(0).alias("_pref"),
        F.col("id").alias("_order"),
        F.col("id"),
        *HISTORY_VALUE_COLUMNS,
        (F.coalesce(F.col("source"), F.lit("history")) if has_source else F.lit("history")).alias("source"),
    )
    topic = topic_rows.select(
        F.lit(1).alias("_pref"),
        F.col("msgOffset").alias("_order"),
        (F.lit(first_new_id) + F.col("msgOffset")).alias("id"),
        *HISTORY_VALUE_COLUMNS,
        F.lit("topic").alias("source"),
    )
    rest = ("id", "grade", "avg_speed", "total_vehicles", "level", "source")
    best = F.min(F.struct("_pref", "_order", *rest)).alias("_b")
    return hist.unionByName(topic).groupBy(*IDENTITY).agg(best).select(
        *IDENTITY, *[F.col(f"_b.{c}").alias(c) for c in rest]
    )


def warning_history_by_segment(history: DataFrame) -> DataFrame:
    """Stored warnings per segment and level (null level its own group)."""
    return history.groupBy("segment_id", "level").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("window_start").alias("firstWindowStart"),
        F.max("window_end").alias("lastWindowEnd"),
        (F.sum("avg_speed").cast("double") / F.count("avg_speed")).alias("meanSpeed"),
    )
