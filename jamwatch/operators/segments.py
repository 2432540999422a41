"""Segment readings -> 10-second window statistics -> look-back -> congestion levels.

The core of the segment job.  Window statistics keep exact integer sums (in
units) next to the double outputs so that the grading rules compare
exactly; see :mod:`jamwatch.functions.numeric`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jamwatch.config import DEFAULT_RULES, DEFAULT_WINDOWS, CongestionRules, WindowSpec
from jamwatch.functions.numeric import (
    PARTS, UNITS, exact_sum, gathered_parts, is_finite, is_negative, odd, unit_ratio_double,
)
from jamwatch.functions.timefmt import floor_to

SEVERE = "severe"
RISKY = "risky"
NORMAL = "normal"


def valid_reading() -> Column:
    """Required fields present and q, v, k finite."""
    ok = F.col("segmentId").isNotNull() & F.col("grade").isNotNull() & F.col("timestamp").isNotNull()
    for name in ("q", "v", "k"):
        ok = ok & is_finite(F.col(name))
    return ok


def drop_malformed_readings(readings: DataFrame) -> DataFrame:
    """Keep readings whose required fields are present and finite; columns unchanged.

    Negative speeds, odd grade text, unknown segments and repeated rows stay.
    """
    return readings.filter(valid_reading())


def vehicles_per_second(readings: DataFrame, rules: CongestionRules = DEFAULT_RULES) -> DataFrame:
    """Each valid reading's hourly flow as the vehicles it stands for (one reading = one second)."""
    return drop_malformed_readings(readings).select(
        "seq", "segmentId", "timestamp", (F.col("q") / F.lit(float(rules.seconds_per_hour))).alias("vehicles")
    )


def window_stat_aggs() -> list[Column]:
    """Aggregates of one (segment, window) group in one step, for streams: count, exact
    and double sums of speed and flow, and the earliest reading's grade.  The state
    holds a part for each reading that units do not fit."""
    return [
        F.count(F.lit(1)).alias("readings"),
        exact_sum(F.col("v")).alias("speedSum"),
        exact_sum(F.col("q")).alias("flowSum"),
        gathered_parts(odd(F.col("v"))).alias("speedParts"),
        gathered_parts(odd(F.col("q"))).alias("flowParts"),
        F.sum("v").alias("speedSumD"),
        F.sum("q").alias("flowSumD"),
        F.min(F.struct("timestamp", "grade")).alias("_first"),
    ]


def _grade_level_aggs() -> list[Column]:
    """First level: per (segment, window, grade), apart for each odd value, with
    fixed-width buffers only, so the aggregation is hash-based and partial on the map side."""
    return [
        F.count(F.lit(1)).alias("readings"),
        exact_sum(F.col("v")).alias("speedSum"),
        exact_sum(F.col("q")).alias("flowSum"),
        F.sum("v").alias("speedSumD"),
        F.sum("q").alias("flowSumD"),
        F.min("timestamp").alias("firstTs"),
    ]


def _window_level_aggs() -> list[Column]:
    """Second level: combine the rows of a window (a handful at most)."""
    return [
        F.sum("readings").alias("readings"),
        F.sum("speedSum").alias("speedSum"),
        F.sum("flowSum").alias("flowSum"),
        gathered_parts(F.col("oddSpeed"), F.col("readings")).alias("speedParts"),
        gathered_parts(F.col("oddFlow"), F.col("readings")).alias("flowParts"),
        F.sum("speedSumD").alias("speedSumD"),
        F.sum("flowSumD").alias("flowSumD"),
        F.min(F.struct(F.col("firstTs").alias("timestamp"), "grade")).alias("_first"),
    ]


def finish_window_stats(
    agg: DataFrame, windows: WindowSpec, rules: CongestionRules, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Window bounds, grade, mean speed and vehicle total from :func:`window_stat_aggs`.

    ``extra`` names columns of ``agg`` carried in front (the streaming form
    keeps its ``window`` struct).
    """
    return agg.select(
        *extra,
        "segmentId",
        "windowStart",
        F.try_add("windowStart", F.lit(windows.window_ms)).alias("windowEnd"),
        F.col("_first.grade").alias("grade"),
        F.when(F.size("speedParts") > 0, F.col("speedSumD") / F.col("readings"))
        .otherwise(unit_ratio_double(F.col("speedSum"), F.col("readings")))
        .alias("avgSpeed"),
        F.when(F.size("flowParts") > 0, F.col("flowSumD") / F.lit(float(rules.seconds_per_hour)))
        .otherwise(unit_ratio_double(F.col("flowSum"), F.lit(rules.seconds_per_hour)))
        .alias("totalVehicles"),
        "readings",
        "speedSum",
        "flowSum",
        "speedParts",
        "flowParts",
    )


def window_stats_exact(
    readings: DataFrame,
    windows: WindowSpec = DEFAULT_WINDOWS,
    rules: CongestionRules = DEFAULT_RULES,
    in_pieces: bool = False,
) -> DataFrame:
    """Per segment and tumbling window: mean speed, vehicle total, grade, reading count.

    Keeps the exact sums (``speedSum``, ``flowSum`` and their parts) that the
    grading rules need.  Every valid reading counts, copies included.

    Two levels keep the heavy part hash-based: readings are first aggregated
    per (segment, window, grade) with fixed-width buffers -- partial on the map
    side, so a hot segment is combined before it moves -- and the few rows per
    window are then combined, which is where the earliest grade is picked.
    With ``in_pieces`` the second level runs after a shuffle by segment and
    ``piece`` of time, the partitioning the look-back needs anyway, so no extra
    shuffle is added.  Windows at the end of a piece then also come with the next one.
    """
    valid = readings.filter(valid_reading()).withColumn(
        "windowStart", floor_to(F.col("timestamp"), windows.window_ms)
    )
    apart = [odd(F.col("v")).alias("oddSpeed"), odd(F.col("q")).alias("oddFlow")]
    per_grade = valid.groupBy("segmentId", "windowStart", "grade", *apart).agg(*_grade_level_aggs())
    if not in_pieces:
        return finish_window_stats(
            per_grade.groupBy("segmentId", "windowStart").agg(*_window_level_aggs()), windows, rules)
    last_use = F.try_add("windowStart", F.lit(windows.window_ms + windows.max_gap_ms))
    own, later = piece_of(F.col("windowStart"), windows), piece_of(last_use, windows)
    pieces = F.explode(F.array_distinct(F.array(own, F.coalesce(later, own))))
    agg = (
        per_grade.withColumn("piece", pieces).repartition("segmentId", "piece")
        .groupBy("segmentId", "piece", "windowStart").agg(*_window_level_aggs())
    )
    return finish_window_stats(agg, windows, rules, extra=("piece",))


def piece_of(window_start: Column, windows: WindowSpec) -> Column:
    """Start of the piece of time that a window belongs to."""
    return floor_to(window_start, windows.piece_ms)


def segment_window_stats(
    readings: DataFrame, windows: WindowSpec = DEFAULT_WINDOWS, rules: CongestionRules = DEFAULT_RULES
) -> DataFrame:
    """Public form of :func:`window_stats_exact`: the documented columns only."""
    return window_stats_exact(readings, windows, rules).select(
        "segmentId", "windowStart", "windowEnd", "grade", "avgSpeed", "totalVehicles", "readings"
    )


_PREV_FIELDS = ("windowEnd", "avgSpeed", "speedSum", "speedParts", "readings")


def with_previous_window(
    readings: DataFrame, windows: WindowSpec = DEFAULT_WINDOWS, rules: CongestionRules = DEFAULT_RULES
) -> DataFrame:
    """Window statistics with the segment's previous non-empty window, if it is recent.

    A previous window counts when it ended at most ``max_gap_ms`` before this one
    starts; ``prevSpeed`` is its unrounded mean speed.  Normal windows count as
    earlier windows, so this runs before any warning filter.

    A segment's history is looked at in pieces of time, each in a task of its
    own.  The few windows that matter across a border are in both pieces, so
    nothing has to be carried from one to the next.
    """
    stats = window_stats_exact(readings, windows, rules, in_pieces=True)
    w = Window.partitionBy("segmentId", "piece").orderBy("windowStart")
    prev = F.lag(F.struct(*[F.col(c).alias(c) for c in _PREV_FIELDS])).over(w)
    out = stats.withColumn("_prev", prev).where(F.col("piece").eqNullSafe(piece_of(F.col("windowStart"), windows)))
    recent = F.try_subtract("windowStart", "_prev.windowEnd") <= F.lit(windows.max_gap_ms)
    return out.select(
        *[c for c in stats.columns],
        F.col("_prev.windowEnd").alias("prevWindowEnd"),
        F.when(recent, F.col("_prev.avgSpeed")).alias("prevSpeed"),
        F.when(recent, F.col("_prev.speedSum")).alias("prevSpeedSum"),
        F.when(recent, F.col("_prev.speedParts")).alias("prevSpeedParts"),
        F.when(recent, F.col("_prev.readings")).alias("prevReadings"),
    )


def earlier_pieces(readings: DataFrame, windows: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """For each segment and piece of time with readings, the end of the segment's last window before it."""
    start = floor_to(F.col("timestamp"), windows.window_ms)
    last = (
        readings.filter(valid_reading()).select("segmentId", start.alias("windowStart"))
        .groupBy("segmentId", piece_of(F.col("windowStart"), windows).alias("piece"))
        .agg(F.max("windowStart").alias("last"))
    )
    before = F.lag("last").over(Window.partitionBy("segmentId").orderBy("piece"))
    return last.select("segmentId", "piece", F.try_add(before, F.lit(windows.window_ms)).alias("earlierEnd"))


def previous_window_speed(
    readings: DataFrame, windows: WindowSpec = DEFAULT_WINDOWS, rules: CongestionRules = DEFAULT_RULES
) -> DataFrame:
    """Each segment window with its previous window's end, however far back, and (if recent) mean speed."""
    stats = with_previous_window(readings, windows, rules)
    return stats.join(earlier_pieces(readings, windows), ["segmentId", "piece"], "left").select(
        "segmentId", "windowStart", "avgSpeed", F.coalesce("prevWindowEnd", "earlierEnd").alias("prevWindowEnd"), "prevSpeed"
    )


# --- grading ---------------------------------------------------------------


# "mean < t" is "sum - t * n < 0", on the exact sum in units and parts.


def with_comparisons(stats: DataFrame, rules: CongestionRules = DEFAULT_RULES) -> DataFrame:
    """Window stats, with the previous window attached, and the outcome of every comparison the rules make in ``is``.

    Each is whether a difference of exact sums is negative: units, and parts of
    this and of the previous window with the factors they count by.
    """
    one = f"{UNITS}BD"

    def speed_below(value: str) -> tuple[str, ...]:
        return f"speedSum - {value}BD * {one} * readings", "1", "0"

    def speed_above(value: str) -> tuple[str, ...]:
        return f"{value}BD * {one} * readings - speedSum", "-1", "0"

    def vehicles_above(value: str) -> tuple[str, ...]:
        return f"{value}BD * {one} * {rules.seconds_per_hour} - flowSum", "-1", "0", "flowParts"

    # speed < ratio * prev  <=>  S * PN * den - PS * N * num < 0   (all counts positive)
    ratio = rules.ratio()
    own, before = f"prevReadings * {ratio.denominator}", f"readings * {ratio.numerator}"
    total = "CAST({} AS DECIMAL(38,0)) * {}".format
    differences = {
        "severeSpeed": speed_below(rules.severe_speed), "severeVehicles": vehicles_above(rules.severe_vehicles),
        "denseSpeed": speed_below(rules.dense_speed), "denseVehicles": vehicles_above(rules.dense_vehicles),
        "riskySpeed": speed_below(rules.risky_speed), "riskyVehicles": vehicles_above(rules.risky_vehicles),
        "previousFast": (f"{rules.drop_prev_min}BD * {one} * prevReadings - prevSpeedSum", "0", "-1"),
        "dropped": (f"{total('speedSum', own)} - {total('prevSpeedSum', before)}", own, f"-({before})"),
        "droppedSpeed": speed_above(rules.drop_speed_min), "droppedVehicles": vehicles_above(rules.drop_vehicles),
    }

    def row(units: str, factor: str, previous: str, parts: str = "speedParts") -> str:
        other = f"CAST(array() AS {PARTS})" if previous == "0" else f"coalesce(prevSpeedParts, CAST(array() AS {PARTS}))"
        return (f"named_struct('units', CAST({units} AS DECIMAL(38,0)), 'parts', {parts}, 'factor', CAST({factor} AS BIGINT), "
                f"'other', {other}, 'otherFactor', CAST({previous} AS BIGINT))")

    def scaled(parts: str, factor: str) -> str:
        return f"transform({parts}, x -> named_struct('band', x.band, 'part', CAST(x.part * {factor} AS DECIMAL(38,0))))"

    every = f"concat({scaled('d.parts', 'd.factor')}, {scaled('d.other', 'd.otherFactor')})"
    negative = f"IF(size(d.parts) + size(d.other) = 0, d.units < 0, {is_negative('d.units', every)})"
    rows = ", ".join(row(*difference) for difference in differences.values())
    named = ", ".join(f"'{name}', coalesce(_outcomes[{i}], false)" for i, name in enumerate(differences))
    return stats.selectExpr("*", f"transform(array({rows}), d -> {negative}) AS _outcomes").selectExpr(
        *stats.columns, f"named_struct({named}) AS is")


def rule_columns() -> dict[str, Column]:
    """Boolean columns for R1-R4 after :func:`with_comparisons`."""
    return {
        "r1": F.col("is.severeSpeed") & F.col("is.severeVehicles"),
        "r2": F.col("is.denseSpeed") & F.col("is.denseVehicles"),
        "r3": F.col("is.riskySpeed") & F.col("is.riskyVehicles"),
        "r4": F.col("prevSpeed").isNotNull() & F.col("is.previousFast") & F.col("is.dropped")
        & F.col("is.droppedSpeed") & F.col("is.droppedVehicles"),
    }


def with_levels(stats: DataFrame, rules: CongestionRules = DEFAULT_RULES) -> DataFrame:
    """Window stats with their level: the first matching rule wins, R1/R2 severe, R3/R4 risky, else normal."""
    r = rule_columns()
    level = F.when(r["r1"] | r["r2"], F.lit(SEVERE)).when(r["r3"] | r["r4"], F.lit(RISKY)).otherwise(F.lit(NORMAL))
    return with_comparisons(stats, rules).withColumn("level", level).drop("is")


def graded_windows(
    readings: DataFrame, windows: WindowSpec = DEFAULT_WINDOWS, rules: CongestionRules = DEFAULT_RULES
) -> DataFrame:
    """Every segment window with exact parts, previous window and level."""
    return with_levels(with_previous_window(readings, windows, rules), rules)


def congestion_levels(
    readings: DataFrame, windows: WindowSpec = DEFAULT_WINDOWS, rules: CongestionRules = DEFAULT_RULES
) -> DataFrame:
    """Every segment window, normal ones included, graded by the four ordered rules."""
    return graded_windows(readings, windows, rules).select(
        "segmentId", "windowStart", "avgSpeed", "totalVehicles", "prevSpeed", "level"
    )


WARNING_COLUMNS = ("segmentId", "windowStart", "windowEnd", "grade", "avgSpeed", "totalVehicles", "prevSpeed", "level")


def warnings_from_graded(graded: DataFrame) -> DataFrame:
    """Keep the non-normal windows (after the look-back, so normal windows still feed it)."""
    return graded.filter(F.col("level") != F.lit(NORMAL)).select(*WARNING_COLUMNS)


def segment_warnings(
    readings: DataFrame, windows: WindowSpec = DEFAULT_WINDOWS, rules: CongestionRules = DEFAULT_RULES
) -> DataFrame:
    """Congestion warnings: graded segment windows whose level is not normal."""
    return warnings_from_graded(graded_windows(readings, windows, rules))


def speed_drop_warnings(
    readings: DataFrame, windows: WindowSpec = DEFAULT_WINDOWS, rules: CongestionRules = DEFAULT_RULES
) -> DataFrame:
    """Windows flagged only by the sudden-slowdown rule (R4), with the drop in percent."""
    graded = with_previous_window(readings, windows, rules)
    r = rule_columns()
    return with_comparisons(graded, rules).filter(~r["r1"] & ~r["r2"] & ~r["r3"] & r["r4"]).select(
        "segmentId",
        "windowStart",
        "avgSpeed",
        "prevSpeed",
        "totalVehicles",
        (F.lit(100.0) * (F.lit(1.0) - F.col("avgSpeed") / F.col("prevSpeed"))).alias("dropPct"),
    )
