"""Reports over readings, graded windows and warnings.

Look-backs that follow one key through time (sensor gaps, arrival-order
watermarks) are split into bounded pieces -- time buckets per key, or arrival
ranges -- and stitched with a small prefix table, so a hot segment never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jamwatch.config import DEFAULT_WINDOWS, WindowSpec
from jamwatch.functions.numeric import is_finite, unit_ratio_double
from jamwatch.functions.timefmt import MS_PER_HOUR, floor_to, utc_date_of_ms, utc_hour_of_ms
from jamwatch.operators import intersections as ix
from jamwatch.operators.joins import sized_broadcast
from jamwatch.operators.segments import NORMAL, RISKY, SEVERE, congestion_levels, valid_reading
from jamwatch.session import new_run_folder
from jamwatch.sources.sinks import write_table

# --- graded segment windows -------------------------------------------------------


def congestion_episodes(warnings: DataFrame) -> DataFrame:
    """Back-to-back warning windows of a segment merged into episodes (gaps and islands)."""
    w = Window.partitionBy("segmentId").orderBy("windowStart")
    starts = warnings.withColumn(
        "_new", F.coalesce(F.lag("windowEnd").over(w) != F.col("windowStart"), F.lit(True)).cast("int")
    ).withColumn("_episode", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy("segmentId", "_episode").agg(
        F.min("windowStart").alias("episodeStart"),
        F.max("windowEnd").alias("episodeEnd"),
        F.count(F.lit(1)).alias("windows"),
        F.count_if(F.col("level") == F.lit(SEVERE)).alias("severeWindows"),
        F.min("avgSpeed").alias("minSpeed"),
        F.max("totalVehicles").alias("maxVehicles"),
    ).drop("_episode")


def segment_daily_congestion(levels: DataFrame) -> DataFrame:
    """Per segment and UTC day: windows by level and the mean window speed."""
    return (
        levels.withColumn("day", utc_date_of_ms(F.col("windowStart")))
        .groupBy("segmentId", "day")
        .agg(
            F.count(F.lit(1)).alias("windows"),
            F.count_if(F.col("level") == F.lit(SEVERE)).alias("severeWindows"),
            F.count_if(F.col("level") == F.lit(RISKY)).alias("riskyWindows"),
            F.count_if(F.col("level") == F.lit(NORMAL)).alias("normalWindows"),
            F.avg("avgSpeed").alias("meanSpeed"),
        )
    )


def hourly_congestion_profile(levels: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Share of warning windows by catalogue grade and UTC hour of day."""
    cat = sized_broadcast(catalogue.select("segmentId", "grade"))
    return (
        levels.join(cat, "segmentId", "inner")
        .withColumn("hour", utc_hour_of_ms(F.col("windowStart")))
        .groupBy("grade", "hour")
        .agg(F.count(F.lit(1)).alias("windows"), F.count_if(F.col("level") != F.lit(NORMAL)).alias("warningWindows"))
        .withColumn("warningShare", F.col("warningWindows") / F.col("windows"))
    )


def rank_top(counts: DataFrame, key: str, by: str, n: int) -> DataFrame:
    """Top n rows by ``by`` descending, ties to the smaller key; rank 1 first.

    ``orderBy().limit()`` keeps n rows per partition before one merge; the
    ranking window then sees at most n rows.
    """
    top = counts.orderBy(F.col(by).desc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col(by).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *top.columns)


def top_congested_segments(warnings: DataFrame, n: int = 10) -> DataFrame:
    """The n segments with the most warning windows (ties to the smaller id), with severe counts."""
    counts = warnings.groupBy("segmentId").agg(
        F.count(F.lit(1)).alias("warningWindows"),
        F.count_if(F.col("level") == F.lit(SEVERE)).alias("severeWindows"),
    )
    return rank_top(counts, "segmentId", "warningWindows", n)


def congestion_level_transitions(levels: DataFrame, windows: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """Counts of level changes between a window and the segment's next, adjacent window."""
    w = Window.partitionBy("segmentId").orderBy("windowStart")
    pairs = levels.select(
        "segmentId",
        F.col("level").alias("fromLevel"),
        F.try_add("windowStart", F.lit(windows.window_ms)).alias("_end"),
        F.lead(F.struct("windowStart", "level")).over(w).alias("_next"),
    ).filter(F.col("_next.windowStart") == F.col("_end"))
    return pairs.groupBy("fromLevel", F.col("_next.level").alias("toLevel")).agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("segmentId").alias("segments")
    )


def approx_warned_segments_per_hour(warnings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per hour of windowStart: an HyperLogLog++ estimate of distinct warned segments."""
    return (
        warnings.withColumn("hourStart", floor_to(F.col("windowStart"), MS_PER_HOUR))
        .groupBy("hourStart")
        .agg(F.approx_count_distinct("segmentId", rsd).alias("segments"), F.count(F.lit(1)).alias("warnings"))
    )


# --- readings --------------------------------------------------------------------


def approx_segment_speed_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per segment: exact reading count and approximate p50 / p85 speed (mergeable sketch)."""
    q = F.percentile_approx("v", [0.5, 0.85], accuracy)
    return (
        readings.filter(valid_reading())
        .groupBy("segmentId")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select("segmentId", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p85"))
    )


def reading_quality_report(readings: DataFrame) -> DataFrame:
    """Per segment id (null ids together): row, seq, valid, missing, non-finite and negative counts."""
    required = [F.col(c) for c in ("segmentId", "grade", "q", "v", "k", "timestamp")]
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | c.isNull()
    non_finite = ~any_null & ~(is_finite(F.col("q")) & is_finite(F.col("v")) & is_finite(F.col("k")))
    return readings.groupBy("segmentId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("seq").alias("distinctSeq"),
        F.count_if(valid_reading()).alias("validRows"),
        F.count_if(any_null).alias("missingRows"),
        F.count_if(non_finite).alias("nonFiniteRows"),
        F.count_if(F.coalesce(F.col("v") < 0, F.lit(False))).alias("negativeSpeedRows"),
    )


def overreported_windows(readings: DataFrame, windows: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """Segment windows with more valid rows than seconds (extra or repeated readings)."""
    per_second_cap = windows.window_ms // 1000
    key = ["segmentId", "windowStart"]
    placed = readings.filter(valid_reading()).select(
        "segmentId", floor_to(F.col("timestamp"), windows.window_ms).alias("windowStart"), "seq", "timestamp"
    )
    # Distinct values are only counted in the few windows that have too many rows.
    busy = placed.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > per_second_cap).select(*key)
    return (
        placed.join(sized_broadcast(busy), key, "left_semi")
        .groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.countDistinct("seq").alias("distinctSeq"),
            F.countDistinct("timestamp").alias("distinctTimestamps"),
        )
    )


def feed_gaps(rows: DataFrame, key_col: str, min_gap_ms: int = 30_000) -> DataFrame:
    """Consecutive timestamps of one sensor more than ``min_gap_ms`` apart.

    ``rows`` holds valid readings with ``key_col`` and ``timestamp``.  Time is
    cut into pieces of ``min_gap_ms``; no gap fits inside one, so the first and
    last timestamp of each piece, found before the shuffle, are enough.  A gap
    too long for 64 bits is left out.
    """
    pieces = rows.groupBy(key_col, floor_to(F.col("timestamp"), min_gap_ms).alias("_piece")).agg(
        F.min("timestamp").alias("gapEnd"), F.max("timestamp").alias("_last")
    )
    previous = F.lag("_last").over(Window.partitionBy(key_col).orderBy("_piece"))
    return (
        pieces.select(key_col, previous.alias("gapStart"), "gapEnd")
        .withColumn("gapMs", F.try_subtract("gapEnd", "gapStart"))
        .filter(F.col("gapMs") > min_gap_ms)
    )


def sensor_gaps(readings: DataFrame, min_gap_ms: int = 30_000) -> DataFrame:
    """Silences of more than ``min_gap_ms`` between consecutive valid readings of a segment."""
    return feed_gaps(readings.filter(valid_reading()), "segmentId", min_gap_ms)


def intersection_sensor_gaps(readings: DataFrame, min_gap_ms: int = 30_000) -> DataFrame:
    """Silences of more than ``min_gap_ms`` between consecutive valid readings of an intersection."""
    return feed_gaps(readings.filter(ix.valid_intersection_reading()), "intersectionId", min_gap_ms)


ARRIVAL = ("receivedAt", "seq")


def arrival_ranges(rows: DataFrame, order: tuple[str, ...] = ARRIVAL) -> DataFrame:
    """``rows`` with ``_range``, the number of their range in arrival ``order``.

    There is one range per shuffle partition, cut at quantiles of these columns,
    so rows with equal arrival times, or none, are spread as well.  The result
    is stored, as Spark samples the quantiles anew whenever it computes them.
    """
    spark = rows.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id())
    return write_table(ranged, new_run_folder(spark, "arrival-ranges"))


def with_watermark(
    rows: DataFrame, windows: WindowSpec = DEFAULT_WINDOWS, order: tuple[str, ...] = ARRIVAL, highest_before: int | None = None
) -> DataFrame:
    """``rows`` with the end of their window and the watermark at their arrival.

    In arrival ``order``, a reading's watermark is the largest event time among
    earlier readings minus the watermark delay; the first has none, unless
    ``highest_before`` tells the largest event time among readings before these.  A running-maximum window runs inside each of :func:`arrival_ranges`,
    and a prefix table of one row per range adds the maximum of all earlier
    ranges.  Readings without an arrival time come first.
    """
    ranged = arrival_ranges(rows, order)
    prefix = (
        ranged.groupBy("_range")
        .agg(F.max("timestamp").alias("_rangeMax"))
        .select(
            "_range",
            F.max("_rangeMax")
            .over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
            .alias("_beforeRange"),
        )
    )
    in_range = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    seen = ranged.withColumn("_seenInRange", F.max("timestamp").over(in_range)).join(prefix, "_range", "inner")
    highest = F.greatest(F.col("_seenInRange"), F.col("_beforeRange"), F.lit(highest_before).cast("long"))
    return (
        seen.withColumn("watermark", F.try_subtract(highest, F.lit(windows.watermark_ms)))
        .withColumn("windowEnd", F.try_add(floor_to(F.col("timestamp"), windows.window_ms), F.lit(windows.window_ms)))
        .drop("_range", "_seenInRange", "_beforeRange")
    )


def is_late() -> Column:
    """Whether a reading's window had closed when it arrived, after :func:`with_watermark`."""
    return F.coalesce(F.col("windowEnd") <= F.col("watermark"), F.lit(False))


def late_readings(rows: DataFrame, key_col: str, windows: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """Readings (one per seq) that arrived after their window closed.

    ``rows`` holds valid readings with ``seq``, ``key_col``, ``timestamp`` and ``receivedAt``.
    """
    once = rows.select("seq", key_col, "timestamp", "receivedAt").dropDuplicates(["seq"])
    return with_watermark(once, windows).filter(is_late()).select(
        "seq", key_col, "timestamp", "windowEnd", "watermark",
        F.try_subtract("watermark", "timestamp").alias("lateByMs"),
    )


def warning_corrections(readings: DataFrame, windows: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """Segment windows that the live job graded otherwise than all readings would.

    The live job never sees late readings.  ``change`` is ``missed`` when only
    the full data gives a warning, ``withdrawn`` when only the live job did,
    and ``regraded`` when both did with different levels.
    """
    valid = readings.filter(valid_reading())
    live = congestion_levels(with_watermark(valid, windows).filter(~is_late()).select(readings.columns), windows)
    key = ["segmentId", "windowStart"]
    both = congestion_levels(valid, windows).select(
        *key, F.col("level").alias("fullLevel"), F.col("avgSpeed").alias("fullSpeed")
    ).join(live.select(*key, F.col("level").alias("liveLevel"), F.col("avgSpeed").alias("liveSpeed")), key, "left")
    before = F.coalesce("liveLevel", F.lit(NORMAL))
    change = F.when(before == NORMAL, "missed").when(F.col("fullLevel") == NORMAL, "withdrawn").otherwise("regraded")
    return both.filter(before != F.col("fullLevel")).select(
        *key, "liveLevel", "fullLevel", "liveSpeed", "fullSpeed", change.alias("change")
    )


def repair_sensor_clocks(readings: DataFrame) -> DataFrame:
    """Every reading with its timestamp in milliseconds and the unit its sensor's clock counts in.

    Of milliseconds, seconds, microseconds and nanoseconds, the unit is the one
    that brings the timestamp closest to the arrival time, the first of them on
    a tie.  A null timestamp has no unit; without an arrival time the timestamp
    counts as milliseconds.  Differences are decimals, so no timestamp overflows.
    """
    def floored(step: int) -> Column:
        return F.expr(f"timestamp div {step} - IF(timestamp % {step} < 0, 1, 0)")

    units = {
        "ms": F.col("timestamp"),
        "s": F.col("timestamp").cast("decimal(20,0)") * 1000,
        "us": floored(1000),
        "ns": floored(1_000_000),
    }
    nearest = F.array_min(F.array(*(
        F.struct(
            F.abs(ms.cast("decimal(30,0)") - F.unix_millis("receivedAt")).alias("distance"),
            F.lit(order).alias("order"), F.lit(unit).alias("unit"), ms.cast("decimal(30,0)").alias("ms"),
        )
        for order, (unit, ms) in enumerate(units.items())
    )))
    known = F.col("timestamp").isNotNull()
    return (
        readings.withColumn("_nearest", F.when(known, nearest))
        .withColumns({"timestamp": F.col("_nearest.ms").cast("long"), "clockUnit": F.col("_nearest.unit")})
        .drop("_nearest")
    )


def late_segment_readings(readings: DataFrame, windows: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """Valid segment readings that arrived after their 10-second window had closed."""
    return late_readings(readings.filter(valid_reading()), "segmentId", windows)


def late_intersection_readings(readings: DataFrame, windows: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """Valid intersection readings that arrived after their 10-second window had closed."""
    return late_readings(readings.filter(ix.valid_intersection_reading()), "intersectionId", windows)


def segment_flow_density_profile(readings: DataFrame, catalogue: DataFrame, band: float = 10.0) -> DataFrame:
    """The speed-flow-density diagram of the network, by catalogue grade and density band.

    Valid readings of catalogued segments are binned by density ``k`` into
    bands of ``band`` vehicles/km/lane; each (grade, band) row has the
    readings, mean speed, mean flow and mean density.  It is the empirical
    curve the Greenshields model and its per-segment fit summarize.
    """
    cat = sized_broadcast(catalogue.select("segmentId", F.col("grade").alias("catalogueGrade")))
    rows = readings.filter(valid_reading()).select("segmentId", "q", "v", "k").join(cat, "segmentId", "inner")
    return (
        rows.withColumn("densityBand", (F.floor(F.col("k") / F.lit(band)) * F.lit(band)).cast("double"))
        .groupBy(F.col("catalogueGrade").alias("grade"), "densityBand")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("v").alias("meanSpeed"),
            F.avg("q").alias("meanFlow"),
            F.avg("k").alias("meanDensity"),
        )
    )


# --- de-duplication --------------------------------------------------------------

SEGMENT_PAYLOAD = ("segmentId", "grade", "q", "v", "k", "timestamp", "vFree", "kJam")
INTERSECTION_PAYLOAD = ("intersectionId", "avgSpeed", "vehicleCount", "timestamp")


def keep_first_arrival(rows: DataFrame, payload: tuple[str, ...]) -> DataFrame:
    """One row per payload (nulls equal, NaN equal): the row with the smallest seq.

    ``min(seq)`` and ``min_by(column, seq)`` for the remaining columns are
    combinable on the map side, so landing copies collapse before the shuffle;
    with fixed-width columns (arrival time) the aggregation stays hash-based.
    """
    others = [c for c in rows.columns if c not in payload and c != "seq"]
    aggs = [F.min("seq").alias("seq")] + [F.min_by(c, "seq").alias(c) for c in others]
    return rows.groupBy(*payload).agg(*aggs).select(*rows.columns)


def dedupe_segment_readings(readings: DataFrame) -> DataFrame:
    """Segment readings without landing copies and producer retries, first arrival kept."""
    return keep_first_arrival(readings, SEGMENT_PAYLOAD)


def dedupe_intersection_readings(readings: DataFrame) -> DataFrame:
    """Intersection readings without landing copies and retries, first arrival kept."""
    return keep_first_arrival(readings, INTERSECTION_PAYLOAD)


# --- intersections -------------------------------------------------------------


def intersection_daily_summary(readings: DataFrame, windows: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """Per intersection and UTC day: readings, windows, warning windows, mean speed.

    Built from the window statistics, so raw rows are read once.
    """
    stats = ix.window_stats_exact(readings, windows).withColumn("_warns", ix.warns())
    return (
        stats.withColumn("day", utc_date_of_ms(F.col("windowStart")))
        .groupBy("intersectionId", "day")
        .agg(
            F.sum("readings").alias("readings"),
            F.count(F.lit(1)).alias("windows"),
            F.count_if("_warns").alias("warningWindows"),
            F.try_sum("speedSum").alias("_s"),
            F.sum("speedSumD").alias("_sd"),
            F.max(F.size("speedParts")).alias("_parts"),
        )
        .select(
            "intersectionId",
            "day",
            "readings",
            "windows",
            "warningWindows",
            F.when((F.col("_parts") > 0) | F.col("_s").isNull(), F.col("_sd") / F.col("readings"))
            .otherwise(unit_ratio_double(F.col("_s"), F.col("readings")))
            .alias("meanSpeed"),
        )
    )


def top_warning_intersections(warnings: DataFrame, n: int = 10) -> DataFrame:
    """The n intersections with the most warning windows, with their lowest window speed."""
    counts = warnings.groupBy("intersectionId").agg(
        F.count(F.lit(1)).alias("warningWindows"), F.min("avgSpeed").alias("minSpeed")
    )
    return rank_top(counts, "intersectionId", "warningWindows", n).select(
        "rank", "intersectionId", "warningWindows", "minSpeed"
    )
