"""Grading on unrounded readings, and clocks that count in other units."""

import random
from datetime import datetime, timezone
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from jamwatch.functions import numeric
from jamwatch.operators import reports
from jamwatch.operators.segments import (
    congestion_levels, previous_window_speed, segment_warnings, segment_window_stats, speed_drop_warnings,
)

COLUMNS = "segmentId long, grade string, q double, v double, k double, timestamp long"


@pytest.mark.parametrize(("q", "v", "level"), [
    (6 * 3600.0, 19.9999999, "severe"),  # just below 20 km/h, six vehicles
    (6 * 3600.0, 20.0, "risky"),
    (18000.0000001, 15.0, "severe"),  # just over five vehicles
    (18000.0, 15.0, "normal"),
    (2e9, 15.0, "severe"),  # larger than whole micro-units are used for
])
def test_levels_use_unrounded_values(spark, q, v, level):
    row = congestion_levels(spark.createDataFrame([(1, "gradeOne", q, v, 1.0, 0)], COLUMNS)).first()
    assert (row["level"], row["avgSpeed"]) == (level, v)


# The decimals add up to 160 exactly, the doubles to a little less.
EIGHT = [25.1376157, 27.2415165, 24.4521803, 19.9171525, 22.5486133, 13.8148031, 14.2084089, 12.6797097]


def test_exact_sign_of_random_doubles(spark):
    pick = random.Random(8)
    groups = []
    for i in range(300):
        values = [pick.choice([1, -1]) * pick.random() * 10.0 ** pick.randint(-320, 300) for _ in range(3)]
        groups.append((i, values + [-v for v in values[:pick.randint(0, 3)]] + [round(pick.random(), 2), -0.5][:pick.randint(0, 2)]))
    rows = spark.createDataFrame([(i, v) for i, own in groups for v in own], "i int, v double").groupBy("i").agg(
        numeric.exact_sum(F.col("v")).alias("micro"), numeric.gathered_parts(numeric.odd(F.col("v"))).alias("parts"))
    found = {r["i"]: r["below"] for r in rows.select(
        "i", F.expr(numeric.is_negative("micro", "parts")).alias("below")).collect()}
    assert found == {i: sum(Fraction(repr(v)) for v in own) < 0 for i, own in groups}


@pytest.mark.parametrize("job", [
    congestion_levels, segment_window_stats, previous_window_speed, segment_warnings, speed_drop_warnings,
    reports.sensor_gaps, reports.late_segment_readings, reports.warning_corrections, reports.repair_sensor_clocks,
    reports.overreported_windows, lambda r: reports.congestion_level_transitions(congestion_levels(r)),
    lambda r: reports.congestion_episodes(segment_warnings(r)), lambda r: reports.segment_daily_congestion(congestion_levels(r)),
])
def test_no_clock_ends_a_job(spark, job):
    clocks = [-2**63, -2**63 + 5808, -2**63 + 20_000, -1, 0, 1_772_431_200_123, 1_772_431_260_123, 2**63 - 10_000, 2**63 - 1]
    rows = [(k, s, "gradeOne", 36000.0, 15.0, 1.0, t, 60, 120, datetime(2026, 3, 2, tzinfo=timezone.utc))
            for k, (s, t) in enumerate((s, t) for s in (1, 2) for t in clocks[::3 - 2 * s])]
    job(spark.createDataFrame(rows, f"seq long, {COLUMNS}, vFree int, kJam int, receivedAt timestamp")).collect()


def test_any_integer_timestamp_has_a_window(spark):
    clocks = [2**63 - 1, 1_772_431_200_123_000_000, 1_772_431_200_123]
    rows = spark.createDataFrame([(i, "gradeOne", 1.0, 1.0, 1.0, t) for i, t in enumerate(clocks)], COLUMNS)
    found = {r["segmentId"]: r["windowStart"] for r in segment_window_stats(rows).collect()}
    assert found == {i: t - t % 10_000 for i, t in enumerate(clocks)}
