"""Clock repair and late-data corrections against plain loops over the rows."""

import datetime

from pyspark.sql import functions as F

from jamwatch.operators.reports import arrival_ranges, repair_sensor_clocks, warning_corrections, with_watermark
from jamwatch.operators.segments import congestion_levels, drop_malformed_readings
from jamwatch.sources.tables import segment_readings

ARRIVED = 1_700_000_000_123


def test_repair_sensor_clocks(spark):
    clocks = [ARRIVED - 4000, ARRIVED // 1000, ARRIVED * 1000 + 7, ARRIVED * 10**6 + 7, -1, 0, 2**63 - 1, -(2**63), None]
    at = datetime.datetime.fromtimestamp(ARRIVED // 1000, datetime.UTC) + datetime.timedelta(microseconds=123_999)
    rows = spark.createDataFrame([(t, at) for t in clocks], "timestamp long, receivedAt timestamp")
    for clock, row in zip(clocks, repair_sensor_clocks(rows).collect(), strict=True):
        if clock is None:
            assert row["timestamp"] is None and row["clockUnit"] is None
            continue
        units = {"ms": clock, "s": clock * 1000, "us": clock // 1000, "ns": clock // 10**6}
        unit = min(units, key=lambda u: abs(units[u] - ARRIVED))
        assert (row["timestamp"], row["clockUnit"]) == (units[unit], unit)


def levels(readings):
    return {(r["segmentId"], r["windowStart"]): (r["level"], r["avgSpeed"]) for r in congestion_levels(readings).collect()}


def test_warning_corrections(spark, sf_small):
    readings = segment_readings(spark, sf_small)
    highest, late = None, []
    arrivals = drop_malformed_readings(readings).select("seq", "timestamp", F.unix_micros("receivedAt").alias("at"))
    for row in sorted(arrivals.collect(), key=lambda r: (r["at"], r["seq"])):
        stamp = row["timestamp"]
        if highest is not None and stamp // 10_000 * 10_000 + 10_000 <= highest - 5000:
            late.append((row["seq"],))
        highest = stamp if highest is None else max(highest, stamp)
    full = levels(readings)
    live = levels(readings.join(spark.createDataFrame(late, "seq long"), "seq", "left_anti"))
    expected = {}
    for key, (level, speed) in full.items():
        old, old_speed = live.get(key, (None, None))
        if (old or "normal") != level:
            change = "missed" if old in (None, "normal") else "withdrawn" if level == "normal" else "regraded"
            expected[key] = (old, level, old_speed, speed, change)
    rows = warning_corrections(readings).collect()
    assert expected and {tuple(r)[:2]: tuple(r)[2:] for r in rows} == expected and len(rows) == len(expected)


def test_equal_and_missing_arrival_times_are_spread_over_ranges(spark):
    at = datetime.datetime.fromtimestamp(ARRIVED // 1000, datetime.UTC)
    rows = [(seq, ARRIVED + seq * 7919 % 60_000, at if seq % 2 else None) for seq in range(4000)]
    readings = spark.createDataFrame(rows, "seq long, timestamp long, receivedAt timestamp").repartition(3)
    assert max(r["count"] for r in arrival_ranges(readings).groupBy("_range").count().collect()) < 2000
    highest, expected = None, {}
    for seq, stamp, _ in sorted(rows, key=lambda r: (r[2] is not None, r[0])):
        expected[seq] = None if highest is None else highest - 5000
        highest = stamp if highest is None else max(highest, stamp)
    assert {r["seq"]: r["watermark"] for r in with_watermark(readings).collect()} == expected
