"""Late readings, the live system and the forecast against the rules stated message by message."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from jamwatch import live
from jamwatch.operators.forecast import forecast_segment_warnings
from jamwatch.plans import report_jobs, segment_jobs
from tests import rules_decode as ref


def _late_by_message(base):
    rows, highest = {}, None
    table = pq.read_table(f"{base}/raw_messages.parquet", columns=["msgOffset", "value"]).to_pylist()
    for row in sorted(table, key=lambda r: r["msgOffset"]):
        reading = ref.segment_reading(row["value"])
        if reading is None:
            continue
        ts = reading[5]
        end = ts - ts % 10_000 + 10_000
        if highest is not None and end <= highest - 5_000:
            rows[row["msgOffset"]] = (ts, end, highest - 5_000)
        highest = ts if highest is None else max(highest, ts)
    return rows


def test_live_jobs_start_by_command(spark, sf_tiny, tmp_path):
    """Each command reads what is there, stops, and goes on when it is given again."""
    raw = spark.read.parquet(f"{sf_tiny}/raw_messages.parquet")
    half = raw.approxQuantile("msgOffset", [0.5], 0.0)[0]
    for part in (F.col("msgOffset") <= half, F.col("msgOffset") > half):
        raw.where(part).write.mode("append").parquet(str(tmp_path / "topics" / "traffic-raw"))
        for job in live.JOBS:
            live.main([job, str(tmp_path), "--once"])
    stored = spark.read.parquet(str(tmp_path / "segment-warnings"))
    assert spark.read.parquet(str(tmp_path / "history")).count() == stored.count() > 0


def test_forecast_beats_the_share_of_warnings(spark, sf_small):
    rows = report_jobs.forecast_segment_warnings(spark, sf_small).collect()
    levels = segment_jobs.congestion_levels(spark, sf_small).collect()
    warns = {(r["segmentId"], r["windowStart"]) for r in levels if r["level"] != "normal"}

    def warned(segment, start):
        return any((segment, start + k * 10_000) in warns for k in range(1, 7))

    starts = sorted(r["windowStart"] for r in levels)
    cutoff = starts[-(-len(starts) * 4 // 5) - 1]
    assert {(r["segmentId"], r["windowStart"]) for r in rows} == {
        (r["segmentId"], r["windowStart"]) for r in levels if r["windowStart"] > cutoff}
    assert all(r["warned"] == warned(r["segmentId"], r["windowStart"]) and 0 <= r["warnProbability"] <= 1 for r in rows)
    past = [warned(r["segmentId"], r["windowStart"]) for r in levels if r["windowStart"] + 70_000 <= cutoff]
    share = sum(past) / len(past)
    error = sum((r["warnProbability"] - r["warned"]) ** 2 for r in rows)
    assert error <= 0.9 * sum((share - r["warned"]) ** 2 for r in rows)


def test_forecast_knows_nothing_of_later_windows(spark):
    """Changing what comes after a window leaves its forecast, as long as the past is the same."""
    def forecast(last):
        rows = [(s, t * 10_000, 15.0 if (s + t // 20) % 3 == 0 else 50.0, 8.0, "severe" if (s + t // 20) % 3 == 0 else "normal")
                for s in range(4) for t in range(200)]
        rows = [r if r[1] < 1_950_000 else (*r[:2], 15.0, 8.0, last) for r in rows]
        levels = spark.createDataFrame(rows, "segmentId long, windowStart long, avgSpeed double, totalVehicles double, level string")
        return {(r["segmentId"], r["windowStart"]): r["warnProbability"] for r in forecast_segment_warnings(levels).collect()}

    one, other = forecast("severe"), forecast("normal")
    earlier = [k for k in one if k[1] < 1_950_000]
    assert len(earlier) > 50 and all(one[k] == pytest.approx(other[k]) for k in earlier)
    levels = spark.createDataFrame([], "segmentId long, windowStart long, avgSpeed double, totalVehicles double, level string")
    assert forecast_segment_warnings(levels).count() == 0
