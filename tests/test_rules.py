"""Hand-made cases for the grading rules, the pipelines and the messages.

All readings here are made up for the tests; times are offsets from
2024-01-01 00:00:00 UTC (1704067200000 ms).
"""

import json

import pytest
from jamwatch.operators import messages as msg
from jamwatch.operators import segments as seg
from jamwatch.operators import warnings as wr

T0 = 1704067200000
READING = "seq long, segmentId long, grade string, q double, v double, k double, timestamp long"


def readings(spark, rows):
    return spark.createDataFrame(
        [(i, s, g, float(q), float(v), 1.0, T0 + off) for i, (s, g, off, v, q) in enumerate(rows)], READING
    )


# (speed, vehicles, prev speed or None, gap ms or None, expected level)
BOUNDARIES = [
    (19.99, 5.01, None, None, "severe"),
    (19.99, 5, None, None, "normal"),
    (19.996, 6, None, None, "severe"),
    (20, 6, None, None, "risky"),
    (20, 10, None, None, "risky"),
    (29.99, 10.01, None, None, "severe"),
    (30, 11, None, None, "normal"),
    (30, 6, 50, 0, "risky"),
    (35, 6, 50, 0, "normal"),
    (34.99, 6, 50, 10000, "risky"),
    (34.99, 6, 50, 20000, "normal"),
    (34.99, 5, 50, 0, "normal"),
    (50, 6, 80, 0, "risky"),
]


@pytest.mark.parametrize("speed,vehicles,prev,gap,level", BOUNDARIES)
def test_grading_boundaries(spark, speed, vehicles, prev, gap, level):
    start = 100_000
    rows = [(1, "gradeOne", start, speed, vehicles * 3600)]
    if prev is not None:
        rows.append((1, "gradeOne", start - 10_000 - gap, prev, 0))
    out = seg.congestion_levels(readings(spark, rows)).filter(f"windowStart = {T0 + start}").collect()
    assert len(out) == 1 and out[0]["level"] == level
    assert (out[0]["prevSpeed"] is None) == (prev is None or gap > 10_000)


def test_segment_pipeline(spark):
    rows = [
        (1, "gradeOne", 0, 60, 10800), (1, "gradeOne", 9999, 50, 10800), (1, "gradeOne", 10000, 35, 21600),
        (1, "gradeOne", 20000, 15, 21600), (6, "gradeTwo", 1000, 58, 21600), (6, "gradeTwo", 21000, 40, 21600),
        (7, "gradeTwo", 0, 58, 21600), (7, "gradeTwo", 31000, 40, 21600), (24, "gradeThree", 0, 25, 39600),
        (24, "gradeThree", 10000, 25, 21600), (24, "gradeThree", 20000, 10, 18000),
    ]
    got = {(r["segmentId"], r["windowStart"] - T0): (r["avgSpeed"], r["totalVehicles"], r["level"])
           for r in seg.segment_warnings(readings(spark, rows)).collect()}
    assert got == {
        (1, 10000): (35.0, 6.0, "risky"),
        (1, 20000): (15.0, 6.0, "severe"),
        (6, 20000): (40.0, 6.0, "risky"),
        (24, 0): (25.0, 11.0, "severe"),
        (24, 10000): (25.0, 6.0, "risky"),
    }


def test_window_grade_is_earliest_reading_ties_to_smaller_text(spark):
    rows = [(3, "b", 5, 50, 0), (3, "a", 5, 50, 0), (3, "0", 7, 50, 0)]
    out = seg.segment_window_stats(readings(spark, rows)).collect()
    assert [r["grade"] for r in out] == ["a"]


def test_malformed_readings_do_not_count(spark):
    df = spark.createDataFrame(
        [(1, 1, "g", 3600.0, 10.0, 1.0, T0), (2, 1, "g", float("nan"), 10.0, 1.0, T0),
         (3, 1, None, 3600.0, 10.0, 1.0, T0), (4, 1, "g", 3600.0, 10.0, float("inf"), T0),
         (5, 1, "g", 3600.0, -5.0, 1.0, T0)],
        READING,
    )
    out = seg.segment_window_stats(df).collect()
    assert out[0]["readings"] == 2 and out[0]["avgSpeed"] == 2.5


INTERSECTION = "seq long, intersectionId long, avgSpeed double, vehicleCount int, timestamp long"


def test_warning_message_rounding_and_keys(spark):
    warnings = spark.createDataFrame(
        [(5, T0, T0 + 10000, "gradeTwo", 19.996, 6.004999, None, "severe")],
        "segmentId long, windowStart long, windowEnd long, grade string, avgSpeed double, "
        "totalVehicles double, prevSpeed double, level string",
    )
    body = json.loads(msg.segment_warning_messages(warnings).first()["value"])
    assert set(body) == {"segmentId", "grade", "avgSpeed", "totalVehicles", "windowStart", "windowEnd", "level", "timestamp"}
    assert body["avgSpeed"] == 20.0 and body["totalVehicles"] == 6.0 and body["level"] == "severe"


def _warning_topic(spark, values):
    return spark.createDataFrame(
        [(i, v) for i, v in enumerate(values)], "msgOffset long, value string"
    ).selectExpr("msgOffset", "timestamp'2026-03-02 00:00:00' AS brokerTime", "value")


# A made-up warning message of the kind the segment job emits.
SAMPLE = {"segmentId": 4711, "grade": "gradeThree", "avgSpeed": 17.25, "totalVehicles": 6.5,
          "windowStart": 1772438400000, "windowEnd": 1772438410000, "level": "severe", "timestamp": "t"}


def test_warning_validation_and_history(spark):
    no_ts = {k: v for k, v in SAMPLE.items() if k != "timestamp"}
    values = [
        json.dumps(SAMPLE), json.dumps(no_ts), json.dumps({**SAMPLE, "avgSpeed": None}),
        json.dumps({**SAMPLE, "segmentId": None}), json.dumps({**SAMPLE, "grade": None}),
        json.dumps({k: v for k, v in SAMPLE.items() if k != "level"}),
        json.dumps({"intersectionId": 3, "avgSpeed": 5, "vehicleCount": 12, "windowStart": 1, "windowEnd": 2,
                    "warning": "x", "timestamp": "t"}),
        "", "{not json", json.dumps({**SAMPLE, "segmentId": "99"}), json.dumps({**SAMPLE, "grade": "g" * 21}),
    ]
    valid = wr.validate_warnings(_warning_topic(spark, values))
    assert sorted(r["msgOffset"] for r in valid.collect()) == [0, 1, 2, 3, 4, 9, 10]
    hist = {r["msgOffset"]: r for r in wr.warning_history_rows(valid).collect()}
    assert sorted(hist) == [0, 1, 2]
    assert str(hist[0]["avg_speed"]) == "17.25" and str(hist[0]["total_vehicles"]) == "6.50"
    assert hist[2]["avg_speed"] is None
    reasons = {r["msgOffset"]: r["reason"] for r in wr.rejected_warning_rows(valid).collect()}
    assert reasons == {3: "segment_id null", 4: "grade null", 9: "segment_id null", 10: "grade too long"}


def test_feed_keeps_newest_twenty_and_trend_buckets(spark):
    values = []
    for i in range(25):
        minute = 2 * (i % 12)
        values.append(json.dumps({**SAMPLE, "windowEnd": T0 + minute * 60_000 + 5, "level": "risky" if i % 2 else "severe"}))
    valid = wr.validate_warnings(_warning_topic(spark, values))
    feed = wr.latest_warnings(valid).collect()
    assert [r["msgOffset"] for r in feed] == list(range(24, 4, -1))
    assert [r["rank"] for r in feed] == list(range(1, 21))
    recent = wr.recent_warning_trend(wr.warning_trend(valid)).collect()
    assert [(r["minuteStart"] - T0) // 60_000 for r in recent] == list(range(4, 24, 2))
