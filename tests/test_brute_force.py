"""Jobs without reference SQL, checked against brute-force Python over the tables."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from jamwatch.plans import report_jobs


def _messages(base):
    return pq.read_table(f"{base}/raw_messages.parquet", columns=["msgOffset", "brokerTime", "value"]).to_pylist()


def _valid_speeds(base):
    table = pq.read_table(f"{base}/segment_readings.parquet").to_pylist()
    speeds = defaultdict(list)
    for r in table:
        if None in (r["segmentId"], r["grade"], r["q"], r["v"], r["k"], r["timestamp"]):
            continue
        if not all(math.isfinite(r[c]) for c in ("q", "v", "k")):
            continue
        speeds[r["segmentId"]].append(r["v"])
    return speeds


def test_approx_speed_quantiles_within_rank_tolerance(spark, sf_small):
    speeds = _valid_speeds(sf_small)
    got = {r["segmentId"]: r for r in report_jobs.approx_segment_speed_quantiles(spark, sf_small).collect()}
    assert set(got) == set(speeds)
    for seg_id, values in speeds.items():
        values.sort()
        n = len(values)
        row = got[seg_id]
        assert row["readings"] == n
        tol = 0.01 * (n + 1)
        for q, col in ((0.5, "p50"), (0.85, "p85")):
            target = math.ceil(q * n)
            lo = sum(1 for v in values if v < row[col]) + 1
            hi = sum(1 for v in values if v <= row[col])
            assert lo - tol <= target <= hi + tol, (seg_id, col)


def test_approx_warned_segments_within_five_percent(spark, sf_small):
    from jamwatch.plans import segment_jobs

    warnings = segment_jobs.segment_warnings(spark, sf_small).collect()
    per_hour = defaultdict(set)
    count = Counter()
    for w in warnings:
        hour = w["windowStart"] - w["windowStart"] % 3_600_000
        per_hour[hour].add(w["segmentId"])
        count[hour] += 1
    got = {r["hourStart"]: r for r in report_jobs.approx_warned_segments_per_hour(spark, sf_small).collect()}
    assert set(got) == set(per_hour)
    for hour, segs in per_hour.items():
        assert abs(got[hour]["segments"] - len(segs)) <= 0.05 * len(segs) + 1e-9
        assert got[hour]["warnings"] == count[hour]


def _round2(x):
    from decimal import ROUND_HALF_UP, Decimal

    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_intersection_warning_messages_parse_back(spark, sf_small):
    import json

    from jamwatch.plans import intersection_jobs

    warnings = {(r["intersectionId"], r["windowStart"]): r
                for r in intersection_jobs.intersection_warnings(spark, sf_small).collect()}
    messages = intersection_jobs.intersection_warning_messages(spark, sf_small).collect()
    assert len(messages) == len(warnings) and messages
    for m in messages:
        body = json.loads(m["value"])
        w = warnings[(m["intersectionId"], m["windowStart"])]
        assert set(body) == {"intersectionId", "avgSpeed", "vehicleCount", "windowStart", "windowEnd", "warning", "timestamp"}
        assert body["warning"] == "拥堵预警" and body["vehicleCount"] == w["vehicleCount"]
        assert body["avgSpeed"] == _round2(w["avgSpeed"])
