"""A hot segment holding a third of all rows, with many landing copies, still
gives exact results.  The readings are generated for the test."""

import math
import random

from jamwatch.config import WindowSpec
from jamwatch.operators import reports as rp
from jamwatch.operators import segments as seg
from tests import rules_stream as rs

T0 = 1704067200000


def _readings(seed=7, cold_segments=40, per_cold=60):
    rnd = random.Random(seed)
    rows, seq = [], 0
    for s in range(2, 2 + cold_segments):
        for _ in range(per_cold):
            ts = T0 + rnd.randrange(0, 600_000)
            rows.append((seq, s, "gradeTwo", rnd.randrange(0, 400_000) / 100, rnd.randrange(0, 9000) / 100, 1.0, ts))
            seq += 1
    hot = len(rows) // 2  # the hot segment ends up with a third of all rows
    for _ in range(hot // 4):
        ts = T0 + rnd.randrange(0, 600_000)
        payload = (1, "gradeOne", rnd.randrange(0, 4_000_000) / 100, rnd.randrange(0, 9000) / 100, 1.0, ts)
        for _ in range(4):  # landing copies and retries of one reading
            rows.append((seq, *payload))
            seq += 1
    return rows


def test_hot_segment_levels_are_exact(spark):
    rows = _readings()
    df = spark.createDataFrame(rows, "seq long, segmentId long, grade string, q double, v double, k double, timestamp long")
    hot_share = sum(1 for r in rows if r[1] == 1) / len(rows)
    assert 0.3 <= hot_share <= 0.4
    got = {(r["segmentId"], r["windowStart"]): r for r in seg.congestion_levels(df.repartition(8)).collect()}
    expected = rs.graded(rs.segment_windows([r[1:] for r in rows], float("inf")))
    assert set(got) == set(expected)
    for key, exp in expected.items():
        assert got[key]["level"] == exp["level"], key
        assert math.isclose(got[key]["avgSpeed"], exp["avgSpeed"], rel_tol=1e-12)


def test_hot_segment_copies_collapse(spark):
    rows = _readings()
    df = spark.createDataFrame(
        [(*r, None, None, None) for r in rows],
        "seq long, segmentId long, grade string, q double, v double, k double, timestamp long, "
        "vFree int, kJam int, receivedAt timestamp",
    )
    first = {}
    for r in rows:
        key = r[1:]
        first[key] = min(first.get(key, r[0]), r[0])
    got = sorted(r["seq"] for r in rp.dedupe_segment_readings(df.repartition(8)).collect())
    assert got == sorted(first.values())


def test_history_in_pieces_equals_whole_history(spark):
    """Also for gaps that span several pieces, and clocks at both ends of their range."""
    times = [ts for *_, ts in _readings(seed=3, cold_segments=4) if ts % 200_000 < 90_000]
    times += [-(2**63), -(2**63) + 9_000, 2**63 - 1, -5, 5]
    rows = [(i % 3, "gradeOne", 900.0, float(i % 70), 1.0, ts) for i, ts in enumerate(times)]
    df = spark.createDataFrame(rows, "segmentId long, grade string, q double, v double, k double, timestamp long").repartition(4)
    for job in (seg.previous_window_speed, seg.congestion_levels):
        whole, pieces = (sorted(map(repr, job(df, WindowSpec(piece_ms=ms)).collect())) for ms in (10**13, 30_000))
        assert whole == pieces
        assert len(whole) > 50
