"""Property: on random readings, Spark's grading equals the rules written out in
plain Python (exact decimal arithmetic), including values right at thresholds.
The readings are generated for the test."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from jamwatch.operators import segments as seg
from tests import rules_stream as rs

T0 = 1704067200000

speeds = st.one_of(
    st.sampled_from([19.99, 20.0, 20.01, 29.99, 30.0, 30.01, 35.0, 50.0]),
    st.integers(0, 9000).map(lambda x: x / 100),
)
flows = st.one_of(
    st.sampled_from([9000.0, 18000.0, 18000.01, 36000.0, 36000.01, 21600.0]),
    st.integers(0, 4_000_000).map(lambda x: x / 100),
)
reading = st.tuples(st.integers(1, 3), st.integers(0, 8), st.integers(0, 9999), speeds, flows,
                    st.sampled_from(["gradeOne", "gradeTwo", " gradeTWO"]))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(reading, min_size=1, max_size=40))
def test_levels_equal_plain_rules(spark, rows):
    data = [(i, s, g, q, v, 1.0, T0 + w * 10_000 + off) for i, (s, w, off, v, q, g) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, segmentId long, grade string, q double, v double, k double, timestamp long")
    got = {(r["segmentId"], r["windowStart"]): r for r in seg.congestion_levels(df).collect()}
    kept = [(s, g, q, v, k, ts) for _, s, g, q, v, k, ts in data]
    expected = rs.graded(rs.segment_windows(kept, float("inf")))
    assert set(got) == set(expected)
    for key, exp in expected.items():
        row = got[key]
        assert row["level"] == exp["level"], (key, row, exp)
        assert math.isclose(row["avgSpeed"], exp["avgSpeed"], rel_tol=1e-12)
        assert (row["prevSpeed"] is None) == (exp["prevSpeed"] is None)
