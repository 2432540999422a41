"""What the warning consumer stores stays when it is started again from a new checkpoint.

The messages are made up for the tests.
"""

import datetime
import json

from jamwatch.operators import reports as rp

MINUTE = 1704067200000


def test_gaps_at_the_edges_of_pieces(spark):
    times = [0, 29_999, 30_000, 60_000, 60_000, 90_001, 200_000]
    rows = spark.createDataFrame([(1, t) for t in times] + [(2, 5)], "sensor long, timestamp long")
    assert sorted(map(tuple, rp.feed_gaps(rows, "sensor").collect())) == [
        (1, 60_000, 90_001, 30_001), (1, 90_001, 200_000, 109_999)]
