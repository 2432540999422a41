"""Decoders and classifier agree with a message-by-message Python reading of the rules."""

import json

import pyarrow.parquet as pq
import pytest

from jamwatch.operators import messages as msg
from tests import rules_decode as ref

# Made-up messages covering each way a reading can be damaged.
HAND_MESSAGES = [
    '{"segmentId": 7, "grade": "gradeTwo", "vFree": 60, "q": 1520.4, "v": 38.2, "k": 39.8, "timestamp": 1772431200123, "kJam": 150}',
    '{"segmentId": 7, "grade": "gradeTwo", "q": 1520, "v": 38, "k": 39, "timestamp": 1772431200123}',
    '{"segmentId": 7, "grade": "gradeTwo", "q": 1520.4, "v": 38.2, "k": 39.8, "timestamp": 1772431200123} trailing',
    '{"segmentId": 7, "grade": 5, "q": 1520.4, "v": 38.2, "k": 39.8, "timestamp": 1772431200123}',
    '{"segmentId": "7", "grade": "g", "q": 1520.4, "v": 38.2, "k": 39.8, "timestamp": 1772431200123}',
    '{"segmentId": 7, "grade": "g", "q": "1520.4", "v": 38.2, "k": 39.8, "timestamp": 1772431200123}',
    '{"segmentId": 7, "grade": "g", "q": 1520.4, "v": NaN, "k": 39.8, "timestamp": 1772431200123}',
    '{"segmentId": 7, "grade": "g", "q": null, "v": 38.2, "k": 39.8, "timestamp": 1772431200123}',
    '{"segmentId": 7, "grade": "g", "q": 1520.4, "v": 38.2, "timestamp": 1772431200123}',
    '{"SegmentId": 7, "grade": "g", "q": 1520.4, "v": 38.2, "k": 39.8, "timestamp": 1772431200123}',
    '{"segmentId": 7.0, "grade": "g", "q": 1520.4, "v": 38.2, "k": 39.8, "timestamp": 1772431200123}',
    '{"segmentId": 7, "grade": "g", "q": 1520.4, "v": 38.2, "k": 39.8, "timestamp": 17724',
    "{'segmentId': 7, 'grade': 'g', 'q': 1520.4, 'v': 38.2, 'k': 39.8, 'timestamp': 1772431200123}",
    '[{"segmentId": 7, "grade": "g", "q": 1520.4, "v": 38.2, "k": 39.8, "timestamp": 1772431200123}]',
    "null",
    "",
    "   ",
    None,
    '{"segmentId": 7, "grade": " gradeTWO ", "q": -3, "v": -1.5, "k": 1e2, "timestamp": 1772431200}',
    '{"intersectionId": 3, "avgSpeed": 21.5, "vehicleCount": 12, "timestamp": 1772431200456}',
    '{"intersectionId": 3, "avgSpeed": "21.5", "vehicleCount": 12, "timestamp": 1772431200456}',
    '{"intersectionId": 3, "avgSpeed": 21.5, "vehicleCount": 12.0, "timestamp": 1772431200456}',
    '{"intersectionId": 3, "avgSpeed": 21, "vehicleCount": 12, "timestamp": 1772431200456, "extra": [1, 2]}',
]


def _raw_frame(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msgOffset long, value string")


def _check(spark, raw_df, values):
    seg = {r[0]: tuple(r[1:]) for r in msg.decode_segment_readings(raw_df).collect()}
    inter = {r[0]: tuple(r[1:]) for r in msg.decode_intersection_readings(raw_df).collect()}
    kinds = {r["msgOffset"]: r["kind"] for r in msg.classify_raw_messages(raw_df).select("msgOffset", "kind").collect()}
    for off, value in values:
        assert seg.get(off) == ref.segment_reading(value), (off, value)
        assert inter.get(off) == ref.intersection_reading(value), (off, value)
        assert kinds[off] == ref.kind(value), (off, value)


def test_hand_made_messages(spark):
    _check(spark, _raw_frame(spark, HAND_MESSAGES), list(enumerate(HAND_MESSAGES)))


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_whole_raw_topic(spark, request, which):
    base = request.getfixturevalue(which)
    table = pq.read_table(f"{base}/raw_messages.parquet", columns=["msgOffset", "value"]).to_pylist()
    values = [(r["msgOffset"], r["value"]) for r in table]
    _check(spark, spark.read.parquet(f"{base}/raw_messages.parquet"), values)
