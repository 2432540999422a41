"""Warning-topic and history jobs agree with their reference SQL."""

import pytest


def test_merge_is_idempotent(spark, sf_small, tmp_path):
    from pyspark.sql import functions as F

    from jamwatch.operators import warnings as wr
    from jamwatch.sources import tables

    history = tables.warning_history(spark, sf_small)
    topic_rows = wr.warning_history_rows(wr.validate_warnings(tables.warning_messages(spark, sf_small)))
    first = wr.merge_warning_history(history, topic_rows, 10**9)
    first.write.parquet(str(tmp_path / "merged"))
    stored = spark.read.parquet(str(tmp_path / "merged"))
    again = wr.merge_warning_history(stored, topic_rows, 2 * 10**9)
    cols = ["segment_id", "window_start", "window_end", "grade", "avg_speed", "total_vehicles", "level", "source"]
    assert stored.select(cols).exceptAll(again.select(cols)).count() == 0
    assert again.select(cols).exceptAll(stored.select(cols)).count() == 0
    assert stored.filter(F.col("source") == "topic").count() > 0
