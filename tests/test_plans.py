"""Plan shape of the core jobs: pushed-down scans, no Python in the hot path,
broadcast catalogue, partitioned look-backs; and results independent of
partitioning and row order."""

from jamwatch.operators import segments as seg
from jamwatch.plans import report_jobs, segment_jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_segment_warnings_plan(spark, sf_small):
    plan = _plan(seg.segment_warnings(spark.read.parquet(f"{sf_small}/segment_readings.parquet")))
    assert "PushedFilters: [IsNotNull(segmentId)" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "vFree" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "partial_sum" in plan


def test_catalogue_join_broadcasts(spark, sf_small):
    assert "BroadcastHashJoin" in _plan(report_jobs.enrich_segments(spark, sf_small))


def test_lookback_window_is_partitioned(spark, sf_small):
    plan = _plan(segment_jobs.congestion_levels(spark, sf_small))
    assert "hashpartitioning(segmentId" in plan
    assert "SinglePartition" not in plan


def test_results_ignore_partitioning_and_order(spark, sf_small):
    readings = spark.read.parquet(f"{sf_small}/segment_readings.parquet")
    shuffled = readings.repartition(7).orderBy("k")
    a = seg.segment_warnings(readings)
    b = seg.segment_warnings(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_segments_do_not_affect_each_other(spark, sf_small):
    readings = spark.read.parquet(f"{sf_small}/segment_readings.parquet")
    whole = seg.segment_warnings(readings).filter("segmentId = 1")
    alone = seg.segment_warnings(readings.filter("segmentId = 1"))
    assert whole.exceptAll(alone).count() == 0 and alone.exceptAll(whole).count() == 0
