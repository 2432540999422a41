"""The command-line runner stores a job's result as Parquet."""

from jamwatch.__main__ import main
from jamwatch.plans import report_jobs


def test_cli_writes_job_result(spark, sf_tiny, tmp_path):
    out = str(tmp_path / "silent")
    main(["report_jobs.silent_segments", sf_tiny, out])
    stored = spark.read.parquet(out)
    expected = report_jobs.silent_segments(spark, sf_tiny)
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0
