"""Batch intersection jobs over the landed ``intersection_readings`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jamwatch.operators import intersections as ix
from jamwatch.operators import messages as msg
from jamwatch.session import new_run_folder
from jamwatch.sources import tables
from jamwatch.sources.sinks import write_table


def intersection_window_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per intersection and 10-second window: mean speed, vehicle sum and reading count."""
    return ix.intersection_window_stats(tables.intersection_readings(spark, base))


def intersection_warnings(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Intersection warnings, stored to ``out`` (a fresh run folder by default)."""
    warnings = ix.intersection_warnings(tables.intersection_readings(spark, base))
    return write_table(warnings, out or new_run_folder(spark, "intersection-warnings"))


def intersection_warning_messages(spark: SparkSession, base: str) -> DataFrame:
    """Intersection warnings encoded as JSON messages: rounded speed, fixed label, emission time."""
    return msg.intersection_warning_messages(ix.intersection_warnings(tables.intersection_readings(spark, base)))
