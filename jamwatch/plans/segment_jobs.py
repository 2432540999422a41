"""Batch segment jobs over the landed ``segment_readings`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jamwatch.operators import segments as seg
from jamwatch.session import new_run_folder
from jamwatch.sources import tables
from jamwatch.sources.sinks import write_table


def segment_warnings(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Flagship batch job: grade every segment window and store the warnings.

    Drops malformed readings, aggregates 10-second windows, attaches the
    previous window, grades, keeps non-normal windows and writes them to
    ``out`` (a fresh folder under the checkpoint root by default).
    """
    warnings = seg.segment_warnings(tables.segment_readings(spark, base))
    return write_table(warnings, out or new_run_folder(spark, "segment-warnings"))


def congestion_levels(spark: SparkSession, base: str) -> DataFrame:
    """Every segment window, normal ones included, graded by the four ordered congestion rules."""
    return seg.congestion_levels(tables.segment_readings(spark, base))


def speed_drop_warnings(spark: SparkSession, base: str) -> DataFrame:
    """Windows flagged only by the sudden-slowdown rule, with the drop in percent."""
    return seg.speed_drop_warnings(tables.segment_readings(spark, base))


def segment_window_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per segment and 10-second window: mean speed, vehicle total, earliest grade and reading count."""
    return seg.segment_window_stats(tables.segment_readings(spark, base))


def previous_window_speed(spark: SparkSession, base: str) -> DataFrame:
    """Each segment window with its previous window's end and, when recent enough, its mean speed."""
    return seg.previous_window_speed(tables.segment_readings(spark, base))


def drop_malformed_readings(spark: SparkSession, base: str) -> DataFrame:
    """Landed readings whose required fields are present and finite, columns unchanged."""
    return seg.drop_malformed_readings(tables.segment_readings(spark, base))


def vehicles_per_second(spark: SparkSession, base: str) -> DataFrame:
    """Each valid reading's hourly flow as the vehicles it stands for."""
    return seg.vehicles_per_second(tables.segment_readings(spark, base))
