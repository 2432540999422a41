"""Landed tables, read from Parquet under a base folder.

Each reader only names the table; Catalyst prunes columns and pushes filters
into the scan from whatever the caller selects afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SEGMENT_READINGS = "segment_readings"
INTERSECTION_READINGS = "intersection_readings"
ROAD_SEGMENTS = "road_segments"
RAW_MESSAGES = "raw_messages"
WARNING_MESSAGES = "warning_messages"
WARNING_HISTORY = "warning_history"


def table_path(base: str, name: str) -> str:
    """Path of a landed table under a base folder."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A landed table ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


def segment_readings(spark: SparkSession, base: str) -> DataFrame:
    """Landed segment readings."""
    return read_table(spark, base, SEGMENT_READINGS)


def intersection_readings(spark: SparkSession, base: str) -> DataFrame:
    """Landed intersection readings."""
    return read_table(spark, base, INTERSECTION_READINGS)


def road_segments(spark: SparkSession, base: str) -> DataFrame:
    """The segment catalogue."""
    return read_table(spark, base, ROAD_SEGMENTS)


def raw_messages(spark: SparkSession, base: str) -> DataFrame:
    """The raw reading topic, one row per message."""
    return read_table(spark, base, RAW_MESSAGES)


def warning_messages(spark: SparkSession, base: str) -> DataFrame:
    """The warning topic, one row per message."""
    return read_table(spark, base, WARNING_MESSAGES)


def warning_history(spark: SparkSession, base: str) -> DataFrame:
    """Warnings already stored by the consumer."""
    return read_table(spark, base, WARNING_HISTORY)
