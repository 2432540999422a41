"""Catalogue, quality and congestion report jobs over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jamwatch.operators import forecast
from jamwatch.operators import intersections as ix
from jamwatch.operators import reports as rp
from jamwatch.operators import roads
from jamwatch.operators import segments as seg
from jamwatch.session import new_run_folder
from jamwatch.sources import tables
from jamwatch.sources.sinks import write_table


def _readings(spark, base):
    return tables.segment_readings(spark, base)


def _catalogue(spark, base):
    return tables.road_segments(spark, base)


def enrich_segments(spark: SparkSession, base: str) -> DataFrame:
    """Every landed reading, copies included, with the catalogue's grade, free-flow speed and jam density."""
    return roads.enrich_segments(_readings(spark, base), _catalogue(spark, base))


def greenshields_flow(spark: SparkSession, base: str) -> DataFrame:
    """Model speed and flow from each reading's density with catalogue parameters, and the gaps to what the sensor sent."""
    return roads.greenshields_flow(_readings(spark, base), _catalogue(spark, base))


def orphan_segment_readings(spark: SparkSession, base: str) -> DataFrame:
    """Segment ids missing from the catalogue, with their row count and first and last event time."""
    return roads.orphan_segment_readings(_readings(spark, base), _catalogue(spark, base))


def grade_mismatch_readings(spark: SparkSession, base: str) -> DataFrame:
    """Readings whose sent grade, free-flow speed or jam density disagree with the catalogue."""
    return roads.grade_mismatch_readings(_readings(spark, base), _catalogue(spark, base))


def silent_segments(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue segments that sent no valid reading at all."""
    return roads.silent_segments(_readings(spark, base), _catalogue(spark, base))


def fit_greenshields_parameters(spark: SparkSession, base: str) -> DataFrame:
    """Per-segment least-squares speed-density line against the catalogue's free-flow speed and jam density."""
    return roads.fit_greenshields_parameters(_readings(spark, base), _catalogue(spark, base))


def congestion_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Back-to-back warning windows of a segment merged into episodes with length, worst level and lowest speed."""
    return rp.congestion_episodes(seg.segment_warnings(_readings(spark, base)))


def segment_daily_congestion(spark: SparkSession, base: str) -> DataFrame:
    """Per segment and UTC day: windows observed, windows by level, and the mean window speed."""
    return rp.segment_daily_congestion(seg.congestion_levels(_readings(spark, base)))


def hourly_congestion_profile(spark: SparkSession, base: str) -> DataFrame:
    """Share of segment windows that warn, by catalogue road grade and UTC hour of day."""
    return rp.hourly_congestion_profile(seg.congestion_levels(_readings(spark, base)), _catalogue(spark, base))


def top_congested_segments(spark: SparkSession, base: str) -> DataFrame:
    """The 10 segments with the most warning windows, with their severe count."""
    return rp.top_congested_segments(seg.segment_warnings(_readings(spark, base)))


def congestion_level_transitions(spark: SparkSession, base: str) -> DataFrame:
    """How often a segment's level changes from one window to the next adjacent window."""
    return rp.congestion_level_transitions(seg.congestion_levels(_readings(spark, base)))


def approx_warned_segments_per_hour(spark: SparkSession, base: str) -> DataFrame:
    """Per hour, an approximate count of distinct warned segments and the exact warning count."""
    return rp.approx_warned_segments_per_hour(seg.segment_warnings(_readings(spark, base)))


def approx_segment_speed_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per segment, the exact reading count and approximate median and 85th-percentile speed."""
    return rp.approx_segment_speed_quantiles(_readings(spark, base))


def reading_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per segment id: rows, distinct landing numbers, valid, missing, non-finite and negative-speed rows."""
    return rp.reading_quality_report(_readings(spark, base))


def overreported_windows(spark: SparkSession, base: str) -> DataFrame:
    """Segment windows holding more valid readings than seconds, where totals are inflated by copies."""
    return rp.overreported_windows(_readings(spark, base))


def sensor_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Silences of more than 30 seconds between consecutive readings of a segment."""
    return rp.sensor_gaps(_readings(spark, base))


def late_segment_readings(spark: SparkSession, base: str) -> DataFrame:
    """Segment readings that arrived after their window had closed under a 5-second watermark."""
    return rp.late_segment_readings(_readings(spark, base))


def dedupe_segment_readings(spark: SparkSession, base: str) -> DataFrame:
    """Segment readings without landing copies and producer retries, first arrival kept."""
    return rp.dedupe_segment_readings(_readings(spark, base))


def dedupe_intersection_readings(spark: SparkSession, base: str) -> DataFrame:
    """Intersection readings without landing copies and retries, first arrival kept."""
    return rp.dedupe_intersection_readings(tables.intersection_readings(spark, base))


def intersection_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per intersection and UTC day: readings, windows, warning windows and mean speed."""
    return rp.intersection_daily_summary(tables.intersection_readings(spark, base))


def top_warning_intersections(spark: SparkSession, base: str) -> DataFrame:
    """The 10 intersections with the most warning windows, with their lowest window speed."""
    return rp.top_warning_intersections(ix.intersection_warnings(tables.intersection_readings(spark, base)))


def late_intersection_readings(spark: SparkSession, base: str) -> DataFrame:
    """Intersection readings that arrived after their window had closed under a 5-second watermark."""
    return rp.late_intersection_readings(tables.intersection_readings(spark, base))


def segment_flow_density_profile(spark: SparkSession, base: str) -> DataFrame:
    """Mean speed, flow and density of valid readings by catalogue grade and density band."""
    return rp.segment_flow_density_profile(_readings(spark, base), _catalogue(spark, base))


def intersection_sensor_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Silences of more than 30 seconds between consecutive readings of an intersection."""
    return rp.intersection_sensor_gaps(tables.intersection_readings(spark, base))


def warning_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Windows whose live warning was missed, raised wrongly or graded differently, once late readings are in."""
    return rp.warning_corrections(_readings(spark, base))


def repair_sensor_clocks(spark: SparkSession, base: str) -> DataFrame:
    """Every landed reading with its timestamp brought back to milliseconds, whatever unit its sensor's clock counts in."""
    return rp.repair_sensor_clocks(_readings(spark, base))


def forecast_segment_warnings(spark: SparkSession, base: str) -> DataFrame:
    """For each window of the last fifth of the data, the forecast chance of a warning within the next minute."""
    return forecast.forecast_segment_warnings(
        write_table(seg.congestion_levels(_readings(spark, base)), new_run_folder(spark, "graded-windows")))
