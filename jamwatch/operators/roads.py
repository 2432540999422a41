"""Catalogue jobs: road attributes, the Greenshields speed-density model, and
sensors that disagree with or are missing from the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamwatch.functions.numeric import is_finite
from jamwatch.operators.joins import sized_broadcast
from jamwatch.operators.segments import valid_reading


def _catalogue(catalogue: DataFrame, prefix: str = "cat") -> DataFrame:
    return catalogue.select(
        "segmentId",
        F.col("grade").alias(f"{prefix}Grade"),
        F.col("vFree").alias(f"{prefix}VFree"),
        F.col("kJam").alias(f"{prefix}KJam"),
    )


def enrich_segments(readings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every reading (copies included) with the catalogue's grade, vFree and kJam."""
    cat = sized_broadcast(_catalogue(catalogue, "catalogue"))
    return readings.select("seq", "segmentId", "grade").join(cat, "segmentId", "left").select(
        "seq", "segmentId", "grade", "catalogueGrade", "catalogueVFree", "catalogueKJam"
    )


def greenshields_flow(readings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Model speed and flow from density: v = vFree(1 - k/kJam), q = v*k, and the
    gaps to the sensor's own v and q (catalogue parameters, not the echoed ones)."""
    cat = sized_broadcast(_catalogue(catalogue))
    rows = readings.filter(F.col("segmentId").isNotNull() & is_finite(F.col("k"))).select(
        "seq", "segmentId", "k", "v", "q"
    )
    # A zero jam density gives no model (null) instead of failing the job.
    v_model = F.col("catVFree") * (F.lit(1.0) - F.try_divide(F.col("k"), F.col("catKJam")))
    return (
        rows.join(cat, "segmentId", "inner")
        .withColumn("vModel", v_model)
        .select(
            "seq",
            "segmentId",
            "k",
            "vModel",
            (F.col("vModel") * F.col("k")).alias("qModel"),
            (F.col("v") - F.col("vModel")).alias("vGap"),
            (F.col("q") - F.col("vModel") * F.col("k")).alias("qGap"),
        )
    )


def orphan_segment_readings(readings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Segment ids missing from the catalogue, with row counts and time range.

    Aggregates first (partial, skew-safe), then anti-joins the small per-id result.
    """
    per_id = (
        readings.filter(F.col("segmentId").isNotNull())
        .groupBy("segmentId")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("timestamp").alias("firstTimestamp"),
            F.max("timestamp").alias("lastTimestamp"),
        )
    )
    return per_id.join(catalogue.select("segmentId"), "segmentId", "left_anti")


def grade_mismatch_readings(readings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Readings whose sent grade, vFree or kJam differ from the catalogue (exact text)."""
    cat = sized_broadcast(_catalogue(catalogue))
    joined = readings.select("seq", "segmentId", "grade", "vFree", "kJam").join(cat, "segmentId", "inner")
    grade_d = F.coalesce(F.col("grade") != F.col("catGrade"), F.lit(False))
    vfree_d = F.coalesce(F.col("vFree") != F.col("catVFree"), F.lit(False))
    kjam_d = F.coalesce(F.col("kJam") != F.col("catKJam"), F.lit(False))
    return joined.select(
        "seq",
        "segmentId",
        grade_d.alias("gradeDiffers"),
        vfree_d.alias("vFreeDiffers"),
        kjam_d.alias("kJamDiffers"),
    ).filter(F.col("gradeDiffers") | F.col("vFreeDiffers") | F.col("kJamDiffers"))


def silent_segments(readings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Catalogue segments with no valid reading at all."""
    reporting = readings.filter(valid_reading()).select("segmentId").distinct()
    return catalogue.select("segmentId", "grade", "vFree", "kJam").join(reporting, "segmentId", "left_anti")


def fit_greenshields_parameters(readings: DataFrame, catalogue: DataFrame, min_rows: int = 30) -> DataFrame:
    """Per segment, the least-squares line v = a + b*k over valid readings with k > 0.

    vFreeFit = a, kJamFit = -a/b (null unless b < 0), r2 = coefficient of
    determination.  Uses Spark's moment-based regression aggregates, which are
    mergeable (partial per partition) and numerically stable.
    """
    rows = readings.filter(valid_reading() & (F.col("k") > 0)).select("segmentId", "k", "v")
    fit = rows.groupBy("segmentId").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("k").alias("_kmin"),
        F.max("k").alias("_kmax"),
        F.regr_intercept("v", "k").alias("vFreeFit"),
        F.regr_slope("v", "k").alias("_slope"),
        F.regr_r2("v", "k").alias("r2"),
    )
    fit = fit.filter((F.col("readings") >= min_rows) & (F.col("_kmin") < F.col("_kmax")))
    return fit.join(catalogue.select("segmentId", "vFree", "kJam"), "segmentId", "inner").select(
        "segmentId",
        "readings",
        "vFreeFit",
        F.when(F.col("_slope") < 0, -F.col("vFreeFit") / F.col("_slope")).alias("kJamFit"),
        "r2",
        "vFree",
        "kJam",
    )
