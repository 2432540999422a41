"""Early warning: how likely a segment is to have a congestion warning within the next minute.

A logistic regression learns from past windows only, by what was known at the end
of each: its speed and traffic, the segment's warnings in the last one and ten
minutes and since the beginning, and how many segments of the network were warned.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jamwatch.config import DEFAULT_WINDOWS, WindowSpec
from jamwatch.operators.segments import NORMAL, RISKY, SEVERE

AHEAD_MS = 60_000
FEATURES = ("severe", "risky", "slow", "fast", "busy", "warnedMinute", "warnedTen", "warnedBefore", "network")


def _clipped(value: Column, most: float) -> Column:
    """A measure as a share of ``most``, whatever the sensor sent."""
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), value / F.lit(most)))


def known_at_window_end(levels: DataFrame, windows: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """Graded windows with ``FEATURES``, and ``warned``: whether a warning starts within ``AHEAD_MS`` of the end.

    Windows are numbered, so that looking ahead and back cannot leave the range of
    a long, whatever clock a reading had.
    """
    step = windows.window_ms
    number = F.expr(f"windowStart div {step}")
    warns = (F.col("level") != NORMAL).cast("int")
    rows = levels.where("windowStart is not null").withColumns({"_at": number, "_warns": warns})
    own = Window.partitionBy("segmentId").orderBy("_at")

    def share(frame) -> Column:
        return F.coalesce(F.avg("_warns").over(frame), F.lit(0.0))

    # One row per 10 seconds of time, whatever the traffic.
    network = rows.groupBy("_at").agg(F.avg("_warns").alias("network"))
    return rows.withColumns({
        "warned": F.coalesce(F.max("_warns").over(own.rangeBetween(1, AHEAD_MS // step)), F.lit(0)) == 1,
        "severe": (F.col("level") == SEVERE).cast("double"),
        "risky": (F.col("level") == RISKY).cast("double"),
        "slow": _clipped(F.lit(40.0) - F.col("avgSpeed"), 40.0),
        "fast": _clipped(F.col("avgSpeed"), 100.0),
        "busy": _clipped(F.col("totalVehicles"), 20.0),
        "warnedMinute": share(own.rangeBetween(-AHEAD_MS // step, 0)),
        "warnedTen": share(own.rangeBetween(-10 * AHEAD_MS // step, 0)),
        "warnedBefore": share(own.rangeBetween(Window.unboundedPreceding, 0)),
    }).join(network, "_at").drop("_at", "_warns")


def time_reached_by(levels: DataFrame, percent: int) -> int | None:
    """The smallest window start by which ``percent`` of the windows have started; null without windows."""
    counts = levels.where("windowStart is not null").groupBy("windowStart").agg(F.count("*").alias("n"))
    # One row per 10 seconds of time, whatever the traffic.
    running = counts.select("windowStart", F.sum("n").over(Window.orderBy("windowStart")).alias("until"),
                            F.sum("n").over(Window.partitionBy()).alias("all"))
    return running.where(F.col("until") * 100 >= F.col("all") * percent).agg(F.min("windowStart")).first()[0]


def forecast_segment_warnings(levels: DataFrame, windows: WindowSpec = DEFAULT_WINDOWS, past_percent: int = 80) -> DataFrame:
    """Chance of a warning within the next minute for each window of the last fifth of the data.

    ``levels`` are graded windows.  The model learns from windows whose next
    minute had passed by the cut.  Where these are all alike, or there are none,
    their share of warnings is the forecast.
    """
    cutoff = time_reached_by(levels, past_percent)
    known = known_at_window_end(levels, windows)
    later = known.where(F.col("windowStart") > F.lit(cutoff).cast("long"))
    last = None if cutoff is None else cutoff - AHEAD_MS - windows.window_ms
    past = known.where(F.col("windowStart") <= F.lit(last).cast("long"))
    share = past.agg(F.avg(F.col("warned").cast("double"))).first()[0] or 0.0
    if 0 < share < 1:
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        learned = vectors.transform(past).select("features", F.col("warned").cast("double").alias("label"))
        model = LogisticRegression(maxIter=50, regParam=1e-4).fit(learned)
        chance = vector_to_array("probability")[1]
        later = model.transform(vectors.transform(later)).withColumn("warnProbability", chance)
    else:
        later = later.withColumn("warnProbability", F.lit(share))
    return later.select("segmentId", "windowStart", "warnProbability", "warned")
