"""jamwatch: road-congestion analytics on Spark.

Decodes and validates road-segment and intersection sensor readings, aggregates
them over event-time windows, grades congestion, and keeps a warning history,
a latest-warnings feed and per-minute trends.  Every operator is a
``DataFrame -> DataFrame`` transform built from Spark built-ins, so the same
logic serves batch backfills and Structured Streaming.
"""

__version__ = "0.1.0"
