-- Silences of more than 30 seconds between consecutive readings of an intersection.
WITH t AS (
  SELECT DISTINCT intersectionId, timestamp FROM intersection_readings
  WHERE intersectionId IS NOT NULL AND avgSpeed IS NOT NULL AND vehicleCount IS NOT NULL
    AND timestamp IS NOT NULL AND isfinite(avgSpeed)
), p AS (
  SELECT intersectionId, lag(timestamp) OVER (PARTITION BY intersectionId ORDER BY timestamp) AS gapStart,
         timestamp AS gapEnd
  FROM t
)
SELECT intersectionId, gapStart, gapEnd, gapEnd - gapStart AS gapMs FROM p WHERE gapEnd - gapStart > 30000
