-- Per intersection and 10-second window: mean speed, vehicle sum and readings.
WITH valid AS (
  SELECT *, timestamp - ((timestamp % 10000) + 10000) % 10000 AS windowStart
  FROM intersection_readings
  WHERE intersectionId IS NOT NULL AND avgSpeed IS NOT NULL AND vehicleCount IS NOT NULL
    AND timestamp IS NOT NULL AND isfinite(avgSpeed)
)
SELECT intersectionId, windowStart, windowStart + 10000 AS windowEnd,
       CAST(sum(CAST(avgSpeed AS DECIMAL(18,6))) AS DOUBLE) / count(*) AS avgSpeed,
       sum(vehicleCount)::BIGINT AS vehicleCount, count(*) AS readings
FROM valid GROUP BY intersectionId, windowStart
