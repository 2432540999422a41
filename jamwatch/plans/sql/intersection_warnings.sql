-- Intersection windows with mean speed below 20 and more than 10 vehicles.
WITH valid AS (
  SELECT *, timestamp - ((timestamp % 10000) + 10000) % 10000 AS windowStart
  FROM intersection_readings
  WHERE intersectionId IS NOT NULL AND avgSpeed IS NOT NULL AND vehicleCount IS NOT NULL
    AND timestamp IS NOT NULL AND isfinite(avgSpeed)
), w AS (
  SELECT intersectionId, windowStart, sum(CAST(avgSpeed AS DECIMAL(18,6))) AS s, count(*) AS n,
         sum(vehicleCount)::BIGINT AS vehicleCount
  FROM valid GROUP BY intersectionId, windowStart
)
SELECT intersectionId, windowStart, windowStart + 10000 AS windowEnd, CAST(s AS DOUBLE) / n AS avgSpeed,
       vehicleCount, '拥堵预警' AS warning
FROM w WHERE s < 20 * n AND vehicleCount > 10
