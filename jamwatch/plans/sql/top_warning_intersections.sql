-- The 10 intersections with the most warning windows.
WITH ivalid AS (
  SELECT *, timestamp - ((timestamp % 10000) + 10000) % 10000 AS windowStart FROM intersection_readings
  WHERE intersectionId IS NOT NULL AND avgSpeed IS NOT NULL AND vehicleCount IS NOT NULL
    AND timestamp IS NOT NULL AND isfinite(avgSpeed)
), iw AS (
  SELECT intersectionId, windowStart, sum(CAST(avgSpeed AS DECIMAL(18,6))) AS s, count(*) AS n,
         sum(vehicleCount)::BIGINT AS vehicleCount
  FROM ivalid GROUP BY intersectionId, windowStart
), c AS (
  SELECT intersectionId, count(*) AS warningWindows, min(CAST(s AS DOUBLE) / n) AS minSpeed
  FROM iw WHERE s < 20 * n AND vehicleCount > 10 GROUP BY intersectionId
)
SELECT CAST(row_number() OVER (ORDER BY warningWindows DESC, intersectionId) AS INTEGER) AS rank, intersectionId, warningWindows, minSpeed
FROM c ORDER BY warningWindows DESC, intersectionId LIMIT 10
