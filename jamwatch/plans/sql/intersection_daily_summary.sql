-- Daily readings, windows, warning windows and mean speed per intersection.
WITH ivalid AS (
  SELECT *, timestamp - ((timestamp % 10000) + 10000) % 10000 AS windowStart FROM intersection_readings
  WHERE intersectionId IS NOT NULL AND avgSpeed IS NOT NULL AND vehicleCount IS NOT NULL
    AND timestamp IS NOT NULL AND isfinite(avgSpeed)
), iw AS (
  SELECT intersectionId, windowStart, sum(CAST(avgSpeed AS DECIMAL(18,6))) AS s, count(*) AS n,
         sum(vehicleCount)::BIGINT AS vehicleCount
  FROM ivalid GROUP BY intersectionId, windowStart
)
SELECT intersectionId, CAST(epoch_ms(windowStart) AS DATE) AS day, sum(n)::BIGINT AS readings, count(*) AS windows,
       count(*) FILTER (WHERE s < 20 * n AND vehicleCount > 10) AS warningWindows,
       CAST(sum(s) AS DOUBLE) / sum(n) AS meanSpeed
FROM iw GROUP BY 1, 2
